import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from clerkwork.llm.embedding_dedup import find_embedding_duplicates, measure_recall
from clerkwork.llm.queries import read_corpus_table, embedding_duplicate_groups
from clerkwork.llm.tables import stored
from clerkwork.llm.vector_cells import (
    OVERSIZED_CELL_FACTOR,
    CellConfig,
    assign_cells,
    deduplicate_seeds,
)
from tests.llm.corpora import label_connected_components
from tests.support import assert_rows_equal, make_df


def table(spark, rows):
    vectors_df = make_df(
        spark, rows, StructType.fromDDL("vec_id long, embedding array<double>")
    )
    return vectors_df.withColumns(
        {"key": lit(1), "vector": lit("clash"), "n_links": lit(-1)}
    ).repartition(3)


def make_near_threshold_vectors(num_pairs, dimensions):
    """Generate vector pairs just above the cosine similarity threshold, plus a dense cluster and exact duplicates."""
    rng = np.random.default_rng(7)
    anchors, offsets = rng.normal(size=(2, num_pairs, dimensions))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    offsets -= anchors * (anchors * offsets).sum(axis=1, keepdims=True)
    neighbors = 0.953 * anchors + np.sqrt(1 - 0.953**2) * offsets / np.linalg.norm(
        offsets, axis=1, keepdims=True
    )
    cluster = anchors[0] + rng.normal(size=(60, dimensions)) * 0.23 / np.sqrt(
        dimensions
    )
    return rng.permutation(
        np.concatenate([anchors, 3 * neighbors, cluster, anchors[[1] * 40]])
    )


def brute_force_dedup(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = label_connected_components(
        len(matrix), zip(*np.nonzero(np.triu(adjacency, 1)), strict=True)
    )
    return [
        (i, int(adjacency[i].sum()) - 1, label, i == label)
        for i, label in enumerate(labels)
    ]


def test_wide_cell_overlap_counts_each_edge_exactly_once(spark):
    matrix = make_near_threshold_vectors(150, 8)
    result_df = find_embedding_duplicates(
        table(spark, enumerate(matrix.tolist())),
        cell_size=20,
        block_size=16,
        border_reach=3,
    )
    assert_rows_equal(result_df, brute_force_dedup(matrix))


def test_vectors_are_matched_within_each_dimensionality(spark):
    rows, expected = [], []
    for matrix in (
        make_near_threshold_vectors(80, 8),
        make_near_threshold_vectors(20, 5),
        np.array([[1.0, 0, 0], [1.0, 0, 0], [1.0, 0.1, 0]]),
    ):
        offset = len(rows)
        rows += enumerate(matrix.tolist(), offset)
        expected += [
            (offset + i, degree, offset + label, is_kept)
            for i, degree, label, is_kept in brute_force_dedup(matrix)
        ]
    vectors_df = table(spark, rows)
    result_df = find_embedding_duplicates(
        vectors_df, cell_size=20, block_size=16, border_reach=3
    )
    assert_rows_equal(result_df, expected)
    expected_recall = sum(row[1] for row in expected[:260]) / sum(
        row[1] for row in expected
    )
    assert measure_recall(
        vectors_df, result_df.where("vec_id < 260"), every=1
    ) == pytest.approx(expected_recall)


def test_recall_for_near_threshold_pairs(spark):
    matrix = make_near_threshold_vectors(1500, 64)
    vectors_df = table(spark, enumerate(matrix.tolist()))
    result_df = find_embedding_duplicates(vectors_df, cell_size=32)
    actual = np.array(sorted(result_df.select("vec_id", "n_links").collect()))
    expected = np.array(brute_force_dedup(matrix))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[expected[:, 1] == 1, 1].mean() > 0.98
    assert measure_recall(vectors_df, result_df) == pytest.approx(
        actual[::20, 1].sum() / expected[::20, 1].sum()
    )


def count_vectors_per_cell(spark, matrix, config):
    points_df = spark.createDataFrame(
        pa.table({"node": np.arange(len(matrix)), "vector": list(matrix)})
    )
    cells_pdf = assign_cells(stored(points_df, "points"), config).toPandas()
    assert cells_pdf.node.nunique() == len(matrix)
    return cells_pdf.cell.value_counts()


def test_cell_size_is_bounded_when_one_sample_yields_too_few_centroids(spark):
    matrix = np.random.default_rng(1).normal(size=(4000, 768))
    sizes = count_vectors_per_cell(
        spark, matrix, CellConfig(0.95, 16, 1.5, sample_components=768 * 16 * 24)
    )
    assert len(sizes) > 24 and sizes.max() < OVERSIZED_CELL_FACTOR * 16


def test_unsplittable_dense_cluster_stays_in_one_cell(spark):
    matrix = 1 + 0.05 * np.random.default_rng(2).normal(size=(600, 32))
    assert count_vectors_per_cell(spark, matrix, CellConfig(0.95, 8, 1.5)).tolist() == [
        600
    ]


def test_hierarchical_cells_preserve_recall_without_double_counting_edges(spark):
    matrix = make_near_threshold_vectors(2500, 64)
    vectors_df = table(spark, enumerate(matrix.tolist()))
    result_df = find_embedding_duplicates(
        vectors_df, cell_size=16, sample_components=64 * 16 * 24
    )
    actual = np.array(sorted(result_df.select("vec_id", "n_links").collect()))
    expected = np.array(brute_force_dedup(matrix))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[expected[:, 1] == 1, 1].mean() > 0.95


def test_near_duplicate_seeds_are_deduplicated():
    rng = np.random.default_rng(3)
    seeds = rng.normal(size=(90, 64))
    seeds[::3] = seeds[0] + 0.2 * rng.normal(size=(30, 64))
    seeds /= np.linalg.norm(seeds, axis=1, keepdims=True)
    assert np.array_equal(
        deduplicate_seeds(seeds, 0.95), np.delete(seeds, np.arange(3, 90, 3), axis=0)
    )


def test_recall_on_largest_sample_table(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_df = embedding_duplicate_groups(spark, data_dir)
    assert (
        0.95
        <= measure_recall(
            read_corpus_table(spark, data_dir, "embeddings"), result_df, every=1
        )
        <= 1
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [0.0, 0.0, 0.0],
    ]
    rows = [(i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.01]),
        (22, [-1.0, 0.0]),
    ]
    expected = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    assert_rows_equal(
        find_embedding_duplicates(table(spark, rows)),
        [*((i, 0, i, True) for i in range(14)), *expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [])).collect() == []
