"""Find near-duplicate embeddings using spherical k-means cells and blocked cosine similarity within each cell.

Each vector is assigned to its nearest cell and to every cell with a nearby border, so that neighbours on
opposite sides of a border are still compared. Oversized cells are split again (see ``vector_cells``), so the
number of cells grows with the table. Each cell is divided into blocks of bounded size, and a task multiplies
two blocks (a tile). It returns link counts and spanning edges rather than all matching pairs. Identical
vectors are deduplicated before comparison.

Cosine similarity is computed in double precision, and pairs below the threshold are never linked; use
``measure_recall`` to measure how many pairs above it are found. Only vectors of the same dimension are
compared, and each dimension has its own cells. Null vectors, zero vectors and vectors with a null or
non-finite component are never linked. Rows that share an id are treated as separate vectors. Empty input
produces empty output, and extra input columns never cause name collisions.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from clerkwork.llm.batches import iter_groups, local_connected_components
from clerkwork.llm.tables import stored
from clerkwork.llm.vector_cells import (
    MAX_SAMPLE_COMPONENTS,
    CellConfig,
    assign_cells,
    iter_chunks,
    normalize_rows,
)
from clerkwork.operators.graph import connected_components
from clerkwork.operators.joins import join_summary
from clerkwork.schemas import BIGINT, build_schema

THRESHOLD = 0.95
CELL_SIZE = 256
BLOCK_SIZE = 1024

# Maximum distance to a nearby cell border, in standard deviations of a linked pair's displacement across it.
BORDER_MARGIN = 1.5

_LINK_STATS_SCHEMA = build_schema(node=BIGINT, n_links=BIGINT, lowest=BIGINT)


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    cell_size: int = CELL_SIZE,
    block_size: int = BLOCK_SIZE,
    border_reach: float = BORDER_MARGIN,
    sample_components: int = MAX_SAMPLE_COMPONENTS,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id, embedding``.

    ``n_links`` is the number of other vectors linked directly. The smallest id in each connected component is kept.
    A cell's centroids are fitted on a sample of at most ``sample_components`` vector components.
    """
    rows, points = _deduplicate_vectors(vectors)
    cells = assign_cells(
        points, CellConfig(threshold, cell_size, border_reach, sample_components)
    )
    block_counts = cells.groupBy("cell").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    cells = cells.groupBy("node").agg(collect_list("cell").alias("cells"))
    cell_members = join_summary(
        points.select("node", "copies", "vector"), cells, ["node"]
    ).withColumn("cell", explode("cells"))
    tiles = (
        join_summary(cell_members, block_counts, ["cell"])
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "tile",
            xxhash64("cell", least("block", "other"), greatest("block", "other")),
        )
    )
    link_stats = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_compare_tiles, threshold), _LINK_STATS_SCHEMA)
    )
    link_stats = stored(link_stats, "embedding-links")

    edges = link_stats.where(col("node") != col("lowest")).select(
        col("node").alias("a"), col("lowest").alias("b")
    )
    node_stats = join_summary(
        link_stats.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        connected_components(edges),
        ["node"],
    )
    points = join_summary(points.drop("vector"), node_stats, ["node"], "left")
    points = stored(
        points.withColumn("component", coalesce("component", "node")),
        "embedding-groups",
    )
    component_ids = points.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    points = join_summary(points, component_ids, ["component"])
    component_id = coalesce("component_id", "vec_id")
    return join_summary(rows.drop("vector"), points, ["key"], "left").select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame, result: DataFrame, threshold: float = THRESHOLD, every: int = 20
) -> float:
    """Return the fraction of true links found in ``result``, for rows whose id is divisible by ``every``.

    The sampled rows are compared with all vectors of the same dimension by brute force, in blocks.
    Recall is 1 if there are no true links.
    """
    rows, points = _deduplicate_vectors(vectors)
    is_query = col("vec_id") % every == 0
    queries = stored(
        join_summary(rows.where(is_query), points.select("key"), ["key"]).select(
            "vector"
        ),
        "recall-queries",
    )
    queries = queries.withColumn("size", size("vector"))
    n_queries, n_components = queries.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    n_blocks = 1 + n_components // MAX_SAMPLE_COMPONENTS
    true_links = -n_queries
    for block in range(n_blocks):
        query_block = queries.where(
            pmod(xxhash64("vector"), lit(n_blocks)) == block
        ).toArrow()
        if len(query_block):
            queries_by_dim = {
                dim: normalize_rows(batch["vector"])
                for dim, batch in _split_by_dimension(
                    query_block.combine_chunks().to_batches()
                )
            }
            broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
                queries_by_dim
            )
            match_counts = points.mapInArrow(
                partial(_count_matches, broadcast_queries, threshold), "matches long"
            )
            true_links += match_counts.agg(F.sum("matches")).first()[0]
    return (
        (result.where(is_query).agg(F.sum("n_links")).first()[0] or 0) / true_links
        if true_links
        else 1.0
    )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their hash ``key``, and the distinct valid vectors with their dimension as ``size``."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    rows = vectors.select(
        col("vec_id").cast("long"),
        when(is_finite & exists(vector, lambda x: x != 0), vector),
    )
    rows = rows.toDF("vec_id", "vector")
    key_hashes = (
        xxhash64(lit(seed), size("vector"), "vector").alias(f"half{seed}")
        for seed in (0, 1)
    )
    rows = rows.withColumn("key", struct(*key_hashes))
    points = (
        rows.where(col("vector").isNotNull())
        .groupBy("key")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("size", size("vector"))
    )
    return rows, stored(
        points.withColumn("node", monotonically_increasing_id()), "points"
    )


def _split_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dims = batch["size"].to_numpy()
        for dim in np.unique(dims).tolist():
            yield dim, batch.filter(pa.array(dims == dim))


def _compare_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node's link count and lowest reachable node per tile.

    A pair is counted only in the first cell that both nodes share.
    """
    for group in iter_groups(batches, "tile"):
        tile = pa.concat_batches(list(group))
        block = tile["block"].to_numpy()
        other_block = tile["other"].to_numpy()
        left = np.flatnonzero(block <= other_block)
        right = np.flatnonzero(block >= other_block)
        unit_vectors = normalize_rows(tile["vector"])
        is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if block[0] == other_block[0]:
            is_linked = np.triu(is_linked, 1)
        if not is_linked.any():
            continue

        cells = tile["cells"].flatten().to_numpy()
        is_earlier = cells < tile["cell"][0].as_py()
        earlier_cells, cell_indices = np.unique(cells[is_earlier], return_inverse=True)
        membership = np.zeros((len(tile), len(earlier_cells)), np.float32)
        membership[
            np.repeat(np.arange(len(tile)), tile["cells"].value_lengths())[is_earlier],
            cell_indices,
        ] = 1
        rows, columns = np.nonzero(
            is_linked & (membership[left] @ membership[right].T == 0)
        )
        rows, columns, copies = left[rows], right[columns], tile["copies"].to_numpy()
        n_links = np.bincount(rows, copies[columns], len(tile)) + np.bincount(
            columns, copies[rows], len(tile)
        )
        nodes = tile["node"].to_numpy()
        order = np.argsort(nodes)
        rank = np.argsort(order)
        linked_indices, root_indices = (
            order[ranks]
            for ranks in local_connected_components(rank[rows], rank[columns])
        )
        yield pa.record_batch(
            [
                nodes[linked_indices],
                n_links[linked_indices].astype(int),
                nodes[root_indices],
            ],
            _LINK_STATS_SCHEMA.names,
        )


def _count_matches(
    queries: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for dim, batch in _split_by_dimension(batches):
        query_vectors = queries.value.get(dim, np.zeros((0, dim)))
        for chunk in iter_chunks(batch, len(query_vectors)):
            matches = (
                normalize_rows(chunk["vector"]) @ query_vectors.T >= threshold
            ).sum(axis=1)
            yield pa.record_batch(
                {"matches": [int(matches @ chunk["copies"].to_numpy())]}
            )
