"""Cluster vectors into overlapping cells of bounded size using hierarchical spherical k-means.

All vectors of the same dimension start in one cell. At each level, one task fits an oversized cell's centroids
on a bounded sample. The cell's vectors are sharded across many tasks, each with a copy of those centroids, and
assigned to the nearest child cell and to any whose boundary is close. Nothing is collected or broadcast.

Boundaries cannot separate a dense cluster of near-duplicates, so below the first level a cell is only split,
regardless of its size, if that would at least halve its number of candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from clerkwork.llm.batches import (
    chunk_ranges_by_weight,
    iter_groups,
    list_array,
    sizes_to_offsets,
)
from clerkwork.llm.tables import stored
from clerkwork.operators.joins import join_summary

# Maximum total number of vector components in a cell's sample, which also has at least 16 vectors per centroid.
MAX_SAMPLE_COMPONENTS = 1 << 22

# Overlap makes cells several times larger than ``cell_size``. Cells that reach this multiple are split again.
OVERSIZED_CELL_FACTOR = 16

_COMPONENTS_PER_SHARD = 1 << 20
_KMEANS_ITERATIONS = 8
_MAX_PRODUCTS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class CellConfig:
    """Cosine similarity threshold for a match, target vectors per centroid, and boundary overlap margin.

    ``border_reach`` is measured in standard deviations of a matching pair's displacement across the boundary.
    """

    threshold: float
    cell_size: int
    border_reach: float
    sample_components: int = MAX_SAMPLE_COMPONENTS


def assign_cells(points: DataFrame, shape: CellConfig) -> DataFrame:
    """Return one ``node, cell`` row per cell membership, given a materialized table of distinct ``node, vector``."""
    members = points.select("node", size("vector").cast("long").alias("cell"))
    finalized = []
    for level in count():
        min_split_size = shape.cell_size * (OVERSIZED_CELL_FACTOR if level else 2)
        oversized_cells = stored(
            members.groupBy("cell").count().where(col("count") >= min_split_size),
            "crowded-cells",
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.union, finalized, members)
        cell_vectors = join_summary(
            join_summary(members, oversized_cells, ["cell"]),
            points.select("node", "vector"),
            ["node"],
        )
        centroids = stored(
            _compute_centroids(cell_vectors, shape, must_pay=level > 0), "centroids"
        )
        cells_to_split = centroids.select("cell", "shares")
        finalized.append(join_summary(members, cells_to_split, ["cell"], "anti"))
        assignments = stored(
            _placed(
                join_summary(cell_vectors, cells_to_split, ["cell"]), centroids, shape
            ),
            "cells",
        )
        members = assignments.withColumn("child", explode("children"))
        members = members.select("node", xxhash64("cell", "child").alias("cell"))


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_chunks(rows, products_per_row: int) -> Iterator:
    return (
        rows[start:stop]
        for start, stop in chunk_ranges_by_weight(
            np.full(len(rows), products_per_row), _MAX_PRODUCTS_PER_CHUNK
        )
    )


def deduplicate_seeds(seeds: np.ndarray, threshold: float) -> np.ndarray:
    """Drop unit vectors that are within twice the threshold angle of an earlier one.

    Boundaries cannot separate a dense cluster of near-duplicates. With many centroids inside it, each vector would
    be assigned to nearly all of their cells, and the whole cluster would be compared again in each one.
    """
    max_similarity = 2 * threshold**2 - 1
    return seeds[
        [not (seeds[:i] @ seed >= max_similarity).any() for i, seed in enumerate(seeds)]
    ]


def _compute_centroids(
    cell_vectors: DataFrame, shape: CellConfig, must_pay: bool
) -> DataFrame:
    """Return the flattened centroids and the shard count (``shares``) of each cell to be split."""
    sample_size = ceil(shape.sample_components / size("vector"))
    sample = cell_vectors.withColumn("draw", xxhash64("cell", "vector")).where(
        pmod("draw", "count") < sample_size
    )
    return (
        sample.repartition("cell")
        .sortWithinPartitions("cell", "draw")
        .mapInArrow(
            partial(_fit_cell_centroids, shape, must_pay),
            "cell long, shares long, vector array<double>",
        )
    )


def _placed(
    cell_vectors: DataFrame, centroids: DataFrame, shape: CellConfig
) -> DataFrame:
    """Assign each node to ``children`` of its cell. Centroids are sent to each shard as a row with a null node."""

    def add_partition_key(df: DataFrame, shard: Column) -> DataFrame:
        partition_key = xxhash64("cell", "share").alias("part")
        return df.withColumn("share", shard).select(
            partition_key, "node", "cell", "vector"
        )

    centroids = centroids.withColumn("node", lit(None).cast("long"))
    return (
        add_partition_key(
            centroids, explode(sequence(lit(0).cast("long"), col("shares") - 1))
        )
        .union(add_partition_key(cell_vectors, pmod(xxhash64("node"), "shares")))
        .repartition("part")
        .sortWithinPartitions("part", asc_nulls_first("node"))
        .mapInArrow(
            partial(_assign_child_cells, shape),
            "node long, cell long, children array<int>",
        )
    )


def _fit_cell_centroids(
    shape: CellConfig, must_pay: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in iter_groups(batches, "cell"):
        sample_batch = pa.concat_batches(list(group))
        n_points = sample_batch["count"][0].as_py()
        dimensions = len(sample_batch["vector"][0])
        sample = normalize_rows(
            sample_batch["vector"][: max(1, shape.sample_components // dimensions)]
        )
        seeds = sample[
            : max(
                1,
                min(
                    n_points // shape.cell_size, len(sample) // 16, 4 * isqrt(n_points)
                ),
            )
        ]
        centroids = _spherical_k_means(
            sample, deduplicate_seeds(seeds, shape.threshold)
        )
        if must_pay:
            child_sizes = sum(
                _find_nearby_cells(chunk, centroids, shape).sum(axis=0)
                for chunk in iter_chunks(sample, len(centroids))
            )
            if 2 * child_sizes @ child_sizes > len(sample) ** 2:
                continue
        n_shards = 1 + n_points * dimensions // _COMPONENTS_PER_SHARD
        yield pa.record_batch(
            {
                "cell": sample_batch["cell"][:1],
                "shares": [n_shards],
                "vector": [centroids.ravel()],
            }
        )


def _spherical_k_means(sample: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in iter_chunks(sample, len(centroids))
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    return centroids


def _find_nearby_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, shape: CellConfig
) -> np.ndarray:
    """Mark each vector's nearby cells. Distance to a boundary is the similarity gap divided by the centroid distance."""
    margin = shape.border_reach * sqrt(
        (2 - 2 * shape.threshold) / unit_vectors.shape[1]
    )
    similarities = unit_vectors @ centroids.T
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[similarities.argmax(axis=1)] @ centroids.T, 0)
    )
    return (
        similarities.max(axis=1, keepdims=True) - similarities
        <= margin * centroid_distances
    )


def _assign_child_cells(
    shape: CellConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in iter_groups(batches, "part"):
        for batch in group:
            if batch["node"].null_count:
                flat_centroids = batch["vector"][0].values.to_numpy()
                batch = batch.slice(1)
            if len(batch):
                centroids = flat_centroids.reshape(-1, len(batch["vector"][0]))
                for chunk in iter_chunks(batch, len(centroids)):
                    is_nearby = _find_nearby_cells(
                        normalize_rows(chunk["vector"]), centroids, shape
                    )
                    children = list_array(
                        np.nonzero(is_nearby)[1].astype(np.int32),
                        sizes_to_offsets(is_nearby.sum(axis=1)),
                    )
                    yield chunk.select(["node", "cell"]).append_column(
                        "children", children
                    )
