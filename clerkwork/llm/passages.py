"""Find the maximal repeats of windows shared between documents, with all their occurrences.

1. Shuffle junction segments by anchor and compute their boundaries; see ``junctions``. Two boundaries delimit
   a *run*: windows that all occur at the same locations, identified by the first of those locations.
2. A run's passage can only extend over more frequent windows. Each block reports the context shared by its
   occurrences of the run. The common prefix of many strings equals that of their minimum and maximum, so
   even a passage that occurs everywhere needs only partial aggregates.
3. A passage that extends into an equally frequent run belongs to that run too. Such runs are merged in the
   block of their first occurrence, which also supplies the passage bytes.

The number of stages is independent of passage length. Identical strings within a block are shuffled only once,
and everything a block sends to one task is packed into a single row.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    inline,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import LongType

from clerkwork.llm.batches import (
    MB,
    binary_array,
    chunk_ranges_by_weight,
    flat_bytes,
    iter_groups,
    is_in,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from clerkwork.llm.junctions import (
    BOUNDARY_DTYPE,
    COPY_DTYPE,
    POSITION_MASK,
    SEGMENT_COUNT_DTYPE,
    Block,
    common_prefix_lengths,
    find_boundaries,
    previous_not_greater,
    count_segments,
    propagate_boundaries_to_copies,
)
from clerkwork.llm.suffix_arrays import split_into_segments
from clerkwork.llm.tables import get_shuffle_partitions, stored
from clerkwork.operators.joins import join_summary

TEXT_BYTES_PER_BLOCK = 4 * MB

_SEGMENT_COUNTS_SCHEMA = (
    "bucket int, block int, tallies binary, strings binary, copies binary"
)
_BOUNDARIES_SCHEMA = "block int, boundaries binary, copies binary"
_RUNS_SCHEMA = (
    "run long, n long, length long, first_doc_id long, before binary, after binary, "
    "excerpt binary, excerpt_at long, doc_ids array<long>, starts array<int>"
)
_PASSAGES_SCHEMA = (
    "run long, lead long, passage binary, n_occurrences long, first_doc_id long"
)


def find_maximal_passages(
    texts: DataFrame, text_bytes: int, marks: DataFrame, hot: Broadcast, min_length: int
) -> DataFrame:
    """Return ``passage, n_occurrences, first_doc_id, doc_id, start`` for the ``doc_id, text`` rows of ``texts``.

    ``marks`` has a ``doc_id, mark`` row for each junction anchor shared between documents; ``hot`` holds the frequent anchors.
    """
    n_blocks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        ceil(text_bytes / TEXT_BYTES_PER_BLOCK),
    )
    block_id = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int").alias("block")
    n_partitions = min(n_blocks, max(get_shuffle_partitions(texts), n_blocks // 4))

    def cogroup_by_block(df: DataFrame, func: partial, schema: str) -> DataFrame:
        sides = (
            texts.select(block_id, "doc_id", col("text").cast("binary").alias("text")),
            df,
        )
        grouped_texts, grouped_rows = (
            side.repartition(n_partitions, "block").groupBy("block") for side in sides
        )
        return grouped_texts.cogroup(grouped_rows).applyInArrow(func, schema)

    boundaries = (
        cogroup_by_block(
            marks.select(block_id, "mark"),
            partial(_pack_segment_counts, min_length, n_blocks, hot),
            _SEGMENT_COUNTS_SCHEMA,
        )
        .repartitionById(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_pack_boundaries, min_length), _BOUNDARIES_SCHEMA)
    )
    runs = stored(
        cogroup_by_block(
            stored(boundaries, "boundaries"),
            partial(_summarize_runs, min_length),
            _RUNS_SCHEMA,
        ),
        "runs",
    )
    run_extents = runs.groupBy("run", "n", "length").agg(
        *(
            F.min(name).alias(name)
            for name in ("first_doc_id", "excerpt", "excerpt_at")
        ),
        *(
            _common_prefix_bytes(F.min(side), F.max(side)).alias(side)
            for side in ("before", "after")
        ),
    )
    run_extents = (
        run_extents.withColumn("block", shiftright("run", 32))
        .repartition(n_partitions, "block")
        .groupBy("block")
    )
    passages = stored(
        run_extents.applyInArrow(
            lambda table: _assemble_passages(min_length, table), _PASSAGES_SCHEMA
        ),
        "passages",
    )
    occurrences = join_summary(
        runs.select("run", "doc_ids", "starts"), passages, ["run"]
    )
    return occurrences.select(
        *passages.columns, inline(arrays_zip("doc_ids", "starts"))
    ).select(
        "passage",
        "n_occurrences",
        "first_doc_id",
        col("doc_ids").alias("doc_id"),
        (col("starts") - col("lead")).alias("start"),
    )


def _build_block(key: tuple, texts: pa.Table) -> Block:
    """Build a block from the sorted, deduplicated rows, so that positions are consistent across stages."""
    texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    doc_ids = texts["doc_id"].to_numpy()
    strings = texts["text"].combine_chunks()
    is_distinct = np.ones(len(texts), bool)
    is_distinct[1:] = (doc_ids[1:] != doc_ids[:-1]) | pc.not_equal(
        strings[1:], strings[:-1]
    ).to_numpy(False)
    return Block(
        key[0].as_py(), *flat_bytes(strings.filter(is_distinct)), doc_ids[is_distinct]
    )


def _pack_segment_counts(
    min_length: int,
    buckets: int,
    hot: Broadcast,
    key: tuple,
    texts: pa.Table,
    marks: pa.Table,
) -> pa.Table:
    """Pack segment counts into one row per anchor bucket. A final row holds the copies, which are only routed back to the block."""
    block = _build_block(key, texts)
    segments = split_into_segments(block.data, block.offsets, min_length - 1)
    segments = segments.where(
        is_in(segments.anchor.astype(np.int32), marks["mark"].combine_chunks())
    )
    segment_counts, strings, copies = count_segments(
        block, segments, is_in(segments.anchor, pa.array(hot.value)), min_length
    )
    order, bucket_ids, bounds = _group_by_key(segment_counts["anchor"] % buckets)
    data, offsets = flat_bytes(strings.take(order))
    bounds = np.append(bounds, len(order))
    return pa.table(
        {
            "bucket": np.append(bucket_ids, block.number).astype(np.int32),
            "block": np.full(len(bucket_ids) + 1, block.number, np.int32),
            "tallies": _compress_records(segment_counts[order], bounds),
            "strings": _compress_records(data, offsets[bounds]),
            "copies": _compress_records(
                copies, np.append(np.zeros(len(bucket_ids) + 1, np.int64), len(copies))
            ),
        }
    )


def _pack_boundaries(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the boundaries in each bucket and pack them into one row per block."""
    for group in iter_groups(batches, "bucket"):
        bucket = pa.concat_batches(list(group))
        segment_counts = _decompress_records(bucket["tallies"], SEGMENT_COUNT_DTYPE)
        strings = binary_array(
            _decompress_records(bucket["strings"], np.uint8),
            sizes_to_offsets(segment_counts["size"]),
        )
        order, _, bounds = _group_by_key(segment_counts["anchor"])
        results = [(np.empty(0, BOUNDARY_DTYPE), np.empty(0, np.int64))]
        for start, stop in chunk_ranges_by_weight(
            np.diff(sizes_to_offsets(segment_counts["size"][order])[bounds]), MB // 2
        ):
            indices = order[bounds[start] : bounds[stop]]
            results.append(
                find_boundaries(
                    segment_counts[indices], strings.take(indices), min_length
                )
            )
        boundaries, block_ids = map(np.concatenate, zip(*results, strict=True))
        order, block_ids, bounds = _group_by_key(block_ids.astype(np.int32))
        columns = ["block", "boundaries", "copies"]
        copy_rows = bucket.filter(bucket["copies"].is_valid())
        yield pa.record_batch(
            [
                block_ids,
                _compress_records(boundaries[order], bounds),
                pa.nulls(len(block_ids), "binary"),
            ],
            columns,
        )
        yield pa.record_batch(
            [
                copy_rows["block"],
                pa.nulls(len(copy_rows), "binary"),
                copy_rows["copies"],
            ],
            columns,
        )


def _summarize_runs(
    min_length: int, key: tuple, texts: pa.Table, packs: pa.Table
) -> pa.Table:
    """Return each run's occurrences in a block, with their shared context ``before`` (reversed) and ``after`` it.

    The block containing a run's first occurrence also emits an ``excerpt``: the run with that context around it.
    """
    block = _build_block(key, texts)
    boundaries = propagate_boundaries_to_copies(
        _decompress_records(packs["boundaries"], BOUNDARY_DTYPE),
        _decompress_records(packs["copies"], COPY_DTYPE),
    )
    positions = boundaries["at"].astype(np.int64)
    counts = boundaries["n"]
    shared_idx = np.flatnonzero(counts)
    order, run_ids, bounds = _group_by_key(boundaries["run"][shared_idx])
    shared_idx = shared_idx[order]
    group_starts = bounds[:-1]
    group_sizes = np.diff(bounds)
    start = positions[shared_idx]
    stop = positions[shared_idx + 1] + min_length - 1
    doc_idx = np.searchsorted(block.offsets, start, "right") - 1
    min_start = positions[previous_not_greater(counts)[shared_idx] + 1]
    # Read one extra byte to tell whether the next run of equal or lower frequency belongs to the same passage.
    next_idx = len(counts) - 1 - previous_not_greater(counts[::-1])[::-1][shared_idx]
    max_stop = np.minimum(positions[next_idx] + min_length, block.offsets[doc_idx + 1])

    def common_context_lengths(
        data: np.ndarray, context_starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        limits = np.repeat(np.minimum.reduceat(max_lengths, group_starts), group_sizes)
        return np.minimum.reduceat(
            common_prefix_lengths(
                data,
                context_starts,
                np.repeat(context_starts[group_starts], group_sizes),
                limits,
            ),
            group_starts,
        )

    reversed_data = block.data[::-1]
    reversed_start = len(block.data) - start
    n_before = common_context_lengths(reversed_data, reversed_start, start - min_start)
    n_after = common_context_lengths(block.data, stop, max_stop - stop)
    length = (stop - start)[group_starts]
    excerpt_start = start[group_starts] - n_before
    is_first = run_ids >> 32 == block.number
    excerpts = _extract_excerpts(
        block.data, excerpt_start, (n_before + length + n_after) * is_first
    )
    return pa.table(
        {
            "run": run_ids,
            "n": counts[shared_idx[group_starts]],
            "length": length,
            "first_doc_id": np.minimum.reduceat(block.doc_ids[doc_idx], group_starts),
            "before": _extract_excerpts(
                reversed_data, reversed_start[group_starts], n_before
            ),
            "after": _extract_excerpts(block.data, stop[group_starts], n_after),
            "excerpt": pc.if_else(is_first, excerpts, None),
            "excerpt_at": pa.array(excerpt_start, mask=~is_first),
            "doc_ids": list_array(block.doc_ids[doc_idx], bounds),
            "starts": list_array(
                (start - block.offsets[doc_idx]).astype(np.int32), bounds
            ),
        }
    )


@arrow_udf(LongType())
def _common_prefix_bytes(left: pa.Array, right: pa.Array) -> pa.Array:
    data, offsets = flat_bytes(pa.concat_arrays([left, right]))
    starts = offsets[:-1].reshape(2, -1)
    sizes = np.diff(offsets).reshape(2, -1)
    return pa.array(common_prefix_lengths(data, *starts, sizes.min(axis=0)))


def _assemble_passages(min_length: int, run_extents: pa.Table) -> pa.Table:
    """Build the passages that first occur in this block. Each is keyed by its first run and starts ``lead`` bytes before it."""
    run_extents = run_extents.sort_by([("n", "ascending"), ("run", "ascending")])
    run_ids, counts, length, n_before, n_after = (
        run_extents[name].to_numpy()
        for name in ("run", "n", "length", "before", "after")
    )
    start = run_ids & POSITION_MASK
    stop = start + length + n_after
    is_passage_start = np.ones(len(run_ids), bool)
    is_passage_start[1:] = (counts[1:] != counts[:-1]) | (
        start[1:] + min_length > stop[:-1]
    )
    start = (start - n_before)[is_passage_start]
    stop = stop[np.roll(is_passage_start, -1)]
    excerpt_starts = run_extents["excerpt_at"].to_numpy()
    sizes = pc.binary_length(run_extents["excerpt"]).to_numpy()
    data = np.zeros((excerpt_starts + sizes).max(), np.uint8)
    for chunk in (slice(*bounds) for bounds in chunk_ranges_by_weight(sizes, MB)):
        data[concat_ranges(excerpt_starts[chunk], sizes[chunk])] = flat_bytes(
            run_extents["excerpt"][chunk].combine_chunks()
        )[0]
    return pa.table(
        {
            "run": run_ids[is_passage_start],
            "lead": n_before[is_passage_start],
            "passage": _extract_excerpts(data, start, stop - start),
            "n_occurrences": counts[is_passage_start],
            "first_doc_id": run_extents["first_doc_id"].filter(is_passage_start),
        }
    )


def _extract_excerpts(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.ChunkedArray:
    chunks = (slice(*bounds) for bounds in chunk_ranges_by_weight(sizes + 1, MB))
    arrays = [
        binary_array(
            data[concat_ranges(starts[chunk], sizes[chunk])],
            sizes_to_offsets(sizes[chunk]),
        )
        for chunk in chunks
    ]
    return pa.chunked_array(arrays, pa.binary())


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices, the distinct keys, and the group offsets in sorted order."""
    order = np.argsort(keys, kind="stable")
    group_starts = find_run_starts(keys[order])
    return order, keys[order[group_starts]], np.append(group_starts, len(keys))


def _compress_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compress the records between consecutive bounds into one binary value each; empty ranges become null."""
    compress = zstandard.ZstdCompressor(level=1).compress
    packs = [
        compress(records[start:stop].tobytes()) if start < stop else None
        for start, stop in pairwise(bounds)
    ]
    return pa.array(packs, pa.binary())


def _decompress_records(
    packs: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            map(zstandard.ZstdDecompressor().decompress, packs.drop_null().to_pylist())
        ),
        kind,
    )
