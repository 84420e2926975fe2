"""Find and remove exact duplicate passages across documents, using suffix arrays built per anchor.

1. Texts are split into overlapping segments such that identical windows of ``min_length`` bytes always fall
   in segments with the same anchor. A shuffle of anchor hashes finds the anchors shared between documents.
2. Only the segments of shared anchors are shuffled. Each task builds an enhanced suffix array over its
   distinct segments and scans it for maximal repeats.

To limit skew, hot passages are combined map-side before both shuffles, and the segments of a hot anchor
are split into windows and spread across partitions. ``find_repeat_groups`` also uses step 1, after which
the ``passages`` module extends the repeats across segment boundaries.

Texts are processed as UTF-8 bytes, null is treated as empty, and matches never cross document boundaries.
Rows with a null ``doc_id`` are excluded from matching and left intact. Rows with the same id do not count
as duplicates of each other. Texts are never truncated. Empty input yields no rows, and extra input columns
cannot cause name collisions.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, flatten, lit, pmod

from clerkwork.llm.batches import (
    MB,
    binary_array,
    split_by_text_size,
    flat_bytes,
    iter_groups,
    is_in,
    list_array,
    concat_ranges,
    find_run_starts,
    rebatch_by_group,
)
from clerkwork.llm.passages import find_maximal_passages
from clerkwork.llm.suffix_arrays import (
    MIN_REPEAT_LENGTH,
    RepeatGroups,
    Segments,
    merge_spans,
    split_into_segments,
    gather_spans,
    find_maximal_repeats,
    split_into_windows,
)
from clerkwork.llm.tables import (
    doc_id,
    get_shuffle_partitions,
    stored,
    total_text_bytes,
    text_or_empty,
)
from clerkwork.operators.joins import join_summary

MIN_LENGTH = 50

# Anchors in at least this many documents are spread across partitions, most frequent first. Only affects task skew.
HOT_ANCHOR_DOCS = 4096
_MAX_HOT_ANCHORS = 1_000_000

# Number of passes used to process the shared anchors. More passes need less scratch disk but take longer.
NUM_PASSES = 2

_BATCH_BYTES = 4 * MB
_TEXT_BYTES_PER_BUCKET = 16 * MB

_SEGMENTS_SCHEMA = "anchor long, doc_id long, version int, starts array<int>, length int, segment binary"
# A span is packed into one long: start in the high 32 bits, stop in the low 32 bits.
_SPANS_SCHEMA = "doc_id long, version int, span long"
_REMOVAL_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, stop: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_anchor_docs: int = HOT_ANCHOR_DOCS,
    num_passes: int = NUM_PASSES,
) -> DataFrame:
    """Remove every byte in a ``min_length``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id, n_bytes, n_removed``, the merged ``removed`` spans as
    ``(start, stop)`` byte offsets, and the ``kept`` bytes, which may contain partial UTF-8 characters.
    """
    join_keys, span_dfs = ["doc_id", "version"], []
    for segments in _find_shared_segments(
        docs, min_length, hot_anchor_docs, num_passes
    ):
        spans = _partition_by_anchor(segments).mapInArrow(
            partial(_emit_duplicate_spans, min_length), _SPANS_SCHEMA
        )
        span_dfs.append(
            stored(
                spans.groupBy(join_keys).agg(collect_list("span").alias("spans")),
                "repeated-spans",
            )
        )
    spans = (
        reduce(DataFrame.union, span_dfs)
        .groupBy(join_keys)
        .agg(flatten(collect_list("spans")).alias("spans"))
    )
    return join_summary(_versioned_texts(docs), spans, join_keys, "left").mapInArrow(
        _remove_spans, _REMOVAL_RESULT_SCHEMA
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_anchor_docs: int = HOT_ANCHOR_DOCS,
) -> DataFrame:
    """Return all occurrences of maximal repeats: ``passage, n_occurrences, first_doc_id, doc_id, start``.

    Each ``min_length``-byte substring shared by two documents is extended in both directions while all its
    occurrences match, and each resulting passage forms one group. A more frequent passage nested in a longer
    one forms its own group. A repeat made up entirely of more frequent substrings is represented by their
    groups, so the row count never exceeds the byte count. Rows with the same id and text are counted once.
    """
    _validate_min_length(min_length)
    text_bytes = total_text_bytes(docs)
    texts = _versioned_texts(docs).where(col("doc_id").isNotNull())
    marks, hot = _find_shared_anchor_marks(
        texts, text_bytes, min_length - 1, hot_anchor_docs
    )
    return find_maximal_passages(texts, text_bytes, marks, hot, min_length)


def _versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, version, text``, where ``version`` is a text hash that distinguishes rows with the same id."""
    return docs.select(
        doc_id(),
        F.hash(text_or_empty()).alias("version"),
        text_or_empty().alias("text"),
    )


def _partition_by_anchor(segments: DataFrame) -> DataFrame:
    return segments.repartition("anchor").sortWithinPartitions("anchor")


def _validate_min_length(min_length: int) -> None:
    if min_length < MIN_REPEAT_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_REPEAT_LENGTH}")


def _find_shared_segments(
    docs: DataFrame, min_length: int, hot_anchor_docs: int, num_passes: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass, containing the segments for that pass's subset of the shared anchors."""
    _validate_min_length(min_length)
    texts = _versioned_texts(docs).where(col("doc_id").isNotNull())
    all_marks, hot = _find_shared_anchor_marks(
        texts, total_text_bytes(docs), min_length, hot_anchor_docs
    )
    for pass_index in range(num_passes):
        marks = all_marks.where(pmod("mark", lit(num_passes)) == pass_index)
        marks = marks.groupBy("doc_id").agg(collect_list("mark").alias("marks"))
        yield join_summary(texts, marks, ["doc_id"]).mapInArrow(
            partial(_emit_segments, min_length, hot), _SEGMENTS_SCHEMA
        )


def _find_shared_anchor_marks(
    texts: DataFrame, text_bytes: int, min_length: int, hot_anchor_docs: int
) -> tuple[DataFrame, Broadcast]:
    """Return a ``doc_id, mark`` row for each shared anchor of each document, and a broadcast of the hot anchors."""
    num_partitions = get_shuffle_partitions(texts)
    buckets = num_partitions * max(
        1, ceil(text_bytes / _TEXT_BYTES_PER_BUCKET / num_partitions)
    )
    packed = texts.drop("version").mapInArrow(
        partial(_pack_anchors, min_length, buckets),
        "bucket int, anchors binary, doc_ids binary, weights binary",
    )
    shared_df = (
        packed.repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_emit_shared_anchors, hot_anchor_docs),
            "doc_id long, mark int, hot long, n_docs long",
        )
    )
    shared_df = stored(shared_df, "shared-anchors")

    hot_df = (
        shared_df.where(col("hot").isNotNull())
        .orderBy(desc("n_docs"), "hot")
        .limit(_MAX_HOT_ANCHORS)
    )
    hot = texts.sparkSession.sparkContext.broadcast(
        hot_df.select("hot").toArrow()["hot"].to_numpy()
    )
    return shared_df.where(col("mark").isNotNull()).select("doc_id", "mark"), hot


def _pack_anchors(
    min_length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each anchor to its bucket once per batch, weighted by its document count in that batch.

    The anchor's remaining documents are already known to share it, so they get weight zero and are
    bucketed by document id instead.
    """
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        segments = split_into_segments(*flat_bytes(batch["text"]), min_length)
        order = np.argsort(segments.anchor, kind="stable")
        anchors, doc_indices = segments.anchor[order], segments.owner[order]
        is_distinct = np.ones(len(anchors), bool)
        is_distinct[1:] = (anchors[1:] != anchors[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        anchors, doc_ids = (
            anchors[is_distinct],
            batch["doc_id"].to_numpy()[doc_indices[is_distinct]],
        )
        run_starts = find_run_starts(anchors)
        weights = np.zeros(len(anchors), np.int32)
        weights[run_starts] = np.diff(run_starts, append=len(anchors))

        bucket = (np.where(weights > 0, anchors, doc_ids) % buckets).astype(np.int32)
        order = np.lexsort((doc_ids, bucket))
        bounds = np.append(find_run_starts(bucket[order]), len(order))
        blocks = [
            binary_array(x[order].view(np.uint8), bounds * x.itemsize)
            for x in (anchors, doc_ids, weights)
        ]
        yield pa.record_batch(
            [bucket[order[bounds[:-1]]], *blocks],
            ["bucket", "anchors", "doc_ids", "weights"],
        )


def _emit_shared_anchors(
    hot_anchor_docs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a mark (the hash's low 32 bits) for each shared anchor of each document, plus a row per hot anchor."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "mark": pa.int32(),
            "hot": pa.int64(),
            "n_docs": pa.int64(),
        }
    )
    for group in iter_groups(batches, "bucket"):
        bucket = pa.concat_batches(list(group))
        anchors, doc_ids, weights = (
            flat_bytes(bucket[name])[0].view(dtype)
            for name, dtype in (
                ("anchors", np.int64),
                ("doc_ids", np.int64),
                ("weights", np.int32),
            )
        )
        unique_anchors, inverse = np.unique(anchors, return_inverse=True)
        n_docs = np.bincount(inverse, weights).astype(np.int64)
        shared = np.flatnonzero((weights == 0) | (n_docs[inverse] > 1))
        shared = shared[np.argsort(doc_ids[shared])]
        nulls = pa.nulls(len(shared))
        yield pa.record_batch(
            [doc_ids[shared], anchors[shared].astype(np.int32), nulls, nulls],
            schema=schema,
        )
        is_hot = n_docs >= hot_anchor_docs
        nulls = pa.nulls(is_hot.sum())
        yield pa.record_batch(
            [nulls, nulls, unique_anchors[is_hot], n_docs[is_hot]], schema=schema
        )


def _emit_segments(
    min_length: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the segments of shared anchors, each with all its ``starts`` within one document.

    Identical segments in a batch are emitted only for the smallest ``doc_id``. Occurrences in other documents
    are duplicates regardless of the rest of the corpus, so they are emitted as spans with a null ``segment``.
    """
    hot_anchors = pa.array(hot.value)
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        data, offsets = flat_bytes(batch["text"])
        doc_ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()

        def to_record_batch(segments: Segments, texts: pa.Array) -> pa.RecordBatch:
            codes = texts.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            key = (
                np.arange(len(texts))
                if texts.null_count
                else codes.astype(np.int64) * len(batch) + segments.owner
            )
            order = np.argsort(key, kind="stable")
            bounds = np.append(find_run_starts(key[order]), len(order))
            starts = list_array(
                (segments.start - offsets[segments.owner])[order].astype(np.int32),
                bounds,
            )
            doc_index, _, length, anchor = segments.where(order[bounds[:-1]])
            columns = [
                anchor,
                doc_ids[doc_index],
                versions[doc_index],
                starts,
                length.astype(np.int32),
            ]
            names = ["anchor", "doc_id", "version", "starts", "length", "segment"]
            return pa.record_batch([*columns, texts.take(order[bounds[:-1]])], names)

        def split_duplicates(segments: Segments) -> tuple[Segments, pa.Array, Segments]:
            texts = binary_array(*gather_spans(data, segments.start, segments.length))
            codes = texts.dictionary_encode().indices.to_numpy()
            min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, codes, doc_ids[segments.owner])
            is_duplicate = doc_ids[segments.owner] > min_doc_ids[codes]
            return (
                segments.where(~is_duplicate),
                texts.filter(~is_duplicate),
                segments.where(is_duplicate),
            )

        segments = split_into_segments(data, offsets, min_length)
        segments = segments.where(
            is_in(segments.anchor.astype(np.int32), batch["marks"].flatten())
        )
        segments, texts, duplicates = split_duplicates(segments)
        is_hot = is_in(segments.anchor, hot_anchors)
        yield to_record_batch(segments.where(~is_hot), texts.filter(~is_hot))
        windows, texts, duplicate_windows = split_duplicates(
            split_into_windows(data, segments.where(is_hot), min_length)
        )
        yield to_record_batch(windows, texts)

        duplicates = Segments(
            *map(np.concatenate, zip(duplicates, duplicate_windows, strict=True))
        )
        start, stop, first = merge_spans(
            duplicates.start + duplicates.owner,
            duplicates.start + duplicates.length + duplicates.owner,
        )
        doc_index = duplicates.owner[first]
        yield to_record_batch(
            Segments(
                doc_index, start - doc_index, stop - start, doc_ids[doc_index] + start
            ),
            pa.nulls(len(start), "binary"),
        )


def _emit_duplicate_spans(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the spans of all repeat group members outside their group's first document (smallest ``doc_id``)."""

    def pack_spans(
        rows: pa.RecordBatch, offset: np.ndarray, length: np.ndarray
    ) -> pa.RecordBatch:
        row = np.repeat(np.arange(len(rows)), rows["starts"].value_lengths())
        start = (row << 32) + rows["starts"].flatten().to_numpy() + offset[row]
        start, stop, first = merge_spans(start, start + length[row])
        span = (start << 32) + (stop & 0xFFFFFFFF)
        return (
            rows.select(["doc_id", "version"])
            .take(row[first])
            .append_column("span", pa.array(span))
        )

    for batch in rebatch_by_group(batches, "anchor"):
        known_duplicates = batch.filter(batch["segment"].is_null())
        yield pack_spans(
            known_duplicates,
            np.zeros(len(known_duplicates), np.int64),
            known_duplicates["length"].to_numpy(),
        )
        rows = batch.filter(batch["segment"].is_valid())
        if not len(rows):
            continue
        codes = rows["segment"].dictionary_encode().indices.to_numpy()
        doc_ids = rows["doc_id"].to_numpy()
        order = np.lexsort((doc_ids, codes))
        run_starts = find_run_starts(codes[order])
        occurrences = np.diff(run_starts, append=len(order))
        repeats = _find_segment_repeats(
            rows.take(order[run_starts]), occurrences > 1, min_length
        )
        group_min_doc_id = _aggregate_per_group(
            np.minimum, doc_ids[order[run_starts]], repeats
        )

        # Occurrences of a segment in later documents are covered by the whole-segment repeat, so shorter
        # repeats inside it only need to be checked for the occurrences in its own first document.
        n_in_first_doc = np.bincount(
            codes, doc_ids == doc_ids[order[run_starts]][codes]
        ).astype(np.int64)
        is_whole_segment = (
            repeats.length
            == rows["length"].to_numpy()[order[run_starts]][repeats.segment]
        )
        n_candidates = np.where(
            is_whole_segment,
            occurrences[repeats.segment],
            n_in_first_doc[repeats.segment],
        )
        row = order[concat_ranges(run_starts[repeats.segment], n_candidates)]
        member = np.repeat(np.arange(len(n_candidates)), n_candidates)
        is_duplicate = doc_ids[row] > group_min_doc_id[member]
        row, start = (
            row[is_duplicate],
            (row[is_duplicate] << 32) + repeats.offset[member[is_duplicate]],
        )
        start, stop, first = merge_spans(
            start, start + repeats.length[member[is_duplicate]]
        )
        yield pack_spans(
            rows.take(row[first]), start - (row[first] << 32), stop - start
        )


def _find_segment_repeats(
    distinct_rows: pa.RecordBatch, is_recurring: np.ndarray, min_length: int
) -> RepeatGroups:
    return find_maximal_repeats(
        *flat_bytes(distinct_rows["segment"]),
        distinct_rows["anchor"].to_numpy(),
        is_recurring,
        min_length,
    )


def _aggregate_per_group(
    agg_func: np.ufunc, segment_values: np.ndarray, repeats: RepeatGroups
) -> np.ndarray:
    """Aggregate per-segment values over each repeat group, and return the group's result for each member."""
    aggregates = agg_func.reduceat(segment_values[repeats.segment], repeats.firsts)
    return np.repeat(aggregates, np.diff(repeats.firsts, append=len(repeats.segment)))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        data, offsets = flat_bytes(batch["text"])
        spans = batch["spans"].flatten().to_numpy()
        doc_index = np.repeat(
            np.arange(len(batch)),
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
        )
        # Offset each text by one extra byte so that spans cannot merge across texts.
        base = offsets[doc_index] + doc_index
        start, stop, first = merge_spans(
            base + (spans >> 32), base + (spans & 0xFFFFFFFF)
        )
        doc_index, base = doc_index[first], base[first]
        bounds = np.concatenate(
            [
                [0],
                np.column_stack([start - doc_index, stop - doc_index]).ravel(),
                [len(data)],
            ]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        n_removed = np.bincount(doc_index, stop - start, len(batch)).astype(np.int64)
        removed = pa.StructArray.from_arrays(
            [start - base, stop - base], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "removed": list_array(
                    removed, np.searchsorted(doc_index, np.arange(len(batch) + 1))
                ),
                "kept": binary_array(
                    kept_bytes, offsets - np.pad(np.cumsum(n_removed), (1, 0))
                ),
            }
        )
