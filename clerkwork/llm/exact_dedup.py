"""Exact deduplication that avoids shuffling the most frequently duplicated texts.

Misra-Gries summaries identify candidate heavy-hitter digests. An exact count verifies them and picks the
id to keep for each (the winner). The winners are broadcast, so their duplicates are resolved map-side.
The summaries guarantee that all remaining digests are rare, so those go through a regular shuffle.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
Exactly one row is kept per group of duplicates: the one with the smallest ``doc_id``, with nulls last.
Texts are never truncated. Empty input produces empty output, and extra input columns never cause
name collisions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    regexp_replace,
    row_number,
    sha2,
    unhex,
)

from clerkwork.llm.tables import doc_id, stored, row_struct, text_or_empty
from clerkwork.operators.joins import join_summary, filter_by_keys

# Digests in more than 1 / (NUM_COUNTERS + 1) of the rows skip the shuffle; at most NUM_COUNTERS winners are broadcast.
NUM_COUNTERS = 16_384

# Matches whitespace runs that are not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def find_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the text's SHA-256 ``digest`` for each input row."""
    digests = stored(docs.select(doc_id(), _normalized_text_digest()), "digests")
    with_winners = _join_winners(digests, find_frequent_digests(digests, counters))
    known_duplicates = with_winners.where(_is_known_duplicate()).select(
        "doc_id",
        col("winner").alias("keep_id"),
        "group_size",
        lit(False).alias("kept"),
        "digest",
    )
    digest_window = Window.partitionBy("digest")
    remaining = with_winners.where(~_is_known_duplicate()).select(
        "doc_id",
        F.min("doc_id").over(digest_window).alias("keep_id"),
        coalesce("group_size", count("*").over(digest_window)).alias("group_size"),
        (_row_number_in_group() == 1).alias("kept"),
        "digest",
    )
    return known_duplicates.unionByName(remaining)


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``docs`` with exact duplicates removed, preserving all columns.

    Duplicates are identified by digest, and rows are then filtered by id. A text is rehashed only if its
    id is shared by both a kept row and a dropped row.
    """
    dedup_results = stored(
        find_exact_duplicates(docs, counters).select("doc_id", "digest", "kept"),
        "verdicts",
    )
    flags_by_id = dedup_results.groupBy("doc_id").agg(
        bool_and("kept").alias("all_stay"), bool_or("kept").alias("any_stays")
    )
    duplicate_ids = stored(flags_by_id.where(~col("all_stay")), "losing-ids")
    kept_docs = filter_by_keys(
        docs.select(row_struct(), doc_id()), duplicate_ids.select("doc_id"), "left_anti"
    ).select("row.*")
    ambiguous_ids = duplicate_ids.where("any_stays").select("doc_id")
    if ambiguous_ids.isEmpty():
        return kept_docs
    ambiguous_docs = filter_by_keys(
        docs.select(row_struct(), doc_id(), "text"), ambiguous_ids, "left_semi"
    )
    kept_keys = dedup_results.where("kept").drop("kept")
    resolved_docs = join_summary(
        ambiguous_docs.select("row", "doc_id", _normalized_text_digest()),
        kept_keys,
        kept_keys.columns,
        "left_semi",
    )
    return kept_docs.union(resolved_docs.dropDuplicates(["digest"]).select("row.*"))


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest, winner, group_size`` for exactly the duplicated digests in over ``1 / (counters + 1)`` of rows."""
    summaries = digests.select("digest").mapInArrow(
        partial(_misra_gries_summary, counters), "digest binary, weight long"
    )
    # Merge the summaries by summing weights and keeping the top counters; this preserves the Misra-Gries guarantee.
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(desc("weight"), "digest").limit(counters).select("digest")
    )
    verified = (
        digests.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("winner"), count("*").alias("group_size"))
        .where(col("group_size") > max(1, digests.count() // (counters + 1)))
    )
    return stored(verified, "frequent-digests")


def _misra_gries_summary(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary: add each batch, then decrement all counters until at most ``counters`` remain."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "weight": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_weights = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        counts = pa.concat_tables([summary, batch_weights]).group_by(
            "digest", use_threads=False
        )
        counts = counts.aggregate([("weight", "sum")])
        weights = counts["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([counts["digest"], weights], schema=summary.schema).filter(
            weights > 0
        )
    yield from summary.to_batches()


def _normalized_text_digest() -> Column:
    return unhex(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    ).alias("digest")


def _join_winners(df: DataFrame, winners: DataFrame) -> DataFrame:
    return df.join(broadcast(winners), "digest", "left")


def _is_known_duplicate() -> Column:
    return col("winner").isNotNull() & ~col("winner").eqNullSafe(col("doc_id"))


def _row_number_in_group() -> Column:
    return row_number().over(
        Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"))
    )
