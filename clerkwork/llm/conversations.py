"""Helpers for ``conv_id, turn, role, text`` tables, where a single conversation may be too large for one task."""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    sha2,
    when,
    zeroifnull,
)

from clerkwork.llm.tables import text_or_empty
from clerkwork.operators.joins import join_summary_by_size
from clerkwork.storage import materialize

BLOCK_TURNS = 4096
BLOCK_KEY = ["conv_id", "block"]

# Null turn numbers sort first, and ties are broken by role and text.
TURN_ORDER = ["turn", "role", "text"]


def assign_blocks(turns_df: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Select the four conversation columns, replace null roles and texts with empty strings, and assign a ``block``.

    A conversation of up to ``block_turns`` rows goes into block 0 and is flagged ``whole``. A longer one is split
    into equal-width ranges of turn numbers, one per ``block_turns`` rows, numbered from 0.
    """
    rows_df = turns_df.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").cast("long").alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turn = col("turn").cast("double")
    sizes_df = rows_df.groupBy("conv_id").agg(
        ceil(count("*") / block_turns).alias("blocks"),
        F.min(turn).alias("low"),
        F.max(turn).alias("high"),
    )
    joined_df = join_summary_by_size(
        rows_df, materialize(sizes_df.where(col("blocks") > 1)), ["conv_id"], "left"
    )
    block = floor((turn - col("low")) / (col("high") - col("low") + 1) * col("blocks"))
    return joined_df.select(
        *rows_df.columns,
        zeroifnull(block).alias("block"),
        col("blocks").isNull().alias("whole")
    )


def conversation_digests(
    parts_df: DataFrame, order_cols: list[str], texts: list[str], sums: list[str]
) -> DataFrame:
    """Per ``conv_id``, total the ``sums`` columns and compute the hex SHA-256 of each concatenated ``texts`` column.

    A part flagged ``whole`` is a complete conversation and is hashed before the shuffle. SHA-256 cannot be merged
    from partial results, so the parts of a long conversation stream through a single task, sorted by ``order_cols``.
    """
    hashed_cols = [
        when(col("whole"), sha2(name, 256)).otherwise(col(name)).alias(name)
        for name in texts
    ]
    rows_df = parts_df.select("conv_id", *sums, *hashed_cols, "whole", *order_cols)
    sorted_df = (
        rows_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", *order_cols)
        .drop(*order_cols)
    )
    return sorted_df.mapInArrow(
        partial(_aggregate_digests, texts, sums), sorted_df.drop("whole").schema
    )


def _aggregate_digests(
    texts: list[str], sums: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current, schema = None, None

    def finalize_current() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [current | {name: current[name].hexdigest() for name in texts}], schema
        )

    for batch in batches:
        rows = batch.drop_columns("whole")
        schema = rows.schema
        yield rows.filter(batch["whole"])
        for index in pc.indices_nonzero(pc.invert(batch["whole"])).to_pylist():
            (part,) = rows.slice(index, 1).to_pylist()
            if current is None or current["conv_id"] != part["conv_id"]:
                if current:
                    yield finalize_current()
                current = (
                    part
                    | dict.fromkeys(sums, 0)
                    | {name: hashlib.sha256() for name in texts}
                )
            for name in sums:
                current[name] += part[name]
            for name in texts:
                current[name].update(part[name].encode())
    if current:
        yield finalize_current()
