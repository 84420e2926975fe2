"""Explode an integer range into one row per value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

RANGE_CHUNK_SIZE = 1024


def explode_range(
    df: DataFrame,
    output_col: str,
    start: Column,
    end: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per integer from ``start`` to ``end`` inclusive, in the bigint column ``output_col``.

    Ranges are split into chunks before being exploded, so a long range never becomes one huge array.
    If ``num_partitions`` is given, the chunks are distributed across that many partitions.
    """
    start = start.cast("bigint")
    end = end.cast("bigint")
    chunks_df = df.where(start <= end).withColumn(
        "_piece", explode(sequence(start, end, lit(RANGE_CHUNK_SIZE)))
    )
    if num_partitions is not None:
        chunks_df = chunks_df.repartition(num_partitions)
    chunk_start = col("_piece")
    chunk_values = sequence(
        chunk_start, least(chunk_start + (RANGE_CHUNK_SIZE - 1), end)
    )
    return chunks_df.withColumn(output_col, explode(chunk_values)).drop("_piece")
