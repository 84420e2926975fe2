"""Deduplication, top-k and row numbering operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from clerkwork.operators.joins import join_summary
from clerkwork.storage import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position``; null keys form their own group.

    Spark limits every input partition to ``k`` rows per group before the shuffle, so a skewed key
    never sends all of its rows to a single task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def distinct_on(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order_by`` order."""
    return top_k_per_group(df, keys, order_by, 1).drop("position")


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``columns``; nulls rank lowest."""
    return distinct_on(df, keys, [desc_nulls_last(name) for name in columns])


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows overall with a 1-based ``position``, avoiding a full sort."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def row_number_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a 1-based row number per group as ``position``, scaling to groups of any size.

    The rows are range-partitioned and sorted. A row's position is its rank within its partition plus
    the group's row count in preceding partitions; only those counts are shuffled to a single task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(count("*").alias("rows"), F.min("_row").alias("first_row"))
        .select(
            *keys,
            "_range",
            (
                F.sum("rows").over(cumulative_window) - col("rows") - col("first_row")
            ).alias("_offset"),
        )
    )
    position = col("_row") + col("_offset") + 1
    return join_summary(partitioned_df, offsets_df, [*keys, "_range"]).select(
        *df.columns, position.alias("position")
    )
