"""Global running totals that avoid a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, spark_partition_id, zeroifnull

from clerkwork.functions.numbers import integer_array
from clerkwork.storage import materialize


def add_exclusive_running_totals(
    df: DataFrame, order_by: Sequence[str], *count_cols: str
) -> DataFrame:
    """Add ``<column>_before`` for each integer column in ``count_cols``: its sum over all preceding rows.

    ``order_by`` must be unique, so aggregate ties first. The rows are range-partitioned, and a row's total is the
    sum of the preceding partitions plus that of the preceding rows in its own. Only per-partition sums are collected
    to the driver. The partitions are materialized so that losing an executor cannot change their boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_sums = (
        partitioned_df.groupBy("_range")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .collect()
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_running_total(name: str):
        sum_by_partition = {row["_range"]: row[name] for row in partition_sums}
        offsets = accumulate(
            (
                sum_by_partition.get(partition_id, 0)
                for partition_id in range(max(sum_by_partition, default=0))
            ),
            initial=0,
        )
        return get(integer_array(offsets), col("_range")) + zeroifnull(
            F.sum(name).over(preceding_window)
        )

    return partitioned_df.withColumns(
        {f"{name}_before": build_running_total(name) for name in count_cols}
    ).drop("_range")
