"""A range-partitioned merged table that splits buckets as they grow, keeping small updates cheap at any scale."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    shiftleft,
    shiftrightunsigned,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from clerkwork.functions.dates import to_date
from clerkwork.functions.numbers import floor_to_bound, integer_divide
from clerkwork.operators.running_totals import add_exclusive_running_totals
from clerkwork.schemas import BIGINT
from clerkwork.sinks.merged import MergedTable, Partitioning, Placement

ROWS_PER_BUCKET = 1_000_000
MIN_POSITION = -(2**63)


def range_partition_by_id(column: str) -> Partitioning:
    """Range-partition by ID, so that consecutive IDs, which tend to be updated together, share a bucket."""
    return Partitioning(
        "bucket", BIGINT, zeroifnull(column).cast(BIGINT), f"ranges of {column}"
    )


def range_partition_by_day_and_key(time_col: str, key_col: str) -> Partitioning:
    """Range-partition by day, then by a hash of key and time, so a bucket can span many days or part of one."""
    day = zeroifnull(unix_date(to_date(col(time_col)))).cast(BIGINT)
    position = shiftleft(day, 32) + shiftrightunsigned(xxhash64(key_col, time_col), 32)
    return Partitioning(
        "bucket",
        BIGINT,
        position,
        f"ranges of the day of {time_col} and a hash of {key_col}",
    )


class RangeBucketedTable(MergedTable):
    """A merged table whose buckets cover ranges of the partitioning value (position) and are named by their lower bound.

    The table starts with one bucket. A write that would push a bucket over ``rows_per_bucket`` splits it into
    half-full buckets without affecting the others. Rows with the same position always share a bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partitioning: Partitioning,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        super().__init__(spark, folder, schema, partitioning)
        self.rows_per_bucket = rows_per_bucket

    def _partition(self, split_points: Iterable[int] = ()) -> Column:
        bounds = {MIN_POSITION, *map(int, self._stored_partitions()), *split_points}
        return floor_to_bound(sorted(bounds), self.partitioning.value)

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        existing_buckets = self._stored_partitions()
        return (
            super()._partitions_of(rows)
            if len(existing_buckets) > 1
            else list(existing_buckets)
        )

    def _place(self, near: DataFrame) -> Placement:
        """Find the affected buckets and plan any splits, assuming every row of ``near`` is an insert."""
        bucket = self._partition()
        position = self.partitioning.value.alias("position")
        bucket_sizes = Counter(
            dict(near.groupBy(bucket.cast("string")).count().collect())
        )
        if existing_buckets := bucket_sizes.keys() & self._stored_partitions():
            bucket_sizes.update(
                dict(
                    self._scan(existing_buckets)
                    .groupBy(col("bucket").cast("string"))
                    .count()
                    .collect()
                )
            )
        oversized = [
            name
            for name, row_count in bucket_sizes.items()
            if row_count > self.rows_per_bucket
        ]
        if not oversized:
            return Placement(list(bucket_sizes), bucket)

        positions = (
            self._scan(oversized)
            .select(position)
            .union(near.where(bucket.cast("string").isin(oversized)).select(position))
        )
        totals = add_exclusive_running_totals(
            positions.groupBy("position").agg(count("*").alias("rows")),
            ["position"],
            "rows",
        )
        split_index = integer_divide(
            col("rows_before"), (self.rows_per_bucket + 1) // 2
        )
        split_points = [
            bound
            for _, bound in totals.where(split_index > 0)
            .groupBy(split_index)
            .agg(F.min("position"))
            .collect()
        ]
        return Placement(
            list(bucket_sizes),
            self._partition(split_points),
            moves_rows=bool(split_points),
        )
