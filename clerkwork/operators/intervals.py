"""Find overlapping time intervals without comparing them pairwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    col,
    count,
    inline,
    lead,
    lit,
    struct,
    when,
)

from clerkwork.functions.dates import to_date
from clerkwork.storage import materialize

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def flag_overlaps(
    intervals_df: DataFrame, key_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return the number of ``intervals`` per key and start time, and whether they ``overlap`` another interval.

    Every interval must end after it starts. Intervals are half-open, so adjacent ones do not overlap.

    When sorted by start time, an interval overlaps another if an earlier one is still open or the next one
    starts before it ends. The sweep is partitioned by key and day to split hot keys, and intervals with the
    same key and start time are pre-aggregated before any shuffle.
    """
    slots_df = materialize(
        intervals_df.groupBy(col(key_col).alias("key"), col(start_col).alias("start"))
        .agg(count("*").alias("intervals"), F.max(end_col).alias("end"))
        .withColumn("day", to_date(col("start")))
    )
    start_window = Window.partitionBy("key", "day").orderBy(asc_nulls_first("start"))
    has_overlap = (
        (col("intervals") > 1)
        | (
            F.max("end").over(start_window.rowsBetween(*PRECEDING_ROWS_FRAME))
            > col("start")
        )
        | (lead("start").over(start_window) < col("end"))
    )
    return (
        slots_df.unionByName(
            _build_day_boundary_rows(slots_df), allowMissingColumns=True
        )
        .withColumn("overlap", has_overlap.eqNullSafe(True))
        .where(col("intervals").isNotNull())
        .select(
            col("key").alias(key_col),
            col("start").alias(start_col),
            "intervals",
            "overlap",
        )
    )


def _build_day_boundary_rows(slots_df: DataFrame) -> DataFrame:
    """Build up to two sentinel rows per key and day: the latest end of all earlier days, and the next day's first start.

    The first sorts before the day's own rows and the second after them. Most days need neither.
    """
    day_window = Window.partitionBy("key").orderBy("day")
    day_bounds_df = slots_df.groupBy("key", "day").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end")
    )
    prev_max_end = col("carried_end")
    next_start = col("later_start")
    null_time = lit(None).cast(slots_df.schema["start"].dataType)
    sentinel_rows = array(
        when(
            prev_max_end > col("first_start"),
            struct(null_time.alias("start"), prev_max_end.alias("end")),
        ),
        when(
            next_start < col("last_end"),
            struct(next_start.alias("start"), null_time.alias("end")),
        ),
    )
    return day_bounds_df.withColumns(
        {
            "carried_end": F.max("last_end").over(
                day_window.rowsBetween(*PRECEDING_ROWS_FRAME)
            ),
            "later_start": lead("first_start").over(day_window),
        }
    ).select("key", "day", inline(array_compact(sentinel_rows)))
