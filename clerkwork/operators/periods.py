"""Collapse point-in-time observations into periods of unchanged state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, struct

from clerkwork.functions.numbers import integer_divide
from clerkwork.storage import materialize

TIME_BUCKET_SIZE = 1 << 16


def collapse_unchanged_periods(
    observations_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    bucket_size: int = TIME_BUCKET_SIZE,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive observations with null-safe equal ``state_cols``.

    ``since`` is the start time of the run, ``until`` is the start time of the next run or null, and ``sightings``
    is the number of observations in the run. Times must be integers and unique per key.

    To avoid sending all observations of a key to one task, runs are first computed within time buckets of
    ``bucket_size``. Only the first and last run of each bucket are then compared and merged across buckets.
    """
    initial_periods_df = observations_df.select(
        *keys,
        integer_divide(col(time_col), bucket_size).alias("era"),
        struct(*state_cols).alias("state"),
        col(time_col).alias("since"),
        lit(None).cast("bigint").alias("until"),
        lit(1).cast("bigint").alias("sightings"),
    )
    bucket_periods_df = materialize(_joined(initial_periods_df, [*keys, "era"]))
    is_boundary = (col("stretch") == 1) | col("until").isNull()
    periods_df = (
        bucket_periods_df.where(~is_boundary)
        .drop("era")
        .unionByName(_joined(bucket_periods_df.where(is_boundary), keys))
    )
    return periods_df.select(*keys, "since", "until", "state.*", "sightings")


def _joined(periods_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each period into the previous one if that is open and has the same state; otherwise close the previous one."""
    time_window = Window.partitionBy(*keys).orderBy("since")
    extends_previous = lag("until").over(time_window).isNull() & lag("state").over(
        time_window
    ).eqNullSafe(col("state"))
    return (
        periods_df.withColumn("opens", ~extends_previous)
        .withColumn("stretch", count_if("opens").over(time_window))
        .groupBy(*keys, "stretch", "state")
        .agg(
            F.min("since").alias("since"),
            F.max("until").alias("until"),
            F.sum("sightings").alias("sightings"),
        )
        .withColumn("until", coalesce("until", lead("since").over(time_window)))
    )
