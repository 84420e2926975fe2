"""Streaming entry points for staff inserts. Both queries can be stopped and restarted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clerkwork.plans.staff.derived import NEWEST_INSERT, STAFF_NAMES
from clerkwork.schemas import STAFF_INSERTS
from clerkwork.session import run_concurrently
from clerkwork.sinks.deliveries import append_once
from clerkwork.sinks.merged import DEFAULT_NUM_BUCKETS, MergedTable, partition_by_id
from clerkwork.streaming.arrivals import read_parquet_stream
from clerkwork.streaming.batches import Pace, propagate_inserts, start_foreach_batch


def propagate_staff_names(
    spark: SparkSession, inbox: str, target: str, progress: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append each newly inserted employee's personnel number and name to ``target`` exactly once."""
    inserts = read_parquet_stream(spark, inbox, STAFF_INSERTS, pace.files_per_batch)
    return propagate_inserts(inserts, STAFF_NAMES.names, target, progress, pace)


def current_staff_table(
    spark: SparkSession, target: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> MergedTable:
    return MergedTable(spark, target, STAFF_INSERTS, partition_by_id("tabnum", buckets))


def maintain_current_staff(
    spark: SparkSession,
    inbox: str,
    target: str,
    quarantine: str,
    progress: str,
    buckets: int = DEFAULT_NUM_BUCKETS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert each employee's row from their latest insert statement and quarantine rows with a null ``tabnum``."""
    table = current_staff_table(spark, target, buckets)

    def process_batch(inserts: DataFrame, batch_id: str) -> None:
        has_tabnum = col("tabnum").isNotNull()
        run_concurrently(
            spark,
            [
                lambda: table.upsert(
                    inserts.where(has_tabnum), ["tabnum"], NEWEST_INSERT
                ),
                lambda: append_once(inserts.where(~has_tabnum), quarantine, batch_id),
            ],
        )

    return start_foreach_batch(
        read_parquet_stream(spark, inbox, STAFF_INSERTS, pace.files_per_batch),
        process_batch,
        progress,
        pace,
    )
