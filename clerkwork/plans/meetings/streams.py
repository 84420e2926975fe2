"""Streaming entry points for calendar exports. All queries can be stopped and restarted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from clerkwork.functions.dates import to_date
from clerkwork.plans.meetings.invitations import (
    INVITATION_KEY,
    filter_valid_invitations,
)
from clerkwork.plans.meetings.participants import (
    ROSTER_KEY,
    merge_rosters,
    build_rosters,
)
from clerkwork.plans.meetings.store import meeting_table
from clerkwork.plans.meetings.workbooks import read_invitations
from clerkwork.schemas import (
    BIGINT,
    DATE,
    INT,
    MEETINGS,
    TEXT,
    build_schema,
    select_fields,
)
from clerkwork.session import run_concurrently
from clerkwork.sinks.deliveries import append_once, delivery_path, read_deliveries
from clerkwork.sinks.merged import MergedTable, partition_by_week
from clerkwork.sinks.splitting import ROWS_PER_BUCKET
from clerkwork.sources import workbooks
from clerkwork.storage import materialize
from clerkwork.streaming.arrivals import read_parquet_stream, start_file_stream
from clerkwork.streaming.batches import Pace, start_foreach_batch
from clerkwork.streaming.first_arrivals import deduplicate_stream

LOADED_INVITATIONS_SCHEMA = StructType([*build_schema(file_id=BIGINT), *MEETINGS])
ROSTERS_SCHEMA = StructType(
    [
        *select_fields(MEETINGS, *ROSTER_KEY, "meeting_end_dttm"),
        *build_schema(members=ArrayType(TEXT), cnt=INT, canceled=INT),
    ]
)
DAILY_INVITATIONS_SCHEMA = build_schema(
    day=DATE, domain=TEXT, invitations=BIGINT, last_batch=TEXT
)

UPLOAD_NUMBER_PATTERN = r"/(-?[0-9]+)[^/]*\z"


def load_arriving_workbooks(
    spark: SparkSession,
    inbox: str,
    target: str,
    quarantine: str,
    progress: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append the rows of each new workbook in the input directory, atomically and exactly once.

    ``file_id`` is the upload number at the start of the file name, as in ``17.xlsx`` or ``17-march.xlsx``,
    and is null for other names. Invalid files and rows are written to the quarantine directory. A file that
    produced no rows, such as one that was still being copied, is retried when it changes.
    """

    def process_batch(files_df: DataFrame, batch_id: str) -> DataFrame:
        file_id = regexp_extract("path", UPLOAD_NUMBER_PATTERN, 1).try_cast("bigint")
        load_result = read_invitations(files_df.withColumn("file_id", file_id))
        run_concurrently(
            spark,
            [
                lambda: append_once(load_result.rows, target, batch_id),
                lambda: append_once(load_result.rejects, quarantine, batch_id),
            ],
        )
        # Read the output back: a previous attempt may have committed this batch before the files changed.
        return read_deliveries(
            spark, delivery_path(target, batch_id), build_schema(path=TEXT)
        )

    return start_file_stream(
        spark, inbox, workbooks.PATTERN, process_batch, progress, pace
    )


def roster_table(
    spark: SparkSession, target: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> MergedTable:
    return meeting_table(spark, target, ROSTERS_SCHEMA, rows_per_bucket)


def maintain_rosters(
    spark: SparkSession,
    inbox: str,
    target: str,
    progress: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Incrementally update each meeting's roster from incoming invitations, including arbitrarily late data.

    The roster table is the stream's only state, and each micro-batch rewrites only the affected partitions.
    """
    table = roster_table(spark, target, rows_per_bucket)

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        new_rosters = materialize(build_rosters(batch_df).select(*ROSTERS_SCHEMA.names))
        table.rewrite(
            new_rosters, lambda existing_df: merge_rosters(existing_df, new_rosters)
        )

    return start_foreach_batch(
        read_parquet_stream(spark, inbox, MEETINGS, pace.files_per_batch),
        process_batch,
        progress,
        pace,
    )


def daily_invitation_table(spark: SparkSession, target: str) -> MergedTable:
    return MergedTable(
        spark, target, DAILY_INVITATIONS_SCHEMA, partition_by_week("day")
    )


def count_daily_invitations(
    spark: SparkSession, inbox: str, target: str, progress: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Count incoming invitations per meeting day and domain, ignoring duplicates and later versions.

    Each row records the last batch applied to it, so replaying a batch is idempotent.
    """
    table = daily_invitation_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        day = to_date(col("meeting_start_dttm")).alias("day")
        counts = materialize(
            batch_df.groupBy(day, "domain").agg(count("*").alias("added"))
        )
        table.rewrite(
            counts,
            lambda existing_df: _merge_batch_counts(existing_df, counts, batch_id),
        )

    valid_df = filter_valid_invitations(
        read_parquet_stream(spark, inbox, MEETINGS, pace.files_per_batch)
    )
    keys = ["domain", *INVITATION_KEY]
    return start_foreach_batch(
        deduplicate_stream(valid_df.select(*keys), keys),
        process_batch,
        progress,
        pace,
        output_mode="update",
    )


def _merge_batch_counts(
    existing_df: DataFrame, counts: DataFrame, batch_id: str
) -> DataFrame:
    grouped = existing_df.unionByName(counts, allowMissingColumns=True).groupBy(
        "day", "domain"
    )
    needs_update = col("added").isNotNull() & ~col("last_batch").eqNullSafe(batch_id)
    return grouped.agg(
        *(F.max(name).alias(name) for name in ("invitations", "last_batch", "added"))
    ).withColumns(
        {
            "invitations": zeroifnull("invitations")
            + when(needs_update, col("added")).otherwise(0),
            "last_batch": when(needs_update, batch_id).otherwise(col("last_batch")),
        }
    )
