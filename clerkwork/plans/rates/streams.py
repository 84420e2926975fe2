"""Streaming entry point for rate sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clerkwork.plans.rates import quotes
from clerkwork.plans.rates.sheets import parse_sheets
from clerkwork.schemas import RATE_DOCUMENTS, select_fields
from clerkwork.session import run_concurrently
from clerkwork.sinks.deliveries import append_once
from clerkwork.sinks.merged import DEFAULT_NUM_BUCKETS, MergedTable, partition_by_id
from clerkwork.storage import materialize
from clerkwork.streaming.arrivals import read_parquet_stream
from clerkwork.streaming.batches import Pace, start_foreach_batch

LATEST_RATES_SCHEMA = select_fields(
    quotes.QUOTES_SCHEMA,
    "feed_id",
    "currency_id",
    "rate_date",
    "nominal",
    "value",
    "fetch_id",
)


def latest_rate_table(
    spark: SparkSession, target: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> MergedTable:
    return MergedTable(
        spark,
        target,
        LATEST_RATES_SCHEMA,
        partition_by_id("feed_id", buckets, ids_per_block=1),
    )


def maintain_latest_rates(
    spark: SparkSession,
    inbox: str,
    target: str,
    quarantine: str,
    progress: str,
    buckets: int = DEFAULT_NUM_BUCKETS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert the latest rate per feed and currency; late-arriving older sheets never overwrite newer rates."""
    table = latest_rate_table(spark, target, buckets)

    def upsert_rates(parsed: DataFrame) -> None:
        table.upsert(
            materialize(quotes.get_latest_quotes(parsed)),
            quotes.SERIES_KEY,
            ["rate_date", "fetch_id"],
        )

    def process_batch(fetches: DataFrame, batch_id: str) -> None:
        parsed = materialize(parse_sheets(fetches))
        run_concurrently(
            spark,
            [
                lambda: upsert_rates(parsed),
                lambda: append_once(quotes.rejects(parsed), quarantine, batch_id),
            ],
        )

    return start_foreach_batch(
        read_parquet_stream(spark, inbox, RATE_DOCUMENTS, pace.files_per_batch),
        process_batch,
        progress,
        pace,
    )
