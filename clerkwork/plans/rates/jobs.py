"""Batch entry points for rate sheets. Tables are identified by catalog name or Parquet path."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from clerkwork.operators.columns import conform_to_schema
from clerkwork.operators.partitions import repartition_if_needed
from clerkwork.plans.rates import quotes, sheets
from clerkwork.plans.rates.backfill import DAYS_PER_RUN, Backfill
from clerkwork.schemas import BIGINT, RATE_DOCUMENTS, build_schema
from clerkwork.session import run_concurrently
from clerkwork.sinks.csv import read_csv, write_csv
from clerkwork.sinks.deliveries import append_once
from clerkwork.sinks.merged import MergedTable, partition_by_day, partition_by_week
from clerkwork.sinks.tables import append_rows, ensure_table, rebuild_table
from clerkwork.sources import http
from clerkwork.sources.calendar import date_spine
from clerkwork.sources.documents import limit_xml_batch_size
from clerkwork.sources.files import read_folder
from clerkwork.sources.tables import create_dataframe, read_table
from clerkwork.storage import materialize, require_disjoint_paths
from clerkwork.versions import generate_version_name

log = logging.getLogger(__name__)

SHEET_FILE_GLOB = "*.[xX][mM][lL]"


def fetch_missing_sheets(
    feeds: DataFrame,
    template: str,
    target: str,
    first_day: date,
    last_day: date,
    max_requests: int = http.MAX_CONCURRENT_REQUESTS,
    per_second: float | None = None,
    fetch: http.Fetch = http.http_get,
) -> DataFrame:
    """Request the days with no usable sheet for each ``feed_id`` and append the responses to the fetches table.

    Returns an audit of the new fetches. Failed requests are recorded with a null body.
    """
    requests = _load_missing_requests(feeds, template, target, first_day, last_day)
    fetched_df = conform_to_schema(
        _materialize_fetches(
            http.fetch_all(requests, fetch, max_requests, per_second), target
        ),
        RATE_DOCUMENTS,
    )
    append_rows(fetched_df, target)
    return sheets.audit_fetches(fetched_df)


def fetch_and_convert(
    feeds: DataFrame,
    template: str,
    fetches: str,
    output: str,
    first_day: date,
    last_day: date,
    max_requests: int = http.MAX_CONCURRENT_REQUESTS,
    per_second: float | None = None,
    fetch: http.Fetch = http.http_get,
) -> DataFrame:
    """Download missing sheets for each ``feed_id`` into the fetches table and return the updated daily CSV rows.

    This run's failed requests are written to ``<output>/failed``, and unusable responses are appended to
    ``<output>/quarantine`` with a reason; the next run retries both. Requested days are marked pending
    first, so they are still converted if the run is interrupted after the download.
    """
    spark = feeds.sparkSession
    require_disjoint_paths(spark, fetches, output)
    with limit_xml_batch_size(spark):
        requests = materialize(
            _load_missing_requests(feeds, template, fetches, first_day, last_day)
        )
        backfill = Backfill(spark, output)
        backfill.reopen(requests)
        responses = _materialize_fetches(
            http.fetch_all(requests, fetch, max_requests, per_second), fetches
        )
        _report_failures(responses, output)
    append_rows(conform_to_schema(responses, RATE_DOCUMENTS), fetches)
    backfill_csv(spark, fetches, output, first_day, last_day)
    return backfill.lines(first_day, last_day)


def download_to_csv(
    spark: SparkSession,
    template: str,
    fetches: str,
    output: str,
    first_day: date,
    last_day: date,
    feed_id: int = 1,
    per_second: float | None = None,
) -> DataFrame:
    """Download a feed's missing sheets and write one CSV partition per day. Reruns fetch only what is missing."""
    feeds = create_dataframe(spark, [(feed_id,)], build_schema(feed_id=BIGINT))
    fetch_and_convert(
        feeds, template, fetches, output, first_day, last_day, per_second=per_second
    )
    return Backfill(spark, output).summary(first_day, last_day)


def download_sheets(
    spark: SparkSession,
    template: str,
    target: str,
    first_day: date,
    last_day: date,
    feed_id: int = 1,
    per_second: float | None = None,
) -> DataFrame:
    """Download a feed's sheets for the days that have no usable sheet in the fetches table.

    The URL template contains a day placeholder with a format, e.g. https://rates.example/daily?day={day:dd/MM/yyyy}.
    """
    feeds = create_dataframe(spark, [(feed_id,)], build_schema(feed_id=BIGINT))
    return fetch_missing_sheets(
        feeds, template, target, first_day, last_day, per_second=per_second
    )


def convert_sheets(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Convert a directory of Windows-1251 XML sheets to CSV, overwriting existing output.

    Invalid sheets produce no rows and are written in full to the quarantine table with a reason.
    """
    require_disjoint_paths(spark, source, output, quarantine)
    files_df = read_folder(spark, source, SHEET_FILE_GLOB)
    with limit_xml_batch_size(spark):
        parsed_df = materialize(
            sheets.parse_sheets(files_df.withColumnRenamed("content", "body"))
        )
    run_concurrently(
        spark,
        [
            lambda: write_csv(
                sheets.to_csv_lines(sheets.filter_valid_sheets(parsed_df)), output
            ),
            lambda: rebuild_table(
                sheets.filter_invalid_documents(parsed_df), quarantine
            ),
        ],
    )
    return read_csv(spark, output, sheets.CSV_LINES_SCHEMA)


def backfill_csv(
    spark: SparkSession,
    source: str,
    output: str,
    first_day: date,
    last_day: date,
    redo: bool = False,
    days_per_run: int = DAYS_PER_RUN,
) -> DataFrame:
    """Write one CSV partition per day from a fetches table, skipping completed days.

    Days are converted in batches, each resuming from the ledger. If redo is set, completed days
    in the range are reprocessed.
    """
    require_disjoint_paths(spark, source, output)
    fetches = repartition_if_needed(read_table(spark, source, RATE_DOCUMENTS))
    backfill = Backfill(spark, output)
    if redo:
        backfill.reopen(date_spine(spark, first_day, last_day))
    with limit_xml_batch_size(spark):
        days_left = backfill.run(fetches, first_day, last_day, days_per_run)
        while days_left:
            days_left = backfill.run(fetches, first_day, last_day, days_per_run)
    return backfill.summary(first_day, last_day)


def upsert_rates(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> DataFrame:
    """Upsert quotes from a fetches table into the typed rate table, keeping the quote from the latest fetch.

    The table is partitioned by rate date, and only the affected partitions are rewritten. Rejected
    records are upserted into the quarantine table, so reruns add no duplicates.
    """
    require_disjoint_paths(spark, source, target, quarantine)
    with limit_xml_batch_size(spark):
        parsed_df = materialize(
            sheets.parse_sheets(
                repartition_if_needed(read_table(spark, source, RATE_DOCUMENTS))
            )
        )
    rejected_df = quotes.rejects(parsed_df)
    rates_table = MergedTable(
        spark,
        target,
        quotes.QUOTES_SCHEMA,
        partition_by_day("rate_date", name="rate_date"),
    )
    quarantine_table = MergedTable(
        spark, quarantine, rejected_df.schema, partition_by_week("request_date")
    )
    run_concurrently(
        spark,
        [
            lambda: rates_table.upsert(
                materialize(quotes.get_latest_quotes(parsed_df)),
                quotes.QUOTE_KEY,
                ["fetch_id"],
            ),
            lambda: quarantine_table.upsert(
                rejected_df, ["fetch_id", "place"], ["fetched_at"]
            ),
        ],
    )
    return rates_table.read()


def _load_missing_requests(
    feeds: DataFrame, template: str, target: str, first_day: date, last_day: date
) -> DataFrame:
    spark = feeds.sparkSession
    ensure_table(spark, target, RATE_DOCUMENTS)
    return sheets.find_missing_requests(
        read_table(spark, target, RATE_DOCUMENTS), feeds, first_day, last_day, template
    )


def _materialize_fetches(responses: DataFrame, target: str) -> DataFrame:
    """Add the fetches table's columns to the responses and materialize them so the requests run only once."""
    last_id = (
        read_table(responses.sparkSession, target).select(F.max("fetch_id")).first()[0]
        or 0
    )
    columns = {
        "fetch_id": last_id + 1 + monotonically_increasing_id(),
        "request_date": col("day"),
        "body": when(col("http_status") == http.HTTP_OK, col("content")),
    }
    return materialize(responses.withColumns(columns).drop("content"))


def _report_failures(responses: DataFrame, output: str) -> None:
    request_cols = ["feed_id", "day", "address", "fetch_id"]
    has_failed = col("body").isNull()
    unusable_df = sheets.filter_unusable_responses(
        responses.where(~has_failed).select(*request_cols, "body")
    )
    failed_df = responses.where(has_failed).select(*request_cols, "http_status")
    failed_count, _ = run_concurrently(
        responses.sparkSession,
        [
            lambda: rebuild_table(failed_df, f"{output}/failed").count(),
            lambda: append_once(
                unusable_df, f"{output}/quarantine", generate_version_name()
            ),
        ],
    )
    if failed_count:
        log.warning(
            "%d requests failed; they are listed in %s/failed", failed_count, output
        )
