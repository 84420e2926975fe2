"""Exchange-rate reports over a directory of input tables. Output files are written to shared storage."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.operators.partitions import repartition_if_needed
from clerkwork.plans.rates import jobs, quotes, sheets
from clerkwork.plans.rates.backfill import SUMMARY_SCHEMA
from clerkwork.plans.rates.sheets import FIRST_DAY, LAST_DAY
from clerkwork.sources.tables import create_empty_dataframe, input_path, load
from clerkwork.storage import make_run_path


def rate_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetched sheets cannot be converted and which do not match the requested date."""
    return sheets.audit_fetches(_load_fetches(spark, data_dir))


def rate_backfill_requests(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the request URL for each feed and day that still has no usable sheet."""
    feeds = load(spark, data_dir, "rate_documents").select("feed_id")
    return sheets.find_missing_requests(
        _load_fetches(spark, data_dir), feeds, first_day, last_day
    )


def business_day_rates(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the unit rate per feed, currency and business day, forward-filling gaps."""
    return quotes.build_business_day_series(
        _load_fetches(spark, data_dir), first_day, last_day
    )


def rate_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each currency's unit rate between consecutive published sheets."""
    return quotes.compute_daily_changes(_load_fetches(spark, data_dir))


def rates_daily_backfill(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Backfill the daily CSV files for all requested days in resumable runs and return per-day counts."""
    date_bounds = load(spark, data_dir, "rate_documents").select(
        F.min("request_date"), F.max("request_date")
    )
    first_day, last_day = date_bounds.first()
    if first_day is None:
        return create_empty_dataframe(spark, SUMMARY_SCHEMA)
    source = input_path(data_dir, "rate_documents")
    output = make_run_path(spark, "rates")
    days_per_run = math.ceil(((last_day - first_day).days + 1) / runs)
    return jobs.backfill_csv(
        spark, source, output, first_day, last_day, days_per_run=days_per_run
    )


def _load_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(load(spark, data_dir, "rate_documents"))
