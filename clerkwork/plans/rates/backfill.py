"""Resumable backfill that writes one CSV partition per requested day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit
from pyspark.sql.types import StructType

from clerkwork.functions.dates import in_date_range
from clerkwork.operators.joins import filter_by_keys
from clerkwork.operators.ranking import deduplicate_by_max
from clerkwork.plans.rates.sheets import (
    CSV_LINES_SCHEMA,
    to_csv_lines,
    parse_sheets,
    filter_valid_sheets,
)
from clerkwork.schemas import BIGINT, DATE, build_schema
from clerkwork.sinks.csv import read_csv, write_csv
from clerkwork.sources.calendar import date_spine
from clerkwork.sources.tables import create_empty_dataframe, create_dataframe
from clerkwork.storage import make_folder, materialize, list_folder

# The latest entry determines a day's status: ``feeds`` is set if the day is complete, and null if it was reopened.
LEDGER_SCHEMA = build_schema(day=DATE, feeds=BIGINT, entry=BIGINT)
SUMMARY_SCHEMA = build_schema(day=DATE, feeds=BIGINT, lines=BIGINT)

DAYS_PER_RUN = 92


class Backfill:
    """Write CSV files to ``<output>/csv/day=<day>`` and track completed days in ``<output>/ledger``.

    A day is marked complete only after its files are written, and each write overwrites only that day's
    partition, so a run can be interrupted at any point. Only one row per day is collected to the driver.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._csv = f"{output}/csv"
        self._ledger = f"{output}/ledger"
        make_folder(spark, self._csv)
        make_folder(spark, self._ledger)

    def run(
        self,
        fetches: DataFrame,
        first_day: date,
        last_day: date,
        max_days: int = DAYS_PER_RUN,
    ) -> int:
        """Convert the earliest ``max_days`` pending days in one pass and return the number of days remaining.

        Each day uses the latest valid sheet per feed among those requested for that day.
        """
        if max_days < 1:
            raise ValueError("a run must convert at least one day")
        pending_df = date_spine(self.spark, first_day, last_day).join(
            self._finished(), "day", "left_anti"
        )
        days = sorted(row["day"] for row in pending_df.collect())
        if days:
            self._convert(fetches, days[:max_days])
        return len(days[max_days:])

    def reopen(self, days_df: DataFrame) -> None:
        """Mark each ``day`` in ``days_df`` as pending so the next run reprocesses it."""
        self._record(
            days_df.select("day").distinct().withColumn("feeds", lit(None).cast(BIGINT))
        )

    def lines(self, first_day: date, last_day: date) -> DataFrame:
        """Read the CSV rows for the date range, with the requested ``day`` as the first column."""
        csv_df = read_csv(
            self.spark, self._csv, StructType([*CSV_LINES_SCHEMA, LEDGER_SCHEMA["day"]])
        )
        return csv_df.where(in_date_range(col("day"), first_day, last_day)).select(
            "day", *CSV_LINES_SCHEMA.names
        )

    def summary(self, first_day: date, last_day: date) -> DataFrame:
        """Return the number of ``feeds`` processed and CSV ``lines`` written for each completed ``day``."""
        line_counts = (
            self.lines(first_day, last_day)
            .groupBy("day")
            .agg(F.count("*").alias("lines"))
        )
        completed_df = self._finished().where(
            in_date_range(col("day"), first_day, last_day)
        )
        return completed_df.join(line_counts, "day", "left").fillna({"lines": 0})

    def _convert(self, fetches: DataFrame, days: list[date]) -> None:
        fetches_with_day = fetches.select(
            "fetch_id", "feed_id", col("request_date").alias("day"), "body"
        )
        days_df = create_dataframe(
            self.spark, [(day,) for day in days], LEDGER_SCHEMA[:1]
        )
        requested_df = filter_by_keys(
            fetches_with_day.where(in_date_range(col("day"), days[0], days[-1])),
            days_df,
            "left_semi",
        )
        latest_df = deduplicate_by_max(
            filter_valid_sheets(parse_sheets(requested_df)),
            ["day", "feed_id"],
            ["fetch_id"],
        )
        rebalanced_df = materialize(latest_df.hint("rebalance", "day"))
        write_csv(to_csv_lines(rebalanced_df, "day"), self._csv, partition_by=["day"])

        totals = (
            rebalanced_df.groupBy("day")
            .agg(F.count("*"), F.sum(array_size("currencies")))
            .collect()
        )
        self._empty_earlier_output(
            set(days) - {day for day, _, line_count in totals if line_count}
        )
        feed_counts = {day: count for day, count, _ in totals}
        self._record(
            create_dataframe(
                self.spark,
                [(day, feed_counts.get(day, 0)) for day in days],
                LEDGER_SCHEMA[:2],
            )
        )

    def _empty_earlier_output(self, days: set[date]) -> None:
        """Clear stale output from earlier runs, since the partitioned write skips days that have no rows."""
        for partition_dir in {f"day={day}" for day in days} & set(
            list_folder(self.spark, self._csv)
        ):
            write_csv(
                create_empty_dataframe(self.spark, CSV_LINES_SCHEMA),
                f"{self._csv}/{partition_dir}",
            )

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self._ledger)

    def _finished(self) -> DataFrame:
        return (
            deduplicate_by_max(self._entries(), ["day"], ["entry"])
            .where(col("feeds").isNotNull())
            .drop("entry")
        )

    def _record(self, days_df: DataFrame) -> None:
        next_entry_id = (self._entries().select(F.max("entry")).first()[0] or 0) + 1
        days_df.withColumn("entry", lit(next_entry_id).cast(BIGINT)).write.mode(
            "append"
        ).parquet(self._ledger)
