"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when, xxhash64

from clerkwork.operators.joins import join_summary
from clerkwork.operators.ranking import distinct_on
from clerkwork.plans.locations.crawls import parse_pages
from clerkwork.plans.meetings import queries as meetings
from clerkwork.plans.meetings.participants import build_participants, get_roster_entries
from clerkwork.plans.rates import queries as rates
from clerkwork.plans.students import queries as students
from clerkwork.session import temporary_settings
from clerkwork.sources.tables import load
from tests.support import get_physical_plan

QUERIES_USING_PYTHON = [meetings.frequent_colleagues, rates.business_day_rates]

# Thresholds low enough that a few megabytes behave like a large table.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def all_plans(spark, monkeypatch):
    """Return a function that concatenates the physical plans of all checkpointed DataFrames and the final result."""
    df_class, plans = type(spark.range(1)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record_plan)
    return lambda result_df: "\n".join([*plans, get_physical_plan(result_df)])


def test_participants_plan_scans_once_prunes_columns_and_avoids_broadcast(
    spark, sample
):
    participants_df = build_participants(
        get_roster_entries(load(spark, sample.path, "meetings"))
    )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        participants_df.collect()
        plan = get_physical_plan(participants_df)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange ", plan)) == 4
    # Meetings with a null ID and the same start time must not be aggregated into one group.
    assert re.search(
        r"keys=\[meeting_id#\d+, meeting_start_dttm#\d+, subject#\d+\], functions=\[collect_set",
        plan,
    )
    assert "Not(EqualTo(member_responce_status,decline))" in plan
    assert "member_fio" not in plan and "Broadcast" not in plan


def test_weekly_load_scans_meetings_once_and_avoids_broadcast(spark, sample, all_plans):
    plans = all_plans(meetings.employee_weekly_load(spark, sample.path))
    assert plans.count("FileScan") == 1 and "Broadcast" not in plans


def test_cohort_year_filter_is_pushed_down(spark, sample):
    assert "GreaterThanOrEqual(birthday,2000-01-01)" in get_physical_plan(
        students.cohort_percent(spark, sample.path)
    )


def test_documents_are_parsed_once_despite_downstream_filters(spark, sample):
    assert (
        get_physical_plan(rates.rate_daily_changes(spark, sample.path)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    valid_df = parse_pages(load(spark, sample.path, "location_pages")).where(
        "reason IS NULL AND size(items) > 0"
    )
    assert get_physical_plan(valid_df.select("items")).count("from_json") == 1


def make_skewed_df(spark):
    """Build a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_join_summary_splits_skewed_partition(spark):
    with temporary_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        df = make_skewed_df(spark)
        joined_df = join_summary(
            df, df.groupBy("key").agg(F.max("value").alias("most")), ["key"]
        )
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("value") <= col("most"))
        )
        sizes = [size for _, size in partition_counts_df.collect()]
        assert sum(sizes) == 90_000 and max(sizes) < 10_000
        assert "skew=true" in get_physical_plan(partition_counts_df)


def test_distinct_on_reduces_hot_key_before_shuffle(spark):
    plan = get_physical_plan(distinct_on(make_skewed_df(spark), ["key"], ["value"]))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)
