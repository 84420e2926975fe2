"""Calendar reports over a directory of input tables. Output tables are written to shared storage."""

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.partitions import repartition_if_needed
from clerkwork.plans.meetings import attendance, invitations, participants
from clerkwork.sources.tables import input_path, load
from clerkwork.storage import make_run_path

SHARED_DESK_TABNUM = 5555


def meeting_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per meeting with its roster, for meetings too large to repeat the roster per participant."""
    return participants.build_rosters(load(spark, data_dir, "meetings"))


def employee_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's meeting count and total meeting minutes per working week."""
    return attendance.compute_weekly_load(load(spark, data_dir, "meetings"))


def employee_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees who are booked into overlapping meetings."""
    return attendance.find_double_bookings(load(spark, data_dir, "meetings"))


def frequent_colleagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top three colleagues by number of shared meetings."""
    return attendance.find_frequent_colleagues(load(spark, data_dir, "meetings"))


def daily_meeting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meeting, cancellation and attendee counts for every business day."""
    return attendance.build_daily_summary(load(spark, data_dir, "meetings"))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of employees linked by mutual invitations."""
    return attendance.find_collaboration_groups(load(spark, data_dir, "meetings"))


def top_organisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organisers in each email domain by number of invitations sent."""
    return invitations.rank_organisers(load(spark, data_dir, "meetings"))
