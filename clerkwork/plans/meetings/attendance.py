"""Attendance per meeting occurrence, and the workload and collaboration reports derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from clerkwork.functions.dates import (
    to_date,
    is_business_day,
    week_start,
    minutes_between,
)
from clerkwork.functions.numbers import floor_percent
from clerkwork.operators.graph import connected_components
from clerkwork.operators.intervals import flag_overlaps
from clerkwork.operators.joins import join_summary
from clerkwork.operators.partners import find_top_partners
from clerkwork.plans.meetings.invitations import (
    OCCURRENCE_KEY,
    cancel_flag,
    filter_valid_invitations,
    employee_number_or_null,
)
from clerkwork.sources.calendar import business_days, spine_over
from clerkwork.storage import materialize

START = "meeting_start_dttm"
END = "meeting_end_dttm"


def build_attendance(meetings: DataFrame) -> DataFrame:
    """Return one row per occurrence and employee (invitee or organiser), with an ``organises`` flag.

    Guests are grouped into one row with a null ``tabnum``, so the occurrence's end time and
    ``cancelled`` flag can be derived from these rows without another scan.
    """
    roles = array(
        struct(
            employee_number_or_null(col("tabnum")).alias("tabnum"),
            lit(False).alias("organises"),
        ),
        struct(
            employee_number_or_null(col("initiator_tabnum")).alias("tabnum"),
            lit(True).alias("organises"),
        ),
    )
    return (
        filter_valid_invitations(meetings)
        .select(
            *OCCURRENCE_KEY, END, (cancel_flag() == 1).alias("cancelled"), inline(roles)
        )
        .groupBy(*OCCURRENCE_KEY, "tabnum")
        .agg(bool_or("organises").alias("organises"), *_occurrence_aggregates())
    )


def aggregate_occurrences(attendance: DataFrame) -> DataFrame:
    """Return one row per occurrence with its latest end time, ``cancelled`` if any subject marks a cancellation."""
    return attendance.groupBy(*OCCURRENCE_KEY).agg(*_occurrence_aggregates())


def get_attendees(attendance: DataFrame) -> DataFrame:
    return attendance.where(col("tabnum").isNotNull()).select(
        *OCCURRENCE_KEY, "tabnum", "organises"
    )


def get_active_bookings(meetings: DataFrame) -> DataFrame:
    """Return the attendees of non-cancelled occurrences, with each occurrence's end time."""
    attendance = materialize(build_attendance(meetings))
    active_occurrences = (
        aggregate_occurrences(attendance).where(~col("cancelled")).drop("cancelled")
    )
    return join_summary(get_attendees(attendance), active_occurrences, OCCURRENCE_KEY)


def _occurrence_aggregates() -> list[Column]:
    return [F.max(END).alias(END), bool_or("cancelled").alias("cancelled")]


def compute_weekly_load(meetings: DataFrame) -> DataFrame:
    """Compute each employee's meeting count and minutes per working week. Overlapping meetings count in full."""
    business_day_meetings = meetings.where(is_business_day(col(START)))
    return (
        get_active_bookings(business_day_meetings)
        .where(col(END) > col(START))
        .groupBy("tabnum", week_start(col(START)).alias("week_start"))
        .agg(
            count("*").alias("meetings"),
            count_if("organises").alias("organised"),
            F.sum(minutes_between(col(START), col(END))).alias("minutes"),
        )
    )


def find_double_bookings(meetings: DataFrame) -> DataFrame:
    """Find double-booked employees, with their total and overlapping meeting counts and earliest conflict."""
    slots = flag_overlaps(
        get_active_bookings(meetings).where(col(END) > col(START)), "tabnum", START, END
    )
    return (
        slots.groupBy("tabnum")
        .agg(
            F.sum("intervals").alias("meetings"),
            F.sum(when(col("overlap"), col("intervals"))).alias("clashing"),
            F.min(when(col("overlap"), col(START))).alias("first_clash"),
        )
        .where(col("clashing").isNotNull())
    )


def find_frequent_colleagues(meetings: DataFrame, k: int = 3) -> DataFrame:
    """Find each employee's top ``k`` colleagues by number of shared meetings, regardless of meeting size."""
    memberships = get_active_bookings(meetings).select(
        struct(*OCCURRENCE_KEY).alias("group"), col("tabnum").alias("member")
    )
    return find_top_partners(memberships, k).select(
        col("member").alias("tabnum"),
        "position",
        col("partner").alias("colleague"),
        "shared",
    )


def build_daily_summary(meetings: DataFrame) -> DataFrame:
    """Count meetings, cancellations and distinct attendees per business day, including days with no meetings."""
    attendance = materialize(build_attendance(meetings))
    occurrences = materialize(
        aggregate_occurrences(attendance).withColumn("day", to_date(col(START)))
    )
    meeting_counts = occurrences.groupBy("day").agg(
        count("*").alias("meetings"), count_if("cancelled").alias("cancelled")
    )
    active_bookings = join_summary(
        get_attendees(attendance), occurrences.where(~col("cancelled")), OCCURRENCE_KEY
    )
    attendee_counts = active_bookings.groupBy("day").agg(
        count_distinct("tabnum").alias("people")
    )
    daily_counts = (
        business_days(spine_over(occurrences, "day"))
        .join(meeting_counts, "day", "left")
        .join(attendee_counts, "day", "left")
    )
    return daily_counts.fillna(0).select(
        "day",
        "meetings",
        "cancelled",
        floor_percent(col("cancelled"), col("meetings")).alias("cancelled_percent"),
        "people",
    )


def find_mutual_invitations(meetings: DataFrame) -> DataFrame:
    """Find the pairs of employees ``a < b`` who have invited each other."""
    organiser = col("initiator_tabnum")
    invitee = col("tabnum")
    return (
        filter_valid_invitations(meetings)
        .where((organiser != 0) & (invitee != 0) & (organiser != invitee))
        .groupBy(
            least(organiser, invitee).alias("a"),
            greatest(organiser, invitee).alias("b"),
        )
        .agg((F.min(organiser) != F.max(organiser)).alias("mutual"))
        .where("mutual")
        .select("a", "b")
    )


def find_collaboration_groups(meetings: DataFrame) -> DataFrame:
    """Find the connected components of the mutual invitation graph, each labelled with its lowest employee number."""
    edges = materialize(find_mutual_invitations(meetings))
    node_components = connected_components(edges)
    groups = node_components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("links"))
    )
    return join_summary(
        join_summary(node_components, degrees, ["node"]), groups, ["component"]
    ).select(col("node").alias("tabnum"), "group_id", "group_size", "links")
