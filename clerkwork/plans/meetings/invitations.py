"""Invitation validation rules and invitation-level reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from clerkwork.functions.dates import week_start
from clerkwork.functions.sketches import estimate_distinct_count, hll_sketch
from clerkwork.functions.text import flag_contains, is_non_empty
from clerkwork.operators.ranking import top_k_per_group
from clerkwork.operators.rules import Rules, first_failed_rule, filter_valid_rows

# Markers used in calendar exports for cancelled subjects, legacy directory addresses and declined invitations.
CANCELLATION_MARKERS = ("Canceled", "Отменено")
LEGACY_ADDRESS_MARKER = "/o"
DECLINED = "decline"

# Occurrences of a recurring meeting share an id, so the key also includes the start time.
OCCURRENCE_KEY = ["meeting_id", "meeting_start_dttm"]
INVITATION_KEY = [*OCCURRENCE_KEY, "member"]


def invitation_rules() -> Rules:
    """Return the invitation validation rules, in the order in which failures are reported."""
    member = col("member")
    initiator = col("meeting_initiator")
    response_status = col("member_responce_status")
    return {
        "no_time": col("meeting_start_dttm").isNotNull()
        & col("meeting_end_dttm").isNotNull(),
        "no_subject": is_non_empty(col("subject")),
        "no_member": is_non_empty(member),
        "no_initiator": is_non_empty(initiator),
        "legacy_address": ~member.contains(LEGACY_ADDRESS_MARKER)
        & ~initiator.contains(LEGACY_ADDRESS_MARKER),
        "no_reply": response_status.isNotNull(),
        "declined": response_status != DECLINED,
    }


def filter_valid_invitations(meetings: DataFrame) -> DataFrame:
    return filter_valid_rows(meetings, invitation_rules())


def cancel_flag() -> Column:
    return flag_contains(col("subject"), CANCELLATION_MARKERS)


def employee_number_or_null(tabnum: Column) -> Column:
    """Return the employee number, or null for guests (exported as null or 0)."""
    return when(tabnum != 0, tabnum)


def count_validation_outcomes(meetings: DataFrame) -> DataFrame:
    """Count all rows by domain and validation outcome: ``kept`` or the first failed rule."""
    outcome = coalesce(first_failed_rule(invitation_rules()), lit("kept"))
    return meetings.groupBy("domain", outcome.alias("outcome")).agg(
        count("*").alias("invitations"),
        count_if(col("tabnum").isNull()).alias("without_tabnum"),
    )


def rank_organisers(meetings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` organisers per domain by invitations sent. Multiple versions of an invitation count once."""
    organisers = (
        filter_valid_invitations(meetings)
        .select("domain", "meeting_initiator", *INVITATION_KEY)
        .distinct()
        .groupBy("domain", "meeting_initiator")
        .agg(
            count("*").alias("invitations"),
            count_distinct(struct(*OCCURRENCE_KEY)).alias("meetings"),
            count_distinct("member").alias("invitees"),
        )
    )
    ranked = top_k_per_group(
        organisers, ["domain"], [desc("invitations"), "meeting_initiator"], k
    )
    return ranked.select(
        "domain", "position", "meeting_initiator", "invitations", "meetings", "invitees"
    )


def build_weekly_invitee_sketches(meetings: DataFrame) -> DataFrame:
    """Return the invitation count and a HyperLogLog sketch of the invitees per domain and week."""
    return (
        filter_valid_invitations(meetings)
        .groupBy("domain", week_start(col("meeting_start_dttm")).alias("week_start"))
        .agg(count("*").alias("invitations"), hll_sketch(col("member")).alias("sketch"))
    )


def estimate_distinct_invitees(sketches: DataFrame) -> DataFrame:
    """Estimate distinct invitees per domain and week, plus a per-domain rollup with a null ``week_start``.

    Sketches for the same week are merged, so sketches from multiple exports can simply be appended.
    """
    return sketches.groupingSets(
        [["domain", "week_start"], ["domain"]], "domain", "week_start"
    ).agg(
        F.sum("invitations").alias("invitations"),
        estimate_distinct_count(col("sketch")).alias("invitees"),
    )
