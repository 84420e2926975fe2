"""Build meeting rosters and the participant table, which has one row per meeting participant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    first,
    flatten,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from clerkwork.functions.numbers import integer_divide
from clerkwork.operators.joins import join_summary
from clerkwork.operators.lookups import semi_join_keys, anti_join_keys
from clerkwork.operators.ranking import distinct_on
from clerkwork.plans.meetings.invitations import (
    OCCURRENCE_KEY,
    cancel_flag,
    filter_valid_invitations,
    employee_number_or_null,
)
from clerkwork.schemas import BIGINT, INT, MEETINGS, TEXT, build_schema, select_fields
from clerkwork.storage import materialize

# A renamed meeting has one roster per subject, but participant rows are deduplicated across subjects.
ROSTER_KEY = [*OCCURRENCE_KEY, "subject"]
PARTICIPANT_KEY = [
    *OCCURRENCE_KEY,
    "meeting_end_dttm",
    "meeting_place",
    "tabnum",
    "initiator_tabnum",
]

# Column order matters: the organiser's entry is copied from the invitation that sorts first by these columns.
DETAIL_COLUMNS = [
    "meeting_end_dttm",
    "meeting_place",
    "meeting_initiator",
    "domain",
    "initiator_tabnum",
]

# Participant table columns. Downstream consumers depend on the misspelled ``partitipants_*`` names.
ROSTER_ENTRIES_SCHEMA = select_fields(
    MEETINGS,
    "meeting_id",
    "meeting_start_dttm",
    "meeting_end_dttm",
    "subject",
    "meeting_place",
    "domain",
    "meeting_initiator",
    "member",
    "tabnum",
    "initiator_tabnum",
)
PARTICIPANTS_SCHEMA = StructType(
    [
        *ROSTER_ENTRIES_SCHEMA,
        *build_schema(
            partitipants_tabnums=ArrayType(BIGINT),
            partitipants_emails=ArrayType(TEXT),
            canceled=INT,
            cnt=INT,
        ),
    ]
)
NULL_DEFAULTS = {"meeting_place": "", "tabnum": 0, "initiator_tabnum": 0}

PARTICIPANTS_PER_SLICE = 64
# Occurrences with more invitations than this are split across tasks to avoid skew.
LARGE_MEETING_THRESHOLD = 1024


def get_roster_entries(meetings: DataFrame) -> DataFrame:
    """Select the roster columns from valid invitations and fill nulls with defaults."""
    filled_columns = {
        name: coalesce(name, lit(default)) for name, default in NULL_DEFAULTS.items()
    }
    return (
        filter_valid_invitations(meetings)
        .select(*ROSTER_ENTRIES_SCHEMA.names)
        .withColumns(filled_columns)
    )


def build_participants(entries: DataFrame, along: Column | None = None) -> DataFrame:
    """Return one row per participant, including organisers, with the full roster and its size.

    Rosters are built before deduplication, so they still list guests whose rows are collapsed because
    they share employee number 0. Among duplicates, cancelled rows take precedence.

    Repeating the roster on every row makes the output far larger than the input, so all sorting
    and shuffling is done on narrow rows and the rosters are joined last. Large rosters are
    joined in slices (a salted join) to distribute their output across the cluster.

    ``along`` is an optional range partitioning expression that must depend only on the occurrence. When set,
    the entries are scanned several times but shuffled only once. Only large occurrences still use the sliced join.
    """
    if along is None:
        return _build_with_sliced_join(entries)
    entry_counts = entries.groupBy(*OCCURRENCE_KEY).count()
    skewed_keys = materialize(
        entry_counts.where(col("count") > LARGE_MEETING_THRESHOLD).select(
            *OCCURRENCE_KEY
        )
    )
    if skewed_keys.isEmpty():
        return _build_with_range_partitions(entries, along)
    return _build_with_range_partitions(
        anti_join_keys(entries, skewed_keys), along
    ).union(_build_with_sliced_join(semi_join_keys(entries, skewed_keys)))


def _build_with_sliced_join(entries: DataFrame) -> DataFrame:
    rosters = _aggregate_rosters_with_organiser(entries)
    participants = rosters.select(
        *ROSTER_KEY, posexplode("entries").alias("index", "entry")
    ).select(
        *ROSTER_KEY,
        "entry.*",
        cancel_flag().alias("canceled"),
        integer_divide(col("index"), PARTICIPANTS_PER_SLICE).alias("slice"),
    )
    last_slice = integer_divide(col("cnt") - 1, PARTICIPANTS_PER_SLICE)
    replicated_rosters = rosters.select(
        *ROSTER_KEY,
        col("entries.tabnum").alias("partitipants_tabnums"),
        col("entries.member").alias("partitipants_emails"),
        array_size("entries").alias("cnt"),
    ).withColumn("slice", explode(sequence(lit(0), last_slice)))
    joined = join_summary(
        distinct_on(participants, PARTICIPANT_KEY, _deduplication_order()),
        replicated_rosters,
        [*ROSTER_KEY, "slice"],
    )
    return joined.select(*PARTICIPANTS_SCHEMA.names)


def _build_with_range_partitions(entries: DataFrame, along: Column) -> DataFrame:
    """Build participant rows within range partitions of ``along``.

    To keep the sorts cheap, only each roster's first row holds the arrays, which are forward-filled at the end.
    """
    rosters = _aggregate_rosters_with_organiser(
        entries.withColumn("along", along).repartitionByRange("along"), "along"
    )
    roster_arrays = struct(
        col("entries.tabnum").alias("partitipants_tabnums"),
        col("entries.member").alias("partitipants_emails"),
        array_size("entries").alias("cnt"),
    )
    participants = rosters.select(
        "along",
        *ROSTER_KEY,
        roster_arrays.alias("lists"),
        posexplode("entries").alias("index", "entry"),
    )
    first_row_arrays = when(col("index") == 0, col("lists")).alias("lists")
    participants = participants.select(
        "along",
        *ROSTER_KEY,
        "entry.*",
        "index",
        first_row_arrays,
        cancel_flag().alias("canceled"),
    )
    rank = row_number().over(
        Window.partitionBy("along", *PARTICIPANT_KEY).orderBy(*_deduplication_order())
    )
    fill_window = (
        Window.partitionBy("along", *ROSTER_KEY)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = participants.withColumn("rank", rank).where(
        (col("rank") == 1) | (col("index") == 0)
    )
    filled = ranked.withColumn("lists", first("lists").over(fill_window)).where(
        col("rank") == 1
    )
    return filled.select("*", "lists.*").select(*PARTICIPANTS_SCHEMA.names)


def _deduplication_order() -> list[Column | str]:
    return [desc("canceled"), "subject", "member", "meeting_initiator", "domain"]


def _aggregate_rosters_with_organiser(
    entries: DataFrame, *extra_keys: str
) -> DataFrame:
    """Collect each roster's distinct ``entries``, including the organiser, sorted by (tabnum, member).

    Partial aggregation removes duplicates before the shuffle.
    """
    grouped = entries.groupBy(*extra_keys, *ROSTER_KEY).agg(
        collect_set(struct("tabnum", "member", *DETAIL_COLUMNS)).alias("invited"),
        F.min(struct(*DETAIL_COLUMNS)).alias("least"),
    )
    min_details = col("least")
    invitees = col("invited")
    organiser = struct(
        min_details["initiator_tabnum"].alias("tabnum"),
        min_details["meeting_initiator"].alias("member"),
        *(min_details[name].alias(name) for name in DETAIL_COLUMNS),
    )
    all_entries = when(array_contains(invitees, organiser), invitees).otherwise(
        concat(invitees, array(organiser))
    )
    return grouped.select(
        *extra_keys, *ROSTER_KEY, sort_array(all_entries).alias("entries")
    )


def build_rosters(meetings: DataFrame) -> DataFrame:
    """Return one row per roster with its email addresses and employee numbers.

    Unlike the participant table, the output grows linearly with roster size.
    """

    def collect_sorted_union(left: Column, right: Column) -> Column:
        return sort_array(array_union(collect_set(left), collect_set(right)))

    employee_numbers = (
        employee_number_or_null(col("tabnum")),
        employee_number_or_null(col("initiator_tabnum")),
    )
    rosters = (
        filter_valid_invitations(meetings)
        .groupBy(*ROSTER_KEY)
        .agg(
            F.max("meeting_end_dttm").alias("meeting_end_dttm"),
            collect_sorted_union(col("member"), col("meeting_initiator")).alias(
                "members"
            ),
            collect_sorted_union(*employee_numbers).alias("tabnums"),
        )
    )
    return _with_size_and_cancel_flag(rosters)


def merge_rosters(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the email address lists of two roster tables, each with at most one row per roster."""
    merged = (
        existing.unionByName(incoming)
        .groupBy(*ROSTER_KEY)
        .agg(
            F.max("meeting_end_dttm").alias("meeting_end_dttm"),
            sort_array(array_distinct(flatten(collect_list("members")))).alias(
                "members"
            ),
        )
    )
    return _with_size_and_cancel_flag(merged)


def _with_size_and_cancel_flag(rosters: DataFrame) -> DataFrame:
    return rosters.withColumns(
        {"cnt": array_size("members"), "canceled": cancel_flag()}
    )
