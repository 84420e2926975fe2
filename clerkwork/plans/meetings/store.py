"""Storage for all ingested calendar invitations and the participant table derived from them."""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    translate,
    trim,
)
from pyspark.sql.types import StructType

from clerkwork.functions.text import empty_to_null
from clerkwork.operators.joins import join_summary
from clerkwork.operators.lookups import flag_matching_keys, semi_join_keys
from clerkwork.plans.meetings.invitations import OCCURRENCE_KEY, employee_number_or_null
from clerkwork.plans.meetings.participants import (
    PARTICIPANTS_SCHEMA,
    build_participants,
    get_roster_entries,
)
from clerkwork.schemas import MEETINGS, TEXT, build_schema
from clerkwork.sinks.merged import replacing
from clerkwork.sinks.splitting import (
    ROWS_PER_BUCKET,
    RangeBucketedTable,
    range_partition_by_day_and_key,
)
from clerkwork.sources.tables import create_empty_dataframe
from clerkwork.storage import materialize, require_safe_to_overwrite

# Maps the employee number column to the email address column, for the invitee and the organiser.
PERSON_ID_COLUMNS = {"tabnum": "member", "initiator_tabnum": "meeting_initiator"}
IDENTIFIERS_SCHEMA = build_schema(trace=TEXT)


def meeting_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> RangeBucketedTable:
    """Return a range-bucketed table that co-locates rows of the same occurrence and of adjacent days."""
    return RangeBucketedTable(
        spark,
        folder,
        schema,
        range_partition_by_day_and_key("meeting_start_dttm", "meeting_id"),
        rows_per_bucket,
    )


class CalendarStore:
    """Invitation and participant tables. Both stay readable if an update is interrupted, and a retry resumes it."""

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        self.spark = spark
        self._being_erased = f"{folder}/erasing"
        self.invitations = meeting_table(
            spark, f"{folder}/invitations", MEETINGS, rows_per_bucket
        )
        self.participants = meeting_table(
            spark, f"{folder}/participants", PARTICIPANTS_SCHEMA, rows_per_bucket
        )

    def merge(self, export_df: DataFrame) -> None:
        """Append the new rows of a materialized ``export_df`` and recompute the affected occurrences."""
        affected_keys = materialize(export_df.select(*OCCURRENCE_KEY).distinct())
        existing_df = materialize(self._invitations_of(affected_keys))
        new_df = (
            export_df
            if existing_df.isEmpty()
            else join_summary(export_df, existing_df, MEETINGS.names, "left_anti")
        )
        self.invitations.append(new_df, near=export_df)
        self._recompute(
            affected_keys, existing_df.unionByName(export_df), near=export_df
        )

    def people(self) -> DataFrame:
        """Return the distinct ``tabnum`` values of all invitees and organisers who have an employee number."""
        employee_numbers = array(
            *(employee_number_or_null(col(name)) for name in PERSON_ID_COLUMNS)
        )
        return (
            self.invitations.read()
            .select(explode(employee_numbers).alias("tabnum"))
            .dropna()
            .distinct()
        )

    def erase(self, employees: DataFrame) -> None:
        """Delete every invitation that has one of the given ``tabnum`` values or an address ever paired with one.

        Affected occurrences are recomputed, and the same rows are purged from older versions of both tables.
        Deleting invitations loses the mapping from employee number to address, so these identifiers are
        persisted first and cleared last. This also lets a later erasure complete an interrupted one.
        """
        require_safe_to_overwrite(self.spark, self._being_erased)
        self._traces_of(employees).write.mode("append").parquet(self._being_erased)
        add_erased_flag = partial(
            _flag_erased,
            self.spark.read.schema(IDENTIFIERS_SCHEMA)
            .parquet(self._being_erased)
            .distinct(),
        )

        def drop_erased(invitations: DataFrame) -> DataFrame:
            return add_erased_flag(invitations).where(~col("erased")).drop("erased")

        affected_keys = materialize(
            add_erased_flag(self.invitations.read())
            .where("erased")
            .select(*OCCURRENCE_KEY)
            .distinct()
        )
        self._recompute(
            affected_keys,
            drop_erased(self._invitations_of(affected_keys)),
            near=affected_keys,
        )
        self.participants.purge_replaced(
            lambda df: flag_matching_keys(df, affected_keys, "erased")
        )
        self.invitations.rewrite(affected_keys, drop_erased, gathered=True)
        self.invitations.purge_replaced(add_erased_flag)
        create_empty_dataframe(self.spark, IDENTIFIERS_SCHEMA).write.mode(
            "overwrite"
        ).parquet(self._being_erased)

    def _recompute(
        self, occurrence_keys: DataFrame, invitations: DataFrame, near: DataFrame
    ) -> None:
        """Rebuild the participant rows of the given occurrences.

        No participant rows are shuffled: new rows are built already partitioned by bucket, and the rest
        stay in their buckets.
        """
        recomputed = build_participants(
            get_roster_entries(invitations), along=self.participants.partitioning.value
        )
        self.participants.rewrite(
            near, replacing(occurrence_keys, recomputed), gathered=True
        )

    def _invitations_of(self, occurrence_keys: DataFrame) -> DataFrame:
        return semi_join_keys(
            self.invitations.read(near=occurrence_keys), occurrence_keys
        )

    def _traces_of(self, employees: DataFrame) -> DataFrame:
        employee_numbers = materialize(
            employees.select(employee_number_or_null(col("tabnum")).alias("tabnum"))
            .dropna()
            .distinct()
        )
        pairs = (
            struct(col(key).alias("tabnum"), col(value).alias("address"))
            for key, value in PERSON_ID_COLUMNS.items()
        )
        matched_df = semi_join_keys(
            self.invitations.read().select(inline(array(*pairs))), employee_numbers
        )
        return (
            matched_df.select(
                explode(array(*_person_identifiers("tabnum", "address"))).alias("trace")
            )
            .dropna()
            .distinct()
        )


def _person_identifiers(number_col: str, address_col: str) -> tuple[Column, Column]:
    """Return a person's employee number and address identifiers. Addresses are trimmed and ASCII-lowercased."""
    normalized_address = empty_to_null(
        translate(trim(address_col), ascii_uppercase, ascii_lowercase)
    )
    return concat(lit("number "), col(number_col)), concat(
        lit("address "), normalized_address
    )


def _flag_erased(traces: DataFrame, invitations: DataFrame) -> DataFrame:
    """Add an ``erased`` flag marking stored invitations that match any of the distinct identifiers in ``traces``."""
    return flag_matching_keys(
        invitations,
        traces,
        "erased",
        *(
            [identifier]
            for pair in PERSON_ID_COLUMNS.items()
            for identifier in _person_identifiers(*pair)
        ),
    )
