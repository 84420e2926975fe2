"""SCD Type 2 history of locations across crawls, with one row per period in which a location was unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clerkwork.operators.joins import filter_by_keys
from clerkwork.operators.periods import collapse_unchanged_periods
from clerkwork.operators.ranking import distinct_on
from clerkwork.plans.locations.crawls import read_crawls
from clerkwork.schemas import BIGINT, INT, LOCATION_PAGES, TEXT, build_schema
from clerkwork.sinks.merged import replacing
from clerkwork.sinks.splitting import (
    ROWS_PER_BUCKET,
    RangeBucketedTable,
    range_partition_by_id,
)
from clerkwork.sources.tables import read_table
from clerkwork.storage import materialize, require_disjoint_paths

STATE_SCHEMA = build_schema(name=TEXT, type=TEXT, dimension=TEXT, residents_cnt=INT)
OBSERVATION_KEY = ["id", "crawl_id"]
OBSERVATIONS_SCHEMA = StructType(
    [*build_schema(id=BIGINT, crawl_id=BIGINT), *STATE_SCHEMA]
)
HISTORY_SCHEMA = StructType(
    [
        *build_schema(id=BIGINT, from_crawl=BIGINT, until_crawl=BIGINT),
        *STATE_SCHEMA,
        *build_schema(sightings=BIGINT),
    ]
)


def merge_location_history(
    spark: SparkSession, source: str, store: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Merge complete crawls into the location history. The merge is idempotent and independent of order and batching.

    Incomplete crawls are skipped, and a location's absence from a crawl does not close its period.
    A late-arriving crawl can split a period in two, and recounting each side requires the individual
    observations, so these are stored too. Periods are then recomputed for the affected locations.
    To resume an interrupted run, rerun it.
    """
    require_disjoint_paths(spark, source, store)
    observations = RangeBucketedTable(
        spark,
        f"{store}/sightings",
        OBSERVATIONS_SCHEMA,
        range_partition_by_id("id"),
        rows_per_bucket,
    )
    history = _history_table(spark, store, rows_per_bucket)
    items = read_crawls(read_table(spark, source, LOCATION_PAGES)).items.where(
        col("id").isNotNull()
    )
    new_observations = materialize(
        distinct_on(items, OBSERVATION_KEY, ["page", "place"]).select(
            *OBSERVATIONS_SCHEMA.names
        )
    )
    observations.upsert(new_observations, OBSERVATION_KEY, STATE_SCHEMA.names)

    affected_ids = materialize(new_observations.select("id").distinct())
    affected_observations = filter_by_keys(
        observations.read(near=affected_ids), affected_ids, "left_semi"
    )
    periods = materialize(
        collapse_unchanged_periods(
            affected_observations, ["id"], "crawl_id", STATE_SCHEMA.names
        ).toDF(*HISTORY_SCHEMA.names)
    )
    history.rewrite(periods, replacing(affected_ids, periods))
    return history.read()


def locations_as_of(spark: SparkSession, store: str, crawl_id: int) -> DataFrame:
    """Return each location's last known state as of ``crawl_id`` from the stored history."""
    has_ended = (col("until_crawl") <= crawl_id).eqNullSafe(True)
    return (
        _history_table(spark, store)
        .read()
        .where((col("from_crawl") <= crawl_id) & ~has_ended)
    )


def _history_table(
    spark: SparkSession, store: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> RangeBucketedTable:
    return RangeBucketedTable(
        spark,
        f"{store}/history",
        HISTORY_SCHEMA,
        range_partition_by_id("id"),
        rows_per_bucket,
    )
