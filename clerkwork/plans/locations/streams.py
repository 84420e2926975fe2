"""Streaming entry point for location pages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from clerkwork.operators.ranking import distinct_on, top_k, top_k_per_group
from clerkwork.plans.locations.crawls import explode_items, parse_pages
from clerkwork.plans.locations.rankings import DEFAULT_TOP_K, order_by_residents_desc
from clerkwork.schemas import (
    BIGINT,
    INT,
    LOCATION_PAGES,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from clerkwork.session import run_concurrently
from clerkwork.sinks.deliveries import append_once
from clerkwork.sinks.merged import DEFAULT_NUM_BUCKETS, MergedTable, partition_by_id
from clerkwork.sinks.tables import rebuild_table
from clerkwork.storage import materialize
from clerkwork.streaming.arrivals import read_parquet_stream
from clerkwork.streaming.batches import Pace, start_foreach_batch

FETCH_ORDER_COLUMNS = ["fetched_at", "fetch_id"]
CURRENT_LOCATIONS_SCHEMA = build_schema(
    id=BIGINT, name=TEXT, residents_cnt=INT, fetched_at=TIMESTAMP_NTZ, fetch_id=BIGINT
)
LEADERBOARD_SCHEMA = build_schema(position=INT, id=BIGINT, name=TEXT, residents_cnt=INT)


def maintain_top_locations(
    spark: SparkSession,
    inbox: str,
    target: str,
    quarantine: str,
    progress: str,
    k: int = DEFAULT_TOP_K,
    buckets: int = DEFAULT_NUM_BUCKETS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Incrementally update the most populated locations in ``<target>/top`` as pages arrive.

    Counts can decrease, so any location may enter the top ``k``, and ``<target>/locations`` stores the latest
    count for every location. The top ``k`` per bucket is also stored, so a micro-batch reads only the buckets
    it affects. Crawls need not be complete, and invalid responses are quarantined.
    """
    layout = partition_by_id("id", buckets)
    locations = MergedTable(
        spark, f"{target}/locations", CURRENT_LOCATIONS_SCHEMA, layout
    )
    top_k_layout = replace(
        layout, description=f"{layout.description}, {k} leaders each"
    )
    top_per_bucket = MergedTable(
        spark, f"{target}/leaders", CURRENT_LOCATIONS_SCHEMA, top_k_layout
    )

    def update_leaderboard(pages: DataFrame) -> None:
        items = explode_items(pages, *FETCH_ORDER_COLUMNS).where(col("id").isNotNull())
        latest_items = materialize(
            distinct_on(items, ["id"], [*map(desc, FETCH_ORDER_COLUMNS), "place"])
        )
        locations.upsert(latest_items, ["id"], FETCH_ORDER_COLUMNS)
        affected_bucket_rows = locations.read(near=latest_items).withColumn(
            "bucket", layout.value
        )
        top_per_bucket.rewrite(
            latest_items,
            lambda _: top_k_per_group(
                affected_bucket_rows, ["bucket"], order_by_residents_desc(), k
            ),
        )
        rebuild_table(
            top_k(top_per_bucket.read(), order_by_residents_desc(), k).select(
                *LEADERBOARD_SCHEMA.names
            ),
            f"{target}/top",
        )

    def process_batch(responses: DataFrame, batch_id: str) -> None:
        pages = materialize(parse_pages(responses))
        invalid_pages = pages.where(col("reason").isNotNull()).select(
            *LOCATION_PAGES.names, "reason"
        )
        run_concurrently(
            spark,
            [
                lambda: update_leaderboard(pages),
                lambda: append_once(invalid_pages, quarantine, batch_id),
            ],
        )

    return start_foreach_batch(
        read_parquet_stream(spark, inbox, LOCATION_PAGES, pace.files_per_batch),
        process_batch,
        progress,
        pace,
    )
