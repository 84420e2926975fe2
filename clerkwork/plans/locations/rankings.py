"""Rankings and aggregations over the items of complete crawls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, struct

from clerkwork.operators.ranking import distinct_on, top_k, top_k_per_group
from clerkwork.schemas import BIGINT, INT, TEXT, build_schema

DEFAULT_TOP_K = 3

TOP_LOCATIONS_SCHEMA = build_schema(
    crawl_id=BIGINT,
    position=INT,
    id=BIGINT,
    name=TEXT,
    type=TEXT,
    dimension=TEXT,
    residents_cnt=INT,
)
CATALOGUE_SCHEMA = build_schema(
    id=BIGINT, name=TEXT, type=TEXT, dimension=TEXT, residents_cnt=INT, crawl_id=BIGINT
)


def order_by_residents_desc() -> list[Column]:
    return [desc("residents_cnt"), asc_nulls_last("id")]


def top_per_crawl(items: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most populated locations per crawl, keeping the first record for each duplicate id."""
    locations = distinct_on(items, ["crawl_id", "id"], ["page", "place"])
    return top_k_per_group(
        locations, ["crawl_id"], order_by_residents_desc(), k
    ).select(*TOP_LOCATIONS_SCHEMA.names)


def top_overall(items: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most populated locations across all crawls, using the earliest record for each id."""
    locations = distinct_on(items, ["id"], ["crawl_id", "page", "place"])
    return top_k(locations, order_by_residents_desc(), k).select(
        *TOP_LOCATIONS_SCHEMA.names[1:]
    )


def get_latest_locations(items: DataFrame) -> DataFrame:
    """Return each location's record from the latest crawl that contains it, excluding null ids."""
    items_with_id = items.where(col("id").isNotNull())
    return distinct_on(
        items_with_id, ["id"], [desc("crawl_id"), "page", "place"]
    ).select(*CATALOGUE_SCHEMA.names)


def aggregate_by_dimension(catalogue: DataFrame) -> DataFrame:
    """Count locations and residents per dimension and find its largest location, breaking ties by lowest id."""
    resident_count = col("residents_cnt")
    return catalogue.groupBy("dimension").agg(
        count("*").alias("locations"),
        F.sum(resident_count).alias("residents"),
        count_if(resident_count == 0).alias("uninhabited"),
        F.min(struct(-resident_count, "id"))["id"].alias("largest_id"),
    )
