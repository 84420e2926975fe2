"""Parse paginated API responses and extract the items of complete crawls."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    forall,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from clerkwork.operators.columns import evaluate_once
from clerkwork.operators.joins import join_summary
from clerkwork.operators.ranking import deduplicate_by_max
from clerkwork.operators.rules import first_failed_rule
from clerkwork.schemas import BIGINT, TEXT, build_schema
from clerkwork.sources import http
from clerkwork.sources.documents import parse_json
from clerkwork.sources.paged import parse_page_count
from clerkwork.storage import materialize

# JSON fields of a location in a page's results.
LOCATION_SCHEMA = build_schema(
    id=BIGINT, name=TEXT, type=TEXT, dimension=TEXT, residents=ArrayType(TEXT)
)
PAGE_SCHEMA = build_schema(info=TEXT, results=ArrayType(LOCATION_SCHEMA))


@dataclass(frozen=True)
class Crawls:
    """Parsed crawls: ``status`` has one row per crawl, and ``items`` holds the locations from complete crawls."""

    status: DataFrame
    items: DataFrame


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse and validate responses, adding ``declared_pages``, ``items`` and a failure ``reason`` (null if valid).

    Resident lists account for most of a page's size, so they are immediately replaced by their length.
    The body is retained only for invalid responses.
    """
    is_http_ok = col("http_status") == http.HTTP_OK
    results = col("document.results")
    reason = first_failed_rule(
        {
            "bad_status": is_http_ok,
            "bad_document": results.isNotNull(),
            "no_residents": forall(results, lambda item: item["residents"].isNotNull()),
        }
    )
    is_valid = col("reason").isNull()
    page_count = parse_page_count(col("body"), col("document.info"))
    return (
        evaluate_once(
            responses,
            "document",
            parse_json(when(is_http_ok, col("body")), PAGE_SCHEMA),
        )
        .withColumn("reason", reason)
        .withColumns(
            {
                "declared_pages": when(is_valid & (col("page") == 1), page_count),
                "items": when(is_valid, transform(results, _with_resident_count)),
                "body": when(~is_valid, col("body")),
            }
        )
        .drop("document")
    )


def explode_items(pages: DataFrame, *columns: str) -> DataFrame:
    """Explode pages into one row per item, with the page's ``columns`` and the item's array index as ``place``."""
    return pages.select(*columns, posexplode("items").alias("place", "item")).select(
        *columns, "place", "item.*"
    )


def read_crawls(responses: DataFrame) -> Crawls:
    """Return the status of each crawl and the items of the complete crawls.

    A crawl is complete if the latest fetch of every page declared by its first page is valid.
    """
    parsed = parse_pages(responses).select(
        "crawl_id", "page", "fetch_id", "declared_pages", "items"
    )
    latest_pages = materialize(
        deduplicate_by_max(parsed, ["crawl_id", "page"], ["fetch_id"])
    )
    page_counts = latest_pages.where(col("declared_pages").isNotNull()).select(
        "crawl_id", "declared_pages"
    )
    valid_pages = join_summary(
        latest_pages.where(col("items").isNotNull()).drop("declared_pages"),
        page_counts,
        ["crawl_id"],
    ).where(col("page").between(1, col("declared_pages")))
    status = materialize(_compute_crawl_status(responses, valid_pages))
    complete_crawl_pages = join_summary(
        valid_pages,
        status.where("complete").select("crawl_id"),
        ["crawl_id"],
        "left_semi",
    )
    return Crawls(status, explode_items(complete_crawl_pages, "crawl_id", "page"))


def _compute_crawl_status(responses: DataFrame, valid_pages: DataFrame) -> DataFrame:
    """Compute each crawl's counts, completeness and first missing or invalid page.

    ``first_bad_page`` is the lowest page that follows a valid page but is not valid itself. Finding it this
    way avoids enumerating the declared pages or using a window, so it scales to crawls of any length.
    """
    page = col("page").cast("bigint")
    null_item_count = lit(None).cast("int")
    page_and_successor = array(
        struct(page.alias("page"), array_size("items").alias("items")),
        struct((page + 1).alias("page"), null_item_count.alias("items")),
    )
    is_gap = col("items").isNull() & (col("page") <= col("declared_pages"))
    crawl_stats = (
        valid_pages.select("crawl_id", "declared_pages", inline(page_and_successor))
        .groupBy("crawl_id", "declared_pages", "page")
        .agg(F.max("items").alias("items"))
        .groupBy("crawl_id", "declared_pages")
        .agg(
            count("items").alias("good_pages"),
            F.sum("items").alias("items"),
            F.min(when(is_gap, col("page"))).alias("gap"),
        )
    )
    first_bad_page = (
        when(col("declared_pages").isNull(), 1).otherwise(col("gap")).cast("int")
    )
    return (
        responses.groupBy("crawl_id")
        .agg(count("*").alias("responses"))
        .join(crawl_stats.hint("merge"), "crawl_id", "left")
        .fillna({"good_pages": 0, "items": 0})
        .select(
            "crawl_id",
            "responses",
            "declared_pages",
            col("good_pages").cast("int"),
            "items",
            first_bad_page.alias("first_bad_page"),
            first_bad_page.isNull().alias("complete"),
        )
    )


def _with_resident_count(location: Column) -> Column:
    attributes = (
        location[name].alias(name) for name in ("id", "name", "type", "dimension")
    )
    return struct(*attributes, array_size(location["residents"]).alias("residents_cnt"))
