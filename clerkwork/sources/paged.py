"""Read a paginated JSON API in parallel, for many crawls at once.

Each page has the form ``{"info": {"pages": N}, "results": [...]}``. The page count is taken from page 1.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    format_string,
    get,
    get_json_object,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from clerkwork.functions.text import fill_template
from clerkwork.operators.columns import conform_to_schema, evaluate_once
from clerkwork.operators.joins import join_summary
from clerkwork.operators.ranges import explode_range
from clerkwork.schemas import BIGINT, INT, TEXT, TIMESTAMP_NTZ, build_schema
from clerkwork.sinks.tables import rebuild_table
from clerkwork.sources import http
from clerkwork.sources.documents import parse_json
from clerkwork.storage import materialize

# A run keeps one response per page, so ``fetch_id`` is the page number.
PAGE_RESPONSE_SCHEMA = build_schema(
    fetch_id=BIGINT,
    crawl_id=BIGINT,
    page=INT,
    http_status=INT,
    fetched_at=TIMESTAMP_NTZ,
    body=TEXT,
    address=TEXT,
)
PAGE_SCHEMA = build_schema(info=TEXT, results=ArrayType(TEXT))


@dataclass(frozen=True)
class PagedReadResult:
    """``pages`` has one row per page of each complete crawl, and ``failures`` one row per failed crawl."""

    pages: DataFrame
    failures: DataFrame


def parse_page_count(body: Column, info: Column) -> Column:
    """Return ``info.pages``, or null unless ``info`` is a JSON object and ``pages`` is a positive integer.

    ``info`` is passed as text, where an object and a JSON string look the same, so ``body`` is checked too.
    """
    page_count = parse_json(info, build_schema(pages=INT))["pages"]
    return when(
        (page_count >= 1) & get_json_object(body, "$.info.pages").isNotNull(),
        page_count,
    )


def read_paged_service(
    crawls_df: DataFrame,
    url_template: str,
    staging_dir: str,
    fetch: http.Fetch = http.http_get,
    max_requests: int = http.MAX_CONCURRENT_REQUESTS,
    per_second: float | None = None,
) -> PagedReadResult:
    """Fetch pages 1 to N of each ``crawl_id``. ``url_template`` contains ``{page}`` and optionally ``{crawl_id}``.

    Requests are sent in three phases: first pages, last pages, then the rest. A crawl that reports
    an inflated page count therefore fails on its last page before the remaining pages are requested.
    Each phase's responses are written under ``staging_dir`` and read back, so downstream steps never
    call the API again. Existing staged responses are overwritten.
    """
    url = fill_template(url_template, crawl_id=col("crawl_id"), page=col("page"))

    def fetch_pages(pages_df: DataFrame, phase: str) -> DataFrame:
        requests_df = pages_df.select("crawl_id", "page", url.alias("address"))
        fetched_df = http.fetch_all(requests_df, fetch, max_requests, per_second)
        responses_df = conform_to_schema(
            fetched_df.withColumns({"fetch_id": col("page"), "body": col("content")}),
            PAGE_RESPONSE_SCHEMA,
        )
        return _summarise_responses(
            rebuild_table(responses_df, f"{staging_dir}/wave={phase}")
        )

    is_valid = col("problem").isNull()
    page_count = col("declared")
    first_df = fetch_pages(
        crawls_df.select("crawl_id").distinct().withColumn("page", lit(1)), "first"
    )
    first_df = materialize(
        first_df.withColumn(
            "problem", coalesce("problem", when(page_count.isNull(), "no page count"))
        )
    )
    page_counts_df = first_df.where(is_valid).select(
        "crawl_id", page_count.alias("pages")
    )
    last_df = fetch_pages(
        page_counts_df.where(col("pages") > 1).toDF("crawl_id", "page"), "last"
    )
    verified_counts_df = last_df.where(is_valid).select(
        "crawl_id", col("page").alias("pages")
    )
    middle_df = fetch_pages(
        explode_range(
            verified_counts_df, "page", lit(2), col("pages") - 1, max_requests
        ),
        "middle",
    )

    all_pages_df = materialize(
        first_df.unionByName(last_df).unionByName(middle_df).drop("declared")
    )
    failures_df = (
        all_pages_df.where(~is_valid)
        .groupBy("crawl_id")
        .agg(F.min(struct("page", "problem")).alias("first"))
    )
    complete_df = page_counts_df.join(
        failures_df.hint("merge"), "crawl_id", "left_anti"
    )
    return PagedReadResult(
        pages=join_summary(all_pages_df, complete_df, ["crawl_id"]).select(
            "crawl_id", "page", "pages", "items", "first_id"
        ),
        failures=failures_df.select("crawl_id", "first.*"),
    )


def _summarise_responses(responses_df: DataFrame) -> DataFrame:
    status = col("http_status")
    results = col("document.results")
    failure_reason = (
        when(status.isNull(), "no answer")
        .when(status != http.HTTP_OK, format_string("status %d", status))
        .when(results.isNull(), "no results list")
    )
    return evaluate_once(
        responses_df, "document", parse_json(col("body"), PAGE_SCHEMA)
    ).select(
        "crawl_id",
        "page",
        failure_reason.alias("problem"),
        parse_page_count(col("body"), col("document.info")).alias("declared"),
        array_size(results).alias("items"),
        parse_json(get(results, 0), build_schema(id=BIGINT))["id"].alias("first_id"),
    )
