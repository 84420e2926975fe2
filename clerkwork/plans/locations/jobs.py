"""Batch entry points for location crawls. Table arguments accept a catalog name or a Parquet path."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clerkwork.plans.locations import rankings
from clerkwork.plans.locations.crawler import PageStore
from clerkwork.plans.locations.crawls import read_crawls
from clerkwork.schemas import BIGINT, LOCATION_PAGES, build_schema
from clerkwork.session import run_concurrently
from clerkwork.sinks.merged import DEFAULT_NUM_BUCKETS, MergedTable, partition_by_id
from clerkwork.sinks.tables import ensure_table, rebuild_table, replace_rows
from clerkwork.sources.http import MAX_CONCURRENT_REQUESTS, Fetch, fetch_all, http_get
from clerkwork.sources.paged import read_paged_service
from clerkwork.sources.tables import create_dataframe, read_table
from clerkwork.storage import materialize, require_disjoint_paths

log = logging.getLogger(__name__)


def fetch_crawls(
    crawls: DataFrame,
    template: str,
    store: str,
    max_requests: int = MAX_CONCURRENT_REQUESTS,
    per_second: float | None = None,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Fetch each ``crawl_id`` from a paginated API and return one row per page of the complete crawls.

    Raw pages are written to ``<store>/pages``, the source for the other jobs. Failed crawls are
    written to ``<store>/failed`` with their first missing or invalid page.
    """
    result = read_paged_service(
        crawls, template, f"{store}/pages", fetch, max_requests, per_second
    )
    _report_failures(result.failures, f"{store}/failed")
    return result.pages


def crawl_service(
    spark: SparkSession,
    template: str,
    store: str,
    crawl_id: int = 1,
    max_requests: int = MAX_CONCURRENT_REQUESTS,
    per_second: float | None = None,
) -> DataFrame:
    """Crawl a paginated JSON API using a URL template with a {page} placeholder.

    The store holds a single run, so crawling again overwrites its pages.
    """
    return fetch_crawls(
        _single_crawl_df(spark, crawl_id), template, store, max_requests, per_second
    )


def store_top_locations(
    spark: SparkSession,
    source: str,
    target: str,
    reports: str,
    k: int = rankings.DEFAULT_TOP_K,
) -> DataFrame:
    """Overwrite the target table with the most populated locations of each crawl.

    Incomplete crawls produce no rows and are listed in ``<reports>/failed``. The distinct names that
    were written are listed in ``<reports>/names``.
    """
    require_disjoint_paths(spark, source, target, reports)
    crawls = read_crawls(read_table(spark, source, LOCATION_PAGES))
    ensure_table(spark, target, rankings.TOP_LOCATIONS_SCHEMA)
    run_concurrently(
        spark,
        [
            lambda: replace_rows(rankings.top_per_crawl(crawls.items, k), target),
            lambda: _report_failures(
                crawls.status.where(~col("complete")), f"{reports}/failed"
            ),
        ],
    )
    top_locations = read_table(spark, target)
    rebuild_table(top_locations.select("name").distinct(), f"{reports}/names")
    return top_locations


def crawl_and_rank(
    crawls: DataFrame,
    template: str,
    store: str,
    target: str,
    k: int = rankings.DEFAULT_TOP_K,
    max_requests: int = MAX_CONCURRENT_REQUESTS,
    per_second: float | None = None,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Crawl each ``crawl_id`` into ``<store>/pages``, then overwrite the table of the most populated locations.

    Valid stored pages are never refetched. In addition to the reports from ``store_top_locations``,
    ``<store>/reports/pages`` lists the missing or invalid pages that the next run will retry, and
    ``<store>/reports/requests`` counts the pages requested per run and crawl.
    """
    spark = crawls.sparkSession
    reports = f"{store}/reports"
    require_disjoint_paths(spark, store, target)
    page_store = PageStore(spark, f"{store}/pages")
    page_store.crawl(
        crawls,
        template,
        partial(
            fetch_all, fetch=fetch, max_requests=max_requests, per_second=per_second
        ),
    )
    top_locations, *_ = run_concurrently(
        spark,
        [
            lambda: store_top_locations(spark, page_store.folder, target, reports, k),
            lambda: rebuild_table(page_store.bad_pages(), f"{reports}/pages"),
            lambda: rebuild_table(page_store.requests(), f"{reports}/requests"),
        ],
    )
    return top_locations


def crawl_top_locations(
    spark: SparkSession,
    template: str,
    store: str,
    target: str,
    crawl_id: int = 1,
    k: int = rankings.DEFAULT_TOP_K,
    max_requests: int = MAX_CONCURRENT_REQUESTS,
    per_second: float | None = None,
) -> DataFrame:
    """Crawl a paginated JSON API and store its most populated locations. Reruns fetch only missing or invalid pages."""
    return crawl_and_rank(
        _single_crawl_df(spark, crawl_id),
        template,
        store,
        target,
        k,
        max_requests,
        per_second,
    )


def upsert_catalogue(
    spark: SparkSession, source: str, target: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Upsert complete crawls into the table of each location's latest known state.

    Incomplete crawls are skipped, and locations missing from newer crawls are retained.
    """
    require_disjoint_paths(spark, source, target)
    catalogue = MergedTable(
        spark, target, rankings.CATALOGUE_SCHEMA, partition_by_id("id", buckets)
    )
    crawls = read_crawls(read_table(spark, source, LOCATION_PAGES))
    catalogue.upsert(
        materialize(rankings.get_latest_locations(crawls.items)), ["id"], ["crawl_id"]
    )
    return catalogue.read()


def _single_crawl_df(spark: SparkSession, crawl_id: int) -> DataFrame:
    return create_dataframe(spark, [(crawl_id,)], build_schema(crawl_id=BIGINT))


def _report_failures(failures: DataFrame, table: str) -> None:
    failure_count = rebuild_table(failures, table).count()
    if failure_count:
        log.warning(
            "%d crawls are incomplete; they are listed in %s", failure_count, table
        )
