"""Incremental crawler for a paginated API. Each run requests only pages with no valid stored response."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.types import StructType

from clerkwork.functions.text import fill_template
from clerkwork.operators.columns import conform_to_schema
from clerkwork.operators.joins import join_summary
from clerkwork.operators.ranges import explode_range
from clerkwork.operators.ranking import deduplicate_by_max
from clerkwork.plans.locations.crawls import parse_pages
from clerkwork.schemas import INT, TEXT, build_schema
from clerkwork.sinks.deliveries import append_once, read_deliveries
from clerkwork.sources.paged import PAGE_RESPONSE_SCHEMA
from clerkwork.versions import generate_version_name

# Each response is validated once, on write; ``reason`` is null for valid responses.
STORED_RESPONSES_SCHEMA = StructType(
    [*PAGE_RESPONSE_SCHEMA, *build_schema(run=INT, reason=TEXT, declared_pages=INT)]
)
PAGE_KEY = ["crawl_id", "page"]

# Larger page counts are verified by fetching the last page first, so an incorrect count costs only one request.
MAX_PLAUSIBLE_PAGES = 1_000_000


class PageStore:
    """Stores the responses from all runs in ``folder``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def crawl(
        self,
        crawls: DataFrame,
        template: str,
        fetch_responses: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Fetch page 1 of each ``crawl_id`` and, if it is valid, the remaining pages it declares.

        ``fetch_responses`` adds the response columns to a DataFrame of URLs, as ``fetch_all`` does.
        """
        run = (self._responses().select(F.max("run")).first()[0] or 0) + 1
        crawl_ids = crawls.select("crawl_id").distinct()
        url = fill_template(template, crawl_id=col("crawl_id"), page=col("page"))

        def fetch_missing(pages: DataFrame) -> None:
            page_keys = pages.select("crawl_id", col("page").cast(INT))
            missing = join_summary(
                page_keys, self._good().select(*PAGE_KEY), PAGE_KEY, "left_anti"
            )
            append_once(
                _validate_responses(
                    fetch_responses(missing.withColumn("address", url)), run
                ),
                self.folder,
                generate_version_name(),
            )

        def get_last_pages() -> DataFrame:
            page_counts = (
                self._good()
                .where(col("page") == 1)
                .select("crawl_id", col("declared_pages").alias("page"))
            )
            return join_summary(page_counts, crawl_ids, ["crawl_id"], "left_semi")

        fetch_missing(crawl_ids.withColumn("page", lit(1)))
        last_pages = get_last_pages()
        exceeds_limit = col("page") > MAX_PLAUSIBLE_PAGES
        if not last_pages.where(exceeds_limit).isEmpty():
            fetch_missing(last_pages.where(exceeds_limit))
            last_pages = last_pages.where(~exceeds_limit).union(
                join_summary(
                    last_pages.where(exceeds_limit), self._good(), PAGE_KEY, "left_semi"
                )
            )
        num_partitions = self.spark.sparkContext.defaultParallelism
        fetch_missing(
            explode_range(
                last_pages.toDF("crawl_id", "last"),
                "page",
                lit(2),
                col("last"),
                num_partitions,
            )
        )

    def bad_pages(self) -> DataFrame:
        """Return requested pages that are still missing or invalid, with the latest ``http_status`` and ``reason``."""
        responses = self._responses().select(
            *PAGE_KEY, "address", "run", "http_status", "reason"
        )
        return deduplicate_by_max(responses, PAGE_KEY, ["run"]).where(
            col("reason").isNotNull()
        )

    def requests(self) -> DataFrame:
        """Count the requested (``pages``) and valid (``good``) pages per ``run`` and ``crawl_id``."""
        counts = count("*").cast(INT).alias("pages"), count_if(
            col("reason").isNull()
        ).cast(INT).alias("good")
        return self._responses().groupBy("run", "crawl_id").agg(*counts)

    def _responses(self) -> DataFrame:
        return read_deliveries(self.spark, self.folder, STORED_RESPONSES_SCHEMA)

    def _good(self) -> DataFrame:
        return self._responses().where(col("reason").isNull())


def _validate_responses(responses: DataFrame, run: int) -> DataFrame:
    body = col("content").cast(TEXT)
    missing_page_count = (col("page") == 1) & col("declared_pages").isNull()
    reasons = (
        when(col("http_status").isNull(), "no_answer"),
        "reason",
        when(missing_page_count, "no_page_count"),
    )
    derived_columns = {
        "fetch_id": col("page") + (run << 32),
        "run": lit(run),
        "body": body,
        "reason": coalesce(*reasons),
    }
    return conform_to_schema(
        parse_pages(responses.withColumn("body", body)).withColumns(derived_columns),
        STORED_RESPONSES_SCHEMA,
    )
