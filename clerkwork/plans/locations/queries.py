"""Location reports over a directory of input tables. Output tables are written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.locations import jobs, rankings
from clerkwork.plans.locations.crawls import Crawls, read_crawls
from clerkwork.sources.tables import input_path, load, read_table
from clerkwork.storage import make_run_path


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most populated locations of each complete crawl."""
    return _store_top_locations(spark, data_dir, make_run_path(spark, "locations"))


def top_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each crawl's top three locations and return the distinct names written."""
    folder = make_run_path(spark, "locations")
    _store_top_locations(spark, data_dir, folder)
    return read_table(spark, f"{folder}/reports/names")


def top_locations_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most populated locations across all complete crawls."""
    return rankings.top_overall(_load_crawls(spark, data_dir).items)


def location_crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all declared pages of each crawl are valid, and the first page to retry."""
    return _load_crawls(spark, data_dir).status


def residents_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location and resident counts per dimension, with each dimension's largest location."""
    return rankings.aggregate_by_dimension(
        rankings.get_latest_locations(_load_crawls(spark, data_dir).items)
    )


def _store_top_locations(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return jobs.store_top_locations(
        spark,
        input_path(data_dir, "location_pages"),
        f"{folder}/top",
        f"{folder}/reports",
    )


def _load_crawls(spark: SparkSession, data_dir: str) -> Crawls:
    return read_crawls(load(spark, data_dir, "location_pages"))
