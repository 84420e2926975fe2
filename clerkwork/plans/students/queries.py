"""Cohort reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.students import cohorts
from clerkwork.sources.tables import load
from clerkwork.storage import materialize


def cohort_percent(
    spark: SparkSession, data_dir: str, year: int = cohorts.COHORT_YEAR
) -> DataFrame:
    """Return the percentage of enrolled students born in ``year``, rounded down."""
    return cohorts.compute_overall_share(*_load_tables(spark, data_dir), year)


def cohort_percent_by_class(
    spark: SparkSession, data_dir: str, year: int = cohorts.COHORT_YEAR
) -> DataFrame:
    """Return the percentage of students in each class born in ``year``."""
    return cohorts.compute_share_by_class(*_load_tables(spark, data_dir), year)


def cohort_percent_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of enrolled students per birth year."""
    return cohorts.compute_share_by_year(*_load_tables(spark, data_dir))


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count and share of enrolled students per birth year using mergeable HyperLogLog sketches."""
    return cohorts.estimate_shares(
        materialize(cohorts.build_year_sketches(*_load_tables(spark, data_dir)))
    )


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "student_in_class"), load(spark, data_dir, "students")
