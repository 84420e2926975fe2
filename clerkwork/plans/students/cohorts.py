"""Compute the share of enrolled students by birth year.

A student counts as enrolled if they appear in any class, even if they are missing from the students table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clerkwork.functions.dates import in_year
from clerkwork.functions.numbers import floor_percent
from clerkwork.functions.sketches import estimate_distinct_count, hll_sketch
from clerkwork.operators.joins import join_summary

COHORT_YEAR = 2000


def compute_overall_share(
    enrolments: DataFrame, students: DataFrame, year: int = COHORT_YEAR
) -> DataFrame:
    """Return one row with the ``percent`` of enrolled students born in ``year``, or null if there are none."""
    enrolled = _drop_null_students(enrolments).select("student").distinct()
    return join_summary(
        enrolled, _select_cohort(students, year), ["student"], "left"
    ).select(_cohort_percent(count("in_cohort"), count("*")).alias("percent"))


def compute_share_by_class(
    enrolments: DataFrame, students: DataFrame, year: int = COHORT_YEAR
) -> DataFrame:
    """Return the share of each class born in ``year``; a student in several classes is counted in each."""
    distinct_enrolments = (
        _drop_null_students(enrolments).select("class_id", "student").distinct()
    )
    return (
        join_summary(
            distinct_enrolments, _select_cohort(students, year), ["student"], "left"
        )
        .groupBy("class_id")
        .agg(count("*").alias("enrolled"), count("in_cohort").alias("cohort"))
        .withColumn("percent", _cohort_percent(col("cohort"), col("enrolled")))
    )


def compute_share_by_year(enrolments: DataFrame, students: DataFrame) -> DataFrame:
    """Return the share of enrolled students per ``birth_year``; unknown birthdays are grouped under a null year."""
    enrolled = join_summary(
        _drop_null_students(enrolments).select("student").distinct(),
        _select_birth_years(students),
        ["student"],
        "left",
    )
    counts_by_year = enrolled.groupBy("birth_year").agg(count("*").alias("students"))
    return _with_percent_of_total(
        counts_by_year, counts_by_year.select(F.sum("students"))
    )


def build_year_sketches(enrolments: DataFrame, students: DataFrame) -> DataFrame:
    """Return the ``enrolments`` count and a HyperLogLog ``sketch`` of student IDs per birth year.

    Unlike counts, sketches from several schools or terms can be merged without double counting.
    Enrolments are sketched directly, without first deduplicating by student.
    """
    return (
        join_summary(
            _drop_null_students(enrolments).select("student"),
            _select_birth_years(students),
            ["student"],
            "left",
        )
        .groupBy("birth_year")
        .agg(count("*").alias("enrolments"), hll_sketch(col("student")).alias("sketch"))
    )


def estimate_shares(sketches: DataFrame) -> DataFrame:
    """Merge any number of ``build_year_sketches`` rows and estimate the student count and share per birth year."""
    estimated_count = estimate_distinct_count(col("sketch"))
    counts_by_year = sketches.groupBy("birth_year").agg(
        F.sum("enrolments").alias("enrolments"), estimated_count.alias("students")
    )
    return _with_percent_of_total(counts_by_year, sketches.select(estimated_count))


def _drop_null_students(enrolments: DataFrame) -> DataFrame:
    return enrolments.where(col("student").isNotNull())


def _select_cohort(students: DataFrame, year: int) -> DataFrame:
    cohort = students.where(in_year(col("birthday"), year))
    return cohort.select(col("id").alias("student"), lit(True).alias("in_cohort"))


def _cohort_percent(cohort_count: Column, enrolled_count: Column) -> Column:
    return when(cohort_count > 0, floor_percent(cohort_count, enrolled_count))


def _select_birth_years(students: DataFrame) -> DataFrame:
    return students.select(
        col("id").alias("student"), F.year("birthday").alias("birth_year")
    )


def _with_percent_of_total(counts_by_year: DataFrame, total: DataFrame) -> DataFrame:
    return counts_by_year.withColumn("enrolled", total.scalar()).withColumn(
        "percent", floor_percent(col("students"), col("enrolled"))
    )
