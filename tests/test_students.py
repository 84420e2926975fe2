from datetime import date

import pytest

from clerkwork.plans.students import cohorts, queries, sql
from clerkwork.schemas import STUDENT_IN_CLASS, STUDENTS
from tests.support import Tables, assert_rows_equal, make_df


def test_reports_match_reference_sql(spark, tables):
    tables.assert_matches(
        queries.cohort_percent(spark, tables.path), sql.COHORT_PERCENT_SQL
    )
    tables.assert_matches(
        queries.cohort_percent_by_class(spark, tables.path),
        sql.COHORT_PERCENT_BY_CLASS_SQL,
    )
    tables.assert_matches(
        queries.cohort_percent_by_year(spark, tables.path),
        sql.COHORT_PERCENT_BY_YEAR_SQL,
    )


@pytest.mark.parametrize(
    "enrolled, born_in_2000, percent",
    [
        ([1, 1, 2, 3], [1, 4], 33),
        ([1, 1, 2, 3, 999, None], [1, 4], 25),
        (range(100), range(29), 29),
        (range(200), [0], 0),
        ([1, 2], [3], None),
        ([], [1], None),
    ],
)
def test_overall_share_matches_expected_percent(spark, enrolled, born_in_2000, percent):
    cohort_birthdays = [date(2000, 1, 1), date(2000, 12, 31)]
    other_birthdays = [date(1999, 12, 31), date(2001, 1, 1), None]
    students = [
        (
            student_id,
            (
                cohort_birthdays[student_id % 2]
                if student_id in born_in_2000
                else other_birthdays[student_id % 3]
            ),
        )
        for student_id in range(200)
    ]
    enrolments_df = make_df(
        spark, [(student_id, 1) for student_id in enrolled], STUDENT_IN_CLASS
    )
    assert_rows_equal(
        cohorts.compute_overall_share(
            enrolments_df, make_df(spark, students, STUDENTS)
        ),
        [(percent,)],
    )


def test_estimates_are_within_five_percent(spark, data_root):
    tables = Tables(data_root / "sf0.1")
    estimates = {
        row.birth_year: row
        for row in queries.approx_cohort_sizes(spark, tables.path).collect()
    }
    exact_rows = tables.rows(sql.EXACT_COHORT_SIZES_SQL)
    assert len(estimates) == len(exact_rows)
    for year, enrolments, students, enrolled, _ in exact_rows:
        row = estimates[year]
        assert row[1:4] == (
            enrolments,
            pytest.approx(students, rel=0.05, abs=3),
            pytest.approx(enrolled, rel=0.05),
        )
        assert row.percent == 100 * row.students // row.enrolled


def test_merged_sketches_deduplicate_students_across_terms(spark):
    students_df = make_df(
        spark, [(student_id, date(2000, 5, 5)) for student_id in range(3)], STUDENTS
    )
    spring_df, autumn_df = (
        make_df(
            spark, [(student_id, 1) for student_id in student_ids], STUDENT_IN_CLASS
        )
        for student_ids in ([0, 1], [1, 2, 9])
    )
    sketches_df = cohorts.build_year_sketches(spring_df, students_df).unionByName(
        cohorts.build_year_sketches(autumn_df, students_df)
    )
    assert_rows_equal(
        cohorts.estimate_shares(sketches_df), [(2000, 4, 3, 4, 75), (None, 1, 1, 4, 25)]
    )
