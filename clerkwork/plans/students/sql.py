"""Reference DuckDB SQL for the cohort reports, used by the tests to verify results."""

ENROLMENTS_SQL = """
SELECT class_id, student, year(birthday)::INTEGER AS birth_year
FROM student_in_class LEFT JOIN students ON id = student WHERE student IS NOT NULL
"""

COHORT_PERCENT_SQL = f"""
SELECT 100 * nullif(count(DISTINCT student) FILTER (birth_year = 2000), 0) // count(DISTINCT student) AS percent
FROM ({ENROLMENTS_SQL})
"""

COHORT_PERCENT_BY_CLASS_SQL = f"""
SELECT class_id, count(DISTINCT student) AS enrolled, count(DISTINCT student) FILTER (birth_year = 2000) AS cohort,
       100 * nullif(cohort, 0) // enrolled AS percent
FROM ({ENROLMENTS_SQL}) GROUP BY class_id
"""

EXACT_COHORT_SIZES_SQL = f"""
SELECT *, 100 * students // enrolled AS percent FROM (
    SELECT birth_year, count(*) AS enrolments, count(DISTINCT student) AS students,
           (SELECT count(DISTINCT student) FROM student_in_class) AS enrolled
    FROM ({ENROLMENTS_SQL}) GROUP BY birth_year)
"""

COHORT_PERCENT_BY_YEAR_SQL = (
    f"SELECT * EXCLUDE (enrolments) FROM ({EXACT_COHORT_SIZES_SQL})"
)
