"""Reference DuckDB SQL for the staff reports, used by the tests to verify results."""

from clerkwork.plans.meetings.sql import ATTENDANCE_SQL

SNAPSHOT_REPLAY_SQL = """
WITH statements AS (SELECT unnest(generate_series(1, max(statement_no))) AS number FROM staff_inserts)
SELECT tabnum, name FROM statements JOIN staff_inserts ON statement_no BETWEEN 1 AND number
"""

MEETING_COVERAGE_SQL = f"""{ATTENDANCE_SQL},
attended AS (SELECT tabnum, count(*) AS meetings FROM attendance GROUP BY tabnum),
staff AS (
    SELECT tabnum, name FROM staff_inserts WHERE tabnum <> 0
    QUALIFY 1 = row_number() OVER (PARTITION BY tabnum ORDER BY statement_no DESC, name DESC NULLS LAST)
)
SELECT coalesce(s.tabnum, a.tabnum) AS tabnum, s.tabnum IS NOT NULL AS in_staff, name, ifnull(meetings, 0) AS meetings
FROM staff s FULL JOIN attended a ON s.tabnum = a.tabnum
"""

ALL_STAFF_SQL = "SELECT tabnum, name, age FROM staff_inserts"
