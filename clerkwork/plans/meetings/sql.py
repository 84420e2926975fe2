"""Reference DuckDB SQL for the calendar reports, used by the tests to compute expected results."""

VALID_INVITATIONS_SQL = """
SELECT * FROM meetings
WHERE meeting_start_dttm IS NOT NULL AND meeting_end_dttm IS NOT NULL
  AND length(subject) > 0 AND length(member) > 0 AND length(meeting_initiator) > 0
  AND NOT contains(member, '/o') AND NOT contains(meeting_initiator, '/o')
  AND member_responce_status <> 'decline'
"""

CANCELLED_SQL = "(contains(subject, 'Canceled') OR contains(subject, 'Отменено'))"

# Shared CTEs: `occurrences` has one row per occurrence, `attendance` one row per occurrence and attendee.
ATTENDANCE_SQL = f"""
WITH kept AS ({VALID_INVITATIONS_SQL}),
occurrences AS (
    SELECT row_number() OVER (ORDER BY meeting_id, meeting_start_dttm) AS occurrence,
           meeting_start_dttm AS starts, max(meeting_end_dttm) AS ends, bool_or({CANCELLED_SQL}) AS cancelled,
           list(initiator_tabnum) AS organisers, list_distinct(list(tabnum) || list(initiator_tabnum)) AS people
    FROM kept GROUP BY meeting_id, meeting_start_dttm
),
attendance AS (
    SELECT occurrence, starts, ends, cancelled, tabnum, coalesce(list_contains(organisers, tabnum), false) AS organises
    FROM occurrences, unnest(people) AS person(tabnum) WHERE tabnum <> 0
)
"""

MEETING_PARTICIPANTS_SQL = f"""
WITH invited AS (
    SELECT meeting_id, meeting_start_dttm, meeting_end_dttm, subject, ifnull(meeting_place, '') AS meeting_place,
           domain, meeting_initiator, member, ifnull(tabnum, 0) AS tabnum,
           ifnull(initiator_tabnum, 0) AS initiator_tabnum
    FROM ({VALID_INVITATIONS_SQL})
),
organisers AS (
    SELECT * REPLACE (meeting_initiator AS member, initiator_tabnum AS tabnum) FROM invited
    QUALIFY 1 = row_number() OVER (
        PARTITION BY meeting_id, meeting_start_dttm, subject
        ORDER BY meeting_end_dttm, meeting_place, meeting_initiator, domain NULLS FIRST, initiator_tabnum)
),
everyone AS (SELECT DISTINCT * FROM (FROM invited UNION ALL FROM organisers)),
rosters AS (
    SELECT meeting_id, meeting_start_dttm, subject, list(tabnum ORDER BY tabnum, member) AS partitipants_tabnums,
           list(member ORDER BY tabnum, member) AS partitipants_emails,
           {CANCELLED_SQL}::INTEGER AS canceled, count(*)::INTEGER AS cnt
    FROM everyone GROUP BY meeting_id, meeting_start_dttm, subject
)
SELECT e.*, partitipants_tabnums, partitipants_emails, canceled, cnt
FROM everyone e JOIN rosters r
  ON e.meeting_id IS NOT DISTINCT FROM r.meeting_id AND e.meeting_start_dttm = r.meeting_start_dttm
 AND e.subject = r.subject
QUALIFY 1 = row_number() OVER (
    PARTITION BY e.meeting_id, e.meeting_start_dttm, meeting_end_dttm, meeting_place, tabnum, initiator_tabnum
    ORDER BY canceled DESC, e.subject, member, meeting_initiator, domain NULLS FIRST)
"""

EMPLOYEE_MEETINGS_SQL = (
    f"SELECT * FROM ({MEETING_PARTICIPANTS_SQL}) WHERE tabnum = 5555"
)

MEETING_ROSTERS_SQL = f"""
SELECT meeting_id, meeting_start_dttm, subject, max(meeting_end_dttm) AS meeting_end_dttm,
       list_sort(list_distinct(list(member) || list(meeting_initiator))) AS members,
       list_sort(list_distinct(list(nullif(tabnum, 0)) || list(nullif(initiator_tabnum, 0)))) AS tabnums,
       len(list_distinct(list(member) || list(meeting_initiator)))::INTEGER AS cnt,
       {CANCELLED_SQL}::INTEGER AS canceled
FROM ({VALID_INVITATIONS_SQL}) GROUP BY meeting_id, meeting_start_dttm, subject
"""

INVITATION_OUTCOMES_SQL = """
SELECT domain,
       CASE WHEN meeting_start_dttm IS NULL OR meeting_end_dttm IS NULL THEN 'no_time'
            WHEN ifnull(subject, '') = '' THEN 'no_subject'
            WHEN ifnull(member, '') = '' THEN 'no_member'
            WHEN ifnull(meeting_initiator, '') = '' THEN 'no_initiator'
            WHEN contains(member, '/o') OR contains(meeting_initiator, '/o') THEN 'legacy_address'
            WHEN member_responce_status IS NULL THEN 'no_reply'
            WHEN member_responce_status = 'decline' THEN 'declined'
            ELSE 'kept' END AS outcome,
       count(*) AS invitations, count(*) - count(tabnum) AS without_tabnum
FROM meetings GROUP BY ALL
"""

WEEKLY_LOAD_SQL = f"""{ATTENDANCE_SQL}
SELECT tabnum, date_trunc('week', starts)::DATE AS week_start, count(*) AS meetings,
       count(*) FILTER (organises) AS organised,
       sum((epoch_us(ends) - epoch_us(starts)) // 60000000)::BIGINT AS minutes
FROM attendance WHERE NOT cancelled AND isodow(starts) <= 5 AND ends > starts GROUP BY ALL
"""

DOUBLE_BOOKINGS_SQL = f"""{ATTENDANCE_SQL},
booked AS (SELECT * FROM attendance WHERE NOT cancelled AND ends > starts),
flagged AS (
    SELECT tabnum, starts, EXISTS (
        SELECT 1 FROM booked b
        WHERE b.tabnum = a.tabnum AND b.occurrence <> a.occurrence AND b.starts < a.ends AND a.starts < b.ends
    ) AS clashes
    FROM booked a
)
SELECT tabnum, count(*) AS meetings, count(*) FILTER (clashes) AS clashing, min(starts) FILTER (clashes) AS first_clash
FROM flagged GROUP BY tabnum HAVING bool_or(clashes)
"""

FREQUENT_COLLEAGUES_SQL = f"""{ATTENDANCE_SQL},
pairs AS (
    SELECT a.tabnum, b.tabnum AS colleague, count(*) AS shared
    FROM attendance a JOIN attendance b ON a.occurrence = b.occurrence AND a.tabnum <> b.tabnum
    WHERE NOT a.cancelled GROUP BY ALL
)
SELECT tabnum, (row_number() OVER (PARTITION BY tabnum ORDER BY shared DESC, colleague))::INTEGER AS position,
       colleague, shared
FROM pairs QUALIFY position <= 3
"""

DAILY_SUMMARY_SQL = f"""{ATTENDANCE_SQL},
days AS (
    SELECT unnest(generate_series(min(starts)::DATE, max(starts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM occurrences
),
counted AS (
    SELECT day,
           (SELECT count(*) FROM occurrences WHERE starts::DATE = day) AS meetings,
           (SELECT count(*) FROM occurrences o WHERE starts::DATE = day AND o.cancelled) AS cancelled,
           (SELECT count(DISTINCT tabnum) FROM attendance a WHERE starts::DATE = day AND NOT a.cancelled) AS people
    FROM days WHERE isodow(day) <= 5
)
SELECT day, meetings, cancelled, cancelled * 100 // nullif(meetings, 0) AS cancelled_percent, people FROM counted
"""

COLLABORATION_GROUPS_SQL = f"""
WITH RECURSIVE invites AS (
    SELECT DISTINCT initiator_tabnum AS a, tabnum AS b FROM ({VALID_INVITATIONS_SQL})
    WHERE initiator_tabnum <> 0 AND tabnum <> 0 AND initiator_tabnum <> tabnum
),
links AS (SELECT a, b FROM invites INTERSECT SELECT b, a FROM invites),
local_minima AS (SELECT a FROM links GROUP BY a HAVING a < min(b)),
reached(tabnum, origin) AS (
    SELECT a, a FROM local_minima
    UNION
    SELECT b, origin FROM reached JOIN links ON a = tabnum WHERE origin < b
),
labelled AS (SELECT tabnum, min(origin) AS group_id FROM reached GROUP BY tabnum)
SELECT tabnum, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE a = tabnum) AS links
FROM labelled
"""

TOP_ORGANISERS_SQL = f"""
WITH organisers AS (
    SELECT domain, meeting_initiator, count(DISTINCT (meeting_id, meeting_start_dttm, member)) AS invitations,
           count(DISTINCT (meeting_id, meeting_start_dttm)) AS meetings, count(DISTINCT member) AS invitees
    FROM ({VALID_INVITATIONS_SQL}) GROUP BY ALL
)
SELECT domain,
       (row_number() OVER (PARTITION BY domain ORDER BY invitations DESC, meeting_initiator))::INTEGER AS position,
       meeting_initiator, invitations, meetings, invitees
FROM organisers QUALIFY position <= 10
"""

EXACT_WEEKLY_INVITEES_SQL = f"""
SELECT domain, week_start, count(*) AS invitations, count(DISTINCT member) AS invitees
FROM (SELECT domain, member, date_trunc('week', meeting_start_dttm)::DATE AS week_start FROM ({VALID_INVITATIONS_SQL}))
GROUP BY GROUPING SETS ((domain, week_start), (domain))
"""

NORMALIZE_ADDRESS_SQL = "nullif(translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"

PARTICIPANTS_WITHOUT_LEAVERS_SQL = f"""
WITH listed(tabnum, address) AS (
    SELECT tabnum, member FROM meetings UNION SELECT initiator_tabnum, meeting_initiator FROM meetings
),
leavers AS (
    SELECT tabnum AS leaver, {NORMALIZE_ADDRESS_SQL.format("address")} AS address
    FROM listed ANTI JOIN staff_inserts USING (tabnum) WHERE tabnum <> 0
),
remaining AS (
    FROM meetings WHERE (
        tabnum IN (SELECT leaver FROM leavers) OR initiator_tabnum IN (SELECT leaver FROM leavers)
        OR {NORMALIZE_ADDRESS_SQL.format("member")} IN (SELECT address FROM leavers)
        OR {NORMALIZE_ADDRESS_SQL.format("meeting_initiator")} IN (SELECT address FROM leavers)
    ) IS NOT TRUE
)
FROM ({MEETING_PARTICIPANTS_SQL.replace("FROM meetings", "FROM remaining")})
"""
