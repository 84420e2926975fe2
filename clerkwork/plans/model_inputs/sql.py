"""Reference DuckDB SQL for the model input profiles, used by the tests to compute expected results."""

CREDIT_NUMERIC_FEATURES = (
    "age",
    "salary",
    "successfully_credit_completed",
    "credit_completed_amount",
    "active_credits",
    "active_credits_amount",
    "credit_amount",
)
SESSION_NUMERIC_FEATURES = (
    "duration",
    "item_info_events",
    "select_item_events",
    "make_order_events",
    "events_per_min",
)

INPUT_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{feature}' AS feature, count(*) AS total, count(*) - count(x) AS nulls,
           count(*) FILTER (NOT isfinite(x)) AS non_finite, min(x) FILTER (isfinite(x)) AS minimum,
           max(x) FILTER (isfinite(x)) AS maximum, avg(x) FILTER (isfinite(x)) AS mean
    FROM (SELECT {feature}::DOUBLE AS x FROM {table})
    """
    for source, table, features in [
        (
            "credit_train",
            "credit_applications WHERE dataset = 'train'",
            CREDIT_NUMERIC_FEATURES,
        ),
        (
            "credit_test",
            "credit_applications WHERE dataset = 'test'",
            CREDIT_NUMERIC_FEATURES,
        ),
        ("session_stats", "session_stats", SESSION_NUMERIC_FEATURES),
        ("new_sessions", "new_sessions", SESSION_NUMERIC_FEATURES),
    ]
    for feature in features
)

CATEGORY_CODES_SQL = """
WITH cells(feature, value, training) AS (
    SELECT 'sex', sex, dataset = 'train' FROM credit_applications WHERE dataset IN ('train', 'test')
    UNION ALL SELECT 'user_type', user_type, true FROM session_stats
    UNION ALL SELECT 'platform', platform, true FROM session_stats
    UNION ALL SELECT 'user_type', user_type, false FROM new_sessions
    UNION ALL SELECT 'platform', platform, false FROM new_sessions
),
counts AS (
    SELECT feature, value, count(*) FILTER (training) AS training_rows, count(*) FILTER (NOT training) AS scoring_rows
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT feature, value,
       CASE WHEN training_rows > 0
            THEN row_number() OVER (PARTITION BY feature ORDER BY training_rows DESC, value) - 1 END::INTEGER AS code,
       training_rows, scoring_rows
FROM counts
"""

UNPIVOTED_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{feature}' AS feature, {feature}::DOUBLE AS x, {training} AS training FROM {table}"
    for table, training, features in [
        (
            "credit_applications WHERE dataset IN ('train', 'test')",
            "dataset = 'train'",
            CREDIT_NUMERIC_FEATURES,
        ),
        ("session_stats", "true", SESSION_NUMERIC_FEATURES),
        ("new_sessions", "false", SESSION_NUMERIC_FEATURES),
    ]
    for feature in features
)

POPULATION_STABILITY_SQL = f"""
WITH cells AS ({UNPIVOTED_FEATURES_SQL}),
sorted AS (SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE training AND isfinite(x) GROUP BY ALL),
deciles AS (
    SELECT feature, list_sort(list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)])) AS edges FROM sorted
),
placed AS (
    SELECT *, CASE WHEN isfinite(x) THEN ifnull(len([e FOR e IN edges IF e < x]), 0) ELSE -1 END::INTEGER AS bin
    FROM cells LEFT JOIN deciles USING (feature)
),
bins AS (
    SELECT feature, bin, CASE WHEN bin >= 0 THEN edges[bin + 1] END AS upper_edge,
           count(*) FILTER (training) AS training_rows, count(*) FILTER (NOT training) AS scoring_rows
    FROM placed GROUP BY ALL
),
shares AS (
    SELECT *, sum(training_rows) OVER own AS trained, sum(scoring_rows) OVER own AS scored,
           greatest(training_rows / trained, 0.0001) AS t, greatest(scoring_rows / scored, 0.0001) AS s
    FROM bins WINDOW own AS (PARTITION BY feature)
)
SELECT feature, bin, upper_edge, training_rows, scoring_rows,
       sum(CASE WHEN trained > 0 AND scored > 0 THEN (s - t) * ln(s / t) END) OVER (PARTITION BY feature) AS psi
FROM shares
"""
