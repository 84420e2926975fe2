"""DuckDB reference queries used to test the exactly reproducible parts of the bot jobs."""

USABLE_FEATURES_SQL = """
user_type IN ('guest', 'member', 'premium') AND platform IN ('web', 'android', 'ios') AND duration IS NOT NULL
AND item_info_events IS NOT NULL AND select_item_events IS NOT NULL AND make_order_events IS NOT NULL
AND isfinite(events_per_min)
"""

USABLE_TRAINING_SESSIONS_SQL = (
    f"SELECT * FROM session_stats WHERE {USABLE_FEATURES_SQL} AND is_bot IN (0, 1)"
)

USABLE_NEW_SESSIONS_SQL = f"SELECT * FROM new_sessions WHERE {USABLE_FEATURES_SQL}"

SESSION_FEATURES_SQL = f"""
WITH training AS ({USABLE_TRAINING_SESSIONS_SQL}),
user_types AS (
    SELECT user_type, row_number() OVER (ORDER BY count(*) DESC, user_type) - 1 AS user_type_code
    FROM training GROUP BY user_type
),
platforms AS (
    SELECT platform, row_number() OVER (ORDER BY count(*) DESC, platform) - 1 AS platform_code
    FROM training GROUP BY platform
)
SELECT session_id, [user_type_code, platform_code, duration, item_info_events, select_item_events,
                    make_order_events, events_per_min]::DOUBLE[] AS features
FROM ({USABLE_NEW_SESSIONS_SQL}) JOIN user_types USING (user_type) JOIN platforms USING (platform)
"""
