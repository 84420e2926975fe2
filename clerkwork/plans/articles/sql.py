"""DuckDB reference queries used to test the article reports."""

WEEKDAY_HEADINGS_SQL = """
SELECT midnight::DATE AS day, heading
FROM generate_series(DATE '2022-03-02', DATE '2022-03-15', INTERVAL 1 DAY) AS days(midnight)
JOIN articles ON id = isodow(midnight) - 1
WHERE isodow(midnight) <= 5
"""
