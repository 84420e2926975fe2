"""DuckDB reference queries used to test the card reports."""

MASKED_CARDS_SQL = """
SELECT id, card_number, substr(card_number, 1, 4) || 'XXXXXXXX' || substr(card_number, 13) AS hidden FROM cards
"""

DIGIT_MASKED_CARDS_SQL = """
WITH cut AS (
    SELECT *, regexp_extract(card_number, '(?s)^((?:[^0-9]*[0-9]){0,4})((?:[^0-9]*[0-9]){0,8})(.*)$',
                             ['front', 'middle', 'back']) AS parts
    FROM cards
)
SELECT id, card_number, parts.front || regexp_replace(parts.middle, '[0-9]', 'X', 'g') || parts.back AS hidden FROM cut
"""

PUBLISHED_CARDS_SQL = """
SELECT id, substr(digits, 1, 4) || 'XXXXXXXX' || substr(digits, 13) AS hidden
FROM (SELECT DISTINCT id, replace(replace(card_number, ' ', ''), '-', '') AS digits FROM cards)
WHERE regexp_full_match(digits, '[0-9]{13,19}')
"""
