import pytest
from pyspark.sql.functions import col

from clerkwork.operators import joins, lookups
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(
    ("broadcast", "words", "moves_rows"),
    [(999, 99, False), (150, 20, False), (5, 1, True)],
)
def test_key_lookup_is_exact_and_shuffles_only_as_fallback(
    spark, monkeypatch, broadcast, words, moves_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast)
    monkeypatch.setattr(lookups, "MOST_WORDS", words)
    lookup_keys = [None, *range(0, 600, 3)]
    rows = [(None, 1), (1, None), *((a, a // 2) for a in range(600)), (4, 2)]
    keys_df = spark.createDataFrame(zip(lookup_keys), "a long")
    input_df = spark.createDataFrame(rows, "a long, b int")
    flagged_df = lookups.flag_matching_keys(
        input_df, keys_df, "found", [col("a")], [col("b")]
    )
    assert_rows_equal(
        flagged_df, [(a, b, a in lookup_keys or b in lookup_keys) for a, b in rows]
    )
    assert ("Exchange hashpartitioning" in get_physical_plan(flagged_df)) == moves_rows
    assert_rows_equal(
        lookups.anti_join_keys(input_df, keys_df),
        [row for row in rows if row[0] not in lookup_keys],
    )
