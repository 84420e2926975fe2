"""Tests for card masking. All card numbers are synthetic; no issuer uses a leading zero."""

from pathlib import Path

from clerkwork.plans.cards import jobs, masking, queries, sql, streams
from clerkwork.schemas import CARDS
from clerkwork.sinks.deliveries import read_deliveries
from tests.support import (
    assert_rows_equal,
    make_df,
    uncommit_last_batch,
    write_parquet_file,
)

# Each case is (card number, expected default mask, expected mask_digits output).
CASES = [
    ("0123456789012345", "0123XXXXXXXX2345", "0123XXXXXXXX2345"),
    ("0123456789012345678", "0123XXXXXXXX2345678", "0123XXXXXXXX2345678"),
    ("0123 4567 8901 2345", "0123XXXXXXXX01 2345", "0123 XXXX XXXX 2345"),
    ("012345", "0123XXXXXXXX", "0123XX"),
    ("０１２３４５", "０１２３XXXXXXXX", "０１２３４５"),
    ("😀😀01234", "😀😀01XXXXXXXX", "😀😀0123X"),
    ("", "XXXXXXXX", ""),
    (None, None, None),
]


def make_card_rows(card_numbers):
    return list(enumerate(card_numbers))


def test_reports_match_sql(spark, tables):
    tables.assert_matches(queries.mask_cards(spark, tables.path), sql.MASKED_CARDS_SQL)
    tables.assert_matches(
        queries.mask_cards_custom_rule(spark, tables.path), sql.DIGIT_MASKED_CARDS_SQL
    )
    tables.assert_matches(
        queries.publish_masked_cards(spark, tables.path), sql.PUBLISHED_CARDS_SQL
    )


def test_masking_matches_expected_values(spark):
    cards_df = make_df(spark, make_card_rows(case[0] for case in CASES), CARDS)
    assert_rows_equal(
        masking.mask_with_rule(
            masking.add_masked_number(cards_df),
            "card_number",
            masking.mask_digits,
            "kept",
        ).drop("id"),
        CASES,
    )


def test_custom_rule_masks_arbitrary_column(spark):
    notes_df = make_df(spark, [(1, "secret"), (2, None)], CARDS).toDF("id", "note")
    assert_rows_equal(
        masking.mask_with_rule(notes_df, "note", lambda text: "*" * len(text)),
        [(1, "secret", "******"), (2, None, None)],
    )


def test_unmasked_number_is_dropped_unless_requested(spark, folder):
    source_path = write_parquet_file(folder("cards.parquet"), [(1, CASES[0][0])], CARDS)
    assert jobs.mask_table(spark, source_path).columns == ["id", "hidden"]
    assert jobs.mask_table(spark, source_path, keep_clear=True).columns == [
        "id",
        "card_number",
        "hidden",
    ]


def test_publishes_masked_numbers_and_quarantines_invalid_rows(spark, folder):
    rows = [
        (1, "0123456789012345"),
        (1, "0123-4567 8901-2345"),
        (1, "0123999999992345"),
        (None, "0123456789012"),
        (None, "0123456789012"),
        (2, "012345678901"),
        (3, "01234567890123456789"),
        (4, "0123456789012345\n"),
        (5, None),
    ]
    published_df = jobs.publish_cards(
        spark,
        write_parquet_file(folder("cards.parquet"), rows, CARDS),
        folder("out"),
        folder("withheld"),
    )
    assert_rows_equal(
        published_df,
        [(1, "0123XXXXXXXX2345"), (1, "0123XXXXXXXX2345"), (None, "0123XXXXXXXX2")],
    )
    assert_rows_equal(
        spark.read.parquet(folder("withheld")),
        [*((card_id, "not_a_card_number") for card_id in (2, 3, 4)), (5, "no_number")],
    )


def test_stream_appends_exactly_once_and_stores_no_unmasked_numbers(spark, folder):
    for batch_index in range(2):
        write_parquet_file(
            folder(f"inbox/{batch_index}.parquet"),
            make_card_rows(case[0] for case in CASES),
            CARDS,
        )
        streams.mask_arriving_cards(
            spark, folder("inbox"), folder("out/cards"), folder("out/progress")
        ).awaitTermination()
        uncommit_last_batch(folder("out/progress"))
    assert_rows_equal(
        read_deliveries(spark, folder("out/cards"), streams.MASKED_CARDS_SCHEMA),
        make_card_rows(case[1] for case in CASES) * 2,
    )
    assert "card_number" not in spark.read.parquet(folder("out/cards")).columns
    assert not [
        path
        for path in Path(folder("out")).rglob("*")
        if path.is_file() and b"456789" in path.read_bytes()
    ]
