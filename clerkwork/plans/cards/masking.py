"""Mask the middle digits of card numbers."""

import re
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, translate

from clerkwork.functions.text import mask_slice, matches_fully
from clerkwork.functions.udfs import text_udf
from clerkwork.operators.rules import Rules, filter_invalid_rows, filter_valid_rows

# Zero-based slice of the card number to mask, and its replacement string.
MASK_START, MASK_STOP, MASK = 4, 12, "XXXXXXXX"

SEPARATORS = " -"
CARD_DIGITS_PATTERN = "[0-9]{13,19}"


def mask_card_number(number: Column) -> Column:
    """Replace characters 5 to 12 with eight X characters. The input is not validated, and nulls are preserved."""
    return mask_slice(number, MASK_START, MASK_STOP, MASK)


def add_masked_number(cards: DataFrame) -> DataFrame:
    return cards.withColumn("hidden", mask_card_number(col("card_number")))


def mask_with_rule(
    df: DataFrame,
    input_col: str,
    mask_fn: Callable[[str], str | None],
    output_col: str = "hidden",
) -> DataFrame:
    """Add ``output_col`` by applying ``mask_fn`` to ``input_col`` as a string UDF; nulls are preserved."""
    return df.withColumn(output_col, text_udf(mask_fn)(col(input_col)))


def mask_digits(number: str) -> str:
    """Mask the 5th to 12th ASCII digits, preserving the formatting of numbers written in groups."""
    digit_index = count()
    return re.sub(
        "[0-9]",
        lambda match: match[0] if next(digit_index) < MASK_START else "X",
        number,
        count=MASK_STOP,
    )


def get_publishable_cards(cards: DataFrame) -> DataFrame:
    """Return ``id`` and ``hidden`` for valid card numbers, deduplicated per holder after stripping separators."""
    normalized_df = (
        filter_valid_rows(cards, _card_number_rules())
        .select("id", _strip_separators().alias("digits"))
        .distinct()
    )
    return normalized_df.select("id", mask_card_number(col("digits")).alias("hidden"))


def get_rejected_cards(cards: DataFrame) -> DataFrame:
    """Return ``id`` and ``reason``, but never the raw value, for rows that cannot be safely masked."""
    return filter_invalid_rows(cards, _card_number_rules()).select("id", "reason")


def _strip_separators() -> Column:
    return translate("card_number", SEPARATORS, "")


def _card_number_rules() -> Rules:
    return {
        "no_number": col("card_number").isNotNull(),
        "not_a_card_number": matches_fully(_strip_separators(), CARD_DIGITS_PATTERN),
    }
