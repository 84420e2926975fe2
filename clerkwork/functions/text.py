"""Column expressions for strings. Comparisons are case-sensitive and whitespace is not trimmed."""

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, lit, overlay, replace, when


def is_non_empty(value: Column) -> Column:
    """Check that ``value`` is neither null nor ''. Whitespace-only strings count as non-empty."""
    return value.isNotNull() & (value != "")


def empty_to_null(value: Column) -> Column:
    return when(value != "", value)


def matches_fully(value: Column, pattern: str) -> Column:
    """Check that the entire value matches ``pattern``. Unlike with ``$``, a trailing newline is rejected."""
    return value.rlike(rf"\A(?:{pattern})\z")


def flag_contains(value: Column, substrings: Iterable[str]) -> Column:
    """Return 1 if ``value`` contains any of ``substrings``, otherwise 0."""
    contains_any = reduce(
        operator.or_, (value.contains(substring) for substring in substrings)
    )
    return when(contains_any, 1).otherwise(0)


def mask_slice(value: Column, start: int, stop: int, replacement: str) -> Column:
    """Replace the code points ``value[start:stop]``. Shorter values still receive the full ``replacement``."""
    return overlay(value, lit(replacement), start + 1, stop - start)


def normalize_decimal_separator(value: Column) -> Column:
    """Replace the decimal comma in a numeric string with a decimal point."""
    return replace(value, lit(","), lit("."))


def fill_template(template: str, **values: Column) -> Column:
    """Substitute column values for the ``{name}`` placeholders in a URL template.

    A placeholder with a format spec, such as ``{day:dd/MM/yyyy}``, is formatted using that Spark datetime pattern.
    """
    parts = []
    for literal, name, date_pattern, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"unknown field {{{name}}} in {template!r}; known fields: {sorted(values)}"
            )
        value = values[name]
        parts.append(
            date_format(value, date_pattern) if date_pattern else value.cast("string")
        )
    return concat(*parts)
