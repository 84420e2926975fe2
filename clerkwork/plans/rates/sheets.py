"""Parse and validate XML rate sheets.

The root element has a ``Date`` attribute and one ``Valute`` element per currency. ``Value`` is the price
of ``Nominal`` units and uses a decimal comma. All parsed fields are kept as strings.
"""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    forall,
    inline,
    lit,
    when,
)

from clerkwork.functions.dates import (
    date_literal,
    date_sequence,
    parse_dotted_date,
    in_date_range,
)
from clerkwork.functions.text import (
    normalize_decimal_separator,
    empty_to_null,
    fill_template,
    is_non_empty,
)
from clerkwork.operators.columns import evaluate_once
from clerkwork.operators.rules import first_failed_rule
from clerkwork.schemas import TEXT, build_schema
from clerkwork.sources.documents import parse_xml

# XML encoding, tag names and attribute names of a rate sheet.
ENCODING = "windows-1251"
DATE_ATTRIBUTE = "Date"
CURRENCY_TAG = "Valute"
ID_ATTRIBUTE = "ID"
CURRENCY_FIELDS = ("NumCode", "CharCode", "Nominal", "Name", "Value")

CSV_LINES_SCHEMA = build_schema(
    sheet_date=TEXT,
    currency_id=TEXT,
    num_code=TEXT,
    char_code=TEXT,
    nominal=TEXT,
    name=TEXT,
    value=TEXT,
)

# Default backfill date range (inclusive).
FIRST_DAY = date(2022, 3, 1)
LAST_DAY = date(2022, 3, 14)

URL_TEMPLATE = "https://rates.example/{feed_id}/daily?date_req={day:dd/MM/yyyy}"


def parse_sheets(documents: DataFrame) -> DataFrame:
    """Parse ``body`` and add ``date_text``, ``currencies`` and a failure ``reason`` (null if valid).

    A single invalid currency invalidates the whole sheet. ``body`` is retained only for invalid sheets,
    so they can be quarantined. Apply filters before calling this, because every input row is parsed.
    """
    parsed = parse_xml(
        col("body"),
        ENCODING,
        [DATE_ATTRIBUTE],
        CURRENCY_TAG,
        [ID_ATTRIBUTE],
        CURRENCY_FIELDS,
    )
    sheet = col("sheet")
    reason = first_failed_rule(
        {
            "malformed": sheet.isNotNull(),
            "no_date": sheet[DATE_ATTRIBUTE].isNotNull(),
            "incomplete_currency": forall(sheet["records"], _has_required_fields),
        }
    )
    return (
        evaluate_once(documents, "sheet", parsed)
        .withColumns(
            {
                "date_text": sheet[DATE_ATTRIBUTE],
                "currencies": sheet["records"],
                "reason": reason,
            }
        )
        .withColumn("body", when(col("reason").isNotNull(), col("body")))
        .drop("sheet")
    )


def filter_valid_sheets(sheets: DataFrame) -> DataFrame:
    return sheets.where(col("reason").isNull()).drop("reason", "body")


def filter_invalid_documents(sheets: DataFrame) -> DataFrame:
    return sheets.where(col("reason").isNotNull()).drop("date_text", "currencies")


def filter_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return responses whose ``body`` is invalid or has no currencies, with a ``reason`` column added."""
    parsed = parse_sheets(responses.withColumn("_original", col("body")))
    reason = coalesce("reason", when(array_size("currencies") == 0, "no_currencies"))
    restored = parsed.withColumns({"body": col("_original"), "reason": reason})
    return restored.where(col("reason").isNotNull()).select(
        *responses.columns, "reason"
    )


def to_csv_lines(valid_sheets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one ``CSV_LINES_SCHEMA`` row per currency, with a decimal point in ``value`` and empty strings as null."""
    columns = [
        col("date_text"),
        col(ID_ATTRIBUTE),
        *(
            normalize_decimal_separator(col(name)) if name == "Value" else col(name)
            for name in CURRENCY_FIELDS
        ),
    ]
    return valid_sheets.select(
        "date_text", *extra_columns, inline("currencies")
    ).select(
        *(
            empty_to_null(column).alias(name)
            for column, name in zip(columns, CSV_LINES_SCHEMA.names, strict=True)
        ),
        *extra_columns
    )


def audit_fetches(fetches: DataFrame) -> DataFrame:
    """Report each fetch's parse status, currency count and whether the sheet date differs from the request date."""
    status = (
        when(col("reason") == "malformed", "malformed")
        .when(array_size("currencies") == 0, "empty")
        .when(col("reason").isNotNull(), "incomplete")
        .otherwise("ok")
    )
    return (
        parse_sheets(fetches)
        .select(
            "fetch_id",
            "feed_id",
            "request_date",
            status.alias("status"),
            array_size("currencies").alias("currencies"),
            parse_dotted_date(col("date_text")).alias("sheet_date"),
        )
        .withColumn("other_day", col("sheet_date") != col("request_date"))
    )


def find_missing_requests(
    fetches: DataFrame,
    feeds: DataFrame,
    first_day: date,
    last_day: date,
    url_template: str = URL_TEMPLATE,
) -> DataFrame:
    """Return the (feed, day) pairs that have no valid, non-empty sheet, with the attempt count and request URL."""
    is_usable = col("reason").isNull() & (array_size("currencies") > 0)
    attempts = (
        parse_sheets(
            fetches.where(in_date_range(col("request_date"), first_day, last_day))
        )
        .groupBy("feed_id", col("request_date").alias("day"))
        .agg(count("*").alias("attempts"), bool_or(is_usable).alias("served"))
    )
    days = explode(date_sequence(date_literal(first_day), date_literal(last_day)))
    expected_requests = feeds.select("feed_id").distinct().withColumn("day", days)
    url = fill_template(url_template, feed_id=col("feed_id"), day=col("day"))
    return (
        expected_requests.join(attempts.hint("merge"), ["feed_id", "day"], "left")
        .where(~col("served").eqNullSafe(True))
        .select(
            "feed_id",
            "day",
            coalesce("attempts", lit(0)).alias("attempts"),
            url.alias("address"),
        )
    )


def _has_required_fields(currency: Column) -> Column:
    not_null_checks = (
        currency[name].isNotNull() for name in (ID_ATTRIBUTE, *CURRENCY_FIELDS)
    )
    return reduce(operator.and_, not_null_checks) & is_non_empty(currency["Value"])
