"""Extract typed quotes from valid sheets and build rate time series from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    posexplode,
    try_divide,
)
from pyspark.sql.types import DecimalType

from clerkwork.functions.dates import date_literal, date_sequence, parse_dotted_date
from clerkwork.functions.text import (
    normalize_decimal_separator,
    empty_to_null,
    matches_fully,
)
from clerkwork.operators.ranking import deduplicate_by_max
from clerkwork.operators.rules import Rules, filter_invalid_rows, filter_valid_rows
from clerkwork.plans.rates.sheets import (
    ID_ATTRIBUTE,
    filter_invalid_documents,
    parse_sheets,
    filter_valid_sheets,
)
from clerkwork.schemas import BIGINT, DATE, INT, TEXT, build_schema
from clerkwork.sources.calendar import business_days

AMOUNT_TYPE = DecimalType(18, 4)
QUOTES_SCHEMA = build_schema(
    feed_id=BIGINT,
    rate_date=DATE,
    currency_id=TEXT,
    char_code=TEXT,
    nominal=INT,
    value=AMOUNT_TYPE,
    fetch_id=BIGINT,
)
SERIES_KEY = ["feed_id", "currency_id"]
QUOTE_KEY = [*SERIES_KEY, "rate_date"]

# The nominal must be positive and fit in an int; the value must fit in AMOUNT_TYPE.
NOMINAL_PATTERN = "(?=0*[1-9])[0-9]{1,9}"
VALUE_PATTERN = "[0-9]{1,14}(,[0-9]{1,4})?"


def get_latest_quotes(sheets: DataFrame) -> DataFrame:
    """Return the latest fetched quote per feed, currency and rate date, breaking ties by last position in the sheet."""
    quotes = filter_valid_rows(_explode_quotes(sheets), _quote_rules()).select(
        "feed_id",
        "rate_date",
        col(ID_ATTRIBUTE).alias("currency_id"),
        empty_to_null(col("CharCode")).alias("char_code"),
        col("Nominal").try_cast("int").alias("nominal"),
        normalize_decimal_separator(col("Value")).try_cast(AMOUNT_TYPE).alias("value"),
        "fetch_id",
        "place",
    )
    return deduplicate_by_max(quotes, QUOTE_KEY, ["fetch_id", "place"]).drop("place")


def rejects(sheets: DataFrame) -> DataFrame:
    """Return invalid documents in full, plus the currency entries of valid documents that fail validation."""
    invalid_quotes = filter_invalid_rows(_explode_quotes(sheets), _quote_rules()).drop(
        "rate_date"
    )
    return filter_invalid_documents(sheets).unionByName(
        invalid_quotes, allowMissingColumns=True
    )


def build_business_day_series(
    fetches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the unit rate per feed, currency and business day, forward-filling days without a sheet.

    Each quote is exploded into one row per day until the next quote, which avoids a range join.
    """
    quotes = get_latest_quotes(parse_sheets(fetches)).where(
        col("rate_date") <= date_literal(last_day)
    )
    valid_until = coalesce(
        date_sub(lead("rate_date").over(_series_window()), 1), date_literal(last_day)
    )
    days = date_sequence(greatest("rate_date", date_literal(first_day)), col("until"))
    return business_days(
        quotes.withColumn("until", valid_until).select(
            *SERIES_KEY,
            explode(days).alias("day"),
            "rate_date",
            _unit_rate().alias("unit_rate")
        )
    )


def compute_daily_changes(fetches: DataFrame) -> DataFrame:
    """Compute the ratio of each unit rate to the previous one. A change of nominal alone does not affect the ratio."""
    rates = get_latest_quotes(parse_sheets(fetches)).select(
        *QUOTE_KEY, _unit_rate().alias("unit_rate")
    )
    return rates.withColumns(
        {
            "previous_date": lag("rate_date").over(_series_window()),
            "ratio": try_divide("unit_rate", lag("unit_rate").over(_series_window())),
        }
    )


def _explode_quotes(sheets: DataFrame) -> DataFrame:
    sheets_with_date = filter_valid_sheets(sheets).withColumn(
        "rate_date", parse_dotted_date(col("date_text"))
    )
    exploded_df = sheets_with_date.select(
        "*", posexplode("currencies").alias("place", "currency")
    ).drop("currencies")
    return exploded_df.select("*", "currency.*").drop("currency")


def _quote_rules() -> Rules:
    return {
        "bad_date": col("rate_date").isNotNull(),
        "bad_nominal": matches_fully(col("Nominal"), NOMINAL_PATTERN),
        "bad_value": matches_fully(col("Value"), VALUE_PATTERN),
    }


def _unit_rate() -> Column:
    return col("value").cast("double") / col("nominal")


def _series_window():
    """Return the per-series window. Each partition has at most one row per date, regardless of repeated fetches."""
    return Window.partitionBy(*SERIES_KEY).orderBy("rate_date")
