"""Column expressions for dates and timezone-naive timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    expr,
    lit,
    sequence,
    trunc,
    weekday,
    when,
)

from clerkwork.functions.text import matches_fully

FRIDAY = 4


def to_date(timestamp: Column) -> Column:
    return timestamp.cast("date")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(to_date(timestamp), "week")


def weekday_index(timestamp: Column) -> Column:
    """Return 0 for Monday through 6 for Sunday. Accepts dates, timestamps and 'yyyy-MM-dd' strings."""
    return weekday(to_date(timestamp))


def is_business_day(timestamp: Column) -> Column:
    """Check whether ``timestamp`` falls on Monday to Friday, ignoring holidays."""
    return weekday_index(timestamp) <= FRIDAY


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports sentinel dates before the year 1000."""
    return lit(day.isoformat()).cast("date")


def in_date_range(day: Column, start_date: date, end_date: date) -> Column:
    return day.between(date_literal(start_date), date_literal(end_date))


def in_year(day: Column, year: int) -> Column:
    """Check whether ``day`` is in ``year``, using a range to allow predicate pushdown to file and database scans."""
    return in_date_range(day, date(year, 1, 1), date(year, 12, 31))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to a later ``end``."""
    return call_function("div", end - start, expr("INTERVAL 1 MINUTE"))


def parse_dotted_date(text: Column) -> Column:
    """Parse a strict dd.MM.yyyy string, returning null for any other format or an invalid date."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        matches_fully(text, r"[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}"),
        iso_date.try_cast("date"),
    )


def date_sequence(start_date: Column, end_date: Column) -> Column:
    """Return an array of the dates from ``start_date`` to ``end_date`` inclusive, or null if the range is empty."""
    return when(start_date <= end_date, sequence(start_date, end_date))
