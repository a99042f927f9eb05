"""Date helpers for the portal and price sheet formats, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    lit,
    regexp_replace,
    replace,
    timestamp_add,
    unix_millis,
    when,
)

from bonusgrid.settings import BUSINESS_TIME_ZONE

_GERMAN_DATE = r"\A([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})\z"
_COMPACT_DATE = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"


def business_date(instant: Column) -> Column:
    """Convert a timestamp to a date in the business time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_time = timestamp_add("MILLISECOND", unix_millis(instant), epoch)
    return convert_timezone(lit("UTC"), lit(BUSINESS_TIME_ZONE), utc_time).cast("date")


def parse_german_date(text: Column) -> Column:
    """Parse a date such as `16.01.2024` or `6.1.2024`, returning null for invalid input."""
    iso = regexp_replace(text, _GERMAN_DATE, "$3-$2-$1")
    return when(text.rlike(_GERMAN_DATE), iso.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit date such as `20240116`, returning null for invalid input."""
    iso = regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")
    return when(text.rlike(_COMPACT_DATE), iso.try_cast("date"))


def format_german_date(day: Column) -> Column:
    """Format a date as `dd.MM.yyyy`."""
    return date_format(day, "dd.MM.yyyy")


def format_compact_date(day: Column) -> Column:
    """Format a date as `yyyyMMdd`."""
    return replace(day.cast("string"), lit("-"), lit(""))


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
