"""UTC calendar arithmetic that does not depend on the session's time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = SECONDS_PER_MINUTE * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(period_index(timestamp, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of the UTC date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + seconds.cast("bigint") * MICROS_PER_SECOND
    )


def start_of_week(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def within_dates(timestamp_col: str, start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether the UTC date is in the inclusive range. Supports Parquet predicate pushdown."""
    end_exclusive = utc_midnight(F.date_add(F.lit(end_date), 1))
    return (F.col(timestamp_col) >= utc_midnight(F.lit(start_date))) & (
        F.col(timestamp_col) < end_exclusive
    )


def parse_utc(text: Column, regex: str, pattern: str) -> Column:
    """Parse text as a UTC timestamp; null unless it fully matches `regex` and is a valid time."""
    text_with_zone = F.concat(text, F.lit(" Z"))
    return F.when(
        text.rlike(rf"\A{regex}\z"),
        F.try_to_timestamp(text_with_zone, F.lit(f"{pattern} X")),
    )


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC via `to_csv`, since `date_format` uses the session time zone."""
    text = F.to_csv(
        F.struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
    return F.when(F.isnotnull(timestamp), text)
