"""UTC date, month and time bucket expressions, independent of the session time zone.

Casts between timestamps and dates use the session time zone, so these helpers convert through
epoch seconds and epoch days instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def date_literal(day: date) -> Column:
    """Return a date literal that supports Parquet predicate pushdown."""
    return lit(day.isoformat()).cast("date")


def midnight_literal(day: date) -> Column:
    """Return a timestamp literal for 00:00 UTC on ``day``."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def day_start(day: Column | str) -> Column:
    """Convert a date column to a timestamp at 00:00 UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def billing_period(day: Column | str) -> Column:
    """Format a date as yyyy-MM. Where possible, group by ``month_start`` before formatting."""
    return date_format(day, "yyyy-MM")
