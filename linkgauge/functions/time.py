"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from linkgauge.functions.numeric import as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MINUTES_PER_DAY = DAY // MINUTE


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_or_now(timestamp: datetime | None) -> Column:
    """Return the timestamp as a literal (UTC if naive), or the current timestamp if ``None``."""
    if timestamp is None:
        return current_timestamp()
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def time_bucket_number(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / (bucket_size // SECOND))


def time_bucket_start(timestamp: Column | str, bucket_size: timedelta) -> Column:
    return timestamp_seconds(
        time_bucket_number(timestamp, bucket_size) * (bucket_size // SECOND)
    )


def to_epoch_minute(timestamp: Column | str) -> Column:
    return time_bucket_number(timestamp, MINUTE)


def from_epoch_minute(epoch_minute: Column | str) -> Column:
    """Convert an epoch minute to a timestamp; the inverse of :func:`to_epoch_minute`."""
    return timestamp_seconds(as_column(epoch_minute) * 60)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket_number(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the elapsed time in fractional units; negative if ``end`` is before ``start``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration. Unlike interval arithmetic, a day is 24 hours in every time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))
