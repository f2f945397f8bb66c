"""Date and time arithmetic. Days and months use the session time zone, which the library sets to UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_trunc,
    lit,
    make_dt_interval,
    make_ym_interval,
    unix_micros,
)

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    return _to_utc(datetime.fromisoformat(text))


def format_path_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a path-safe UTC string that sorts chronologically."""
    return _to_utc(timestamp).strftime("%Y%m%dT%H%M%SZ")


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a timestamp literal, defaulting to the current time. Naive datetimes are treated as UTC.

    The current time is captured once on the driver, so every action and task retry sees the same value.
    """
    return lit(datetime.now(UTC) if timestamp is None else _to_utc(timestamp))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return date_trunc("month", timestamp)


def months(count: Column | int) -> Column:
    """Return an interval of calendar months. Adding it preserves the time of day and clamps to the month's last day."""
    return make_ym_interval(months=lit(count))


def days(count: Column | int) -> Column:
    """Return an interval of `count` days."""
    return make_dt_interval(days=lit(count))


def hours_interval(count: Column | int) -> Column:
    """Return an interval of `count` hours."""
    return make_dt_interval(hours=lit(count))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, to compare with or divide by the `MICROS_PER_*` constants."""
    return unix_micros(end) - unix_micros(start)


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )
