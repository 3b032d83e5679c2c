"""Date expressions. All dates in the lake are UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    replace,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(date, "month")


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def day_label(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``, the format used in batch names."""
    return replace(date.cast("string"), lit("-"))
