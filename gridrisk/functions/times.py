"""Date and time expressions. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    regexp_replace,
    timestamp_add,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_OFFSET_PATTERN})$"
)
_TIME_OF_DAY_PATTERN = r"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
_ISO_8601_PATTERN = rf"^\s*(\d{{4}})(-?)(\d\d)\2(\d\d)(?:[T ]{_TIME_OF_DAY_PATTERN} ?({_OFFSET_PATTERN})?)?\s*$"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar date or date-time, returning null for invalid input.

    Values without an offset are treated as UTC. Hyphens and colons may be omitted, as may the
    seconds or both the minutes and seconds.
    """
    normalized = regexp_replace(text, _ISO_8601_PATTERN, "$1-$3-$4T$5:$6:$7.$8$9")
    zero_filled = regexp_replace(normalized, r"(?<=[T:.])(?!\d)", "00")
    with_offset = when(
        text.rlike(_ISO_8601_PATTERN), regexp_replace(zero_filled, r"\.\d+$", "$0Z")
    )
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .otherwise(with_offset)
        .try_cast("timestamp")
    )


def format_iso_time(timestamp_column: str, microseconds: bool = False) -> Column:
    """Format a timestamp as an ISO 8601 UTC string such as '2026-02-13T00:00:41Z'."""
    utc_ntz = timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp_column),
        expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
    )
    fraction_format = ".SSSSSS" if microseconds else ""
    return date_format(utc_ntz, f"yyyy-MM-dd'T'HH:mm:ss{fraction_format}'Z'")


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_column) / 86_400).cast("int")
    )


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def is_on_date(timestamp_column: str, day: date) -> Column:
    """Match a UTC date using a timestamp range, which allows Parquet predicate pushdown."""
    start = utc_midnight(day)
    return (col(timestamp_column) >= start) & (
        col(timestamp_column) < start + timedelta(days=1)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / 3.6e9


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def get_max_timestamp(df: DataFrame, timestamp_column: str) -> datetime | None:
    """Return the maximum of a timestamp column as a timezone-aware UTC datetime."""
    micros = df.agg(unix_micros(F.max(timestamp_column))).first()[0]
    return None if micros is None else from_micros(micros)


def get_distinct_dates(df: DataFrame, timestamp_column: str) -> list[date]:
    """Return the sorted distinct UTC dates in a timestamp column.

    The collected result is bounded by the date range rather than the row count.
    """
    days = df.select(utc_date(timestamp_column)).dropna().distinct()
    return sorted(day for (day,) in days.collect())
