"""Helpers for parsing and handling the timestamp formats used by sources. Dates and hours are in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    regexp_extract,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
)

from tillflow.functions.columns import ColumnOrName, column, floor_divide

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# The capture group excludes a redundant UTC suffix to avoid a slow time zone lookup in Spark.
TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:[+-]\d\d:\d\d\z)??)(?:Z|\+00:00)?\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MICROS_PER_UNIT = {"seconds": 1_000_000, "millis": 1_000, "micros": 1}


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or UTC) - EPOCH
    return value // timedelta(microseconds=1)


def timestamp_literal(value: datetime | int) -> Column:
    """Create a timestamp literal from a datetime or epoch microseconds."""
    return timestamp_micros(lit(value if isinstance(value, int) else to_micros(value)))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with optional fractional seconds and UTC offset. Return null for other formats."""
    return regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp")


def from_epoch(
    value: ColumnOrName, unit: Literal["seconds", "millis", "micros"]
) -> Column:
    """Convert an epoch value to a timestamp. Return null outside the years 1 to 9999."""
    value = column(value)
    scale = MICROS_PER_UNIT[unit]
    in_range = value.between(
        to_micros(datetime.min) // scale, to_micros(datetime.max) // scale
    )
    return timestamp_micros(when(in_range, value).cast("bigint") * scale)


def valid_timestamp_or_null(timestamp: ColumnOrName, as_of: datetime) -> Column:
    """Null out timestamps before 1970 or after `as_of`. Misconfigured clocks produce far-future values."""
    timestamp = column(timestamp)
    return when(
        timestamp.between(timestamp_literal(EPOCH), timestamp_literal(as_of)), timestamp
    )


def parse_valid_timestamp(text: ColumnOrName, as_of: datetime) -> Column:
    return valid_timestamp_or_null(parse_timestamp(text), as_of)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return floor_divide(micros_between(start, end), to_micros(timedelta(days=1)))


def period_number(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of size `length` that contains the timestamp."""
    return floor_divide(unix_micros(timestamp), to_micros(length))


def compact_date(timestamp: ColumnOrName) -> Column:
    return date_format(timestamp, "yyyyMMdd")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return trunc(to_date(timestamp), "week")
