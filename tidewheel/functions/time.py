"""Event-time arithmetic based on epoch time, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tidewheel.functions.columns import ColumnLike, as_column

ZERO = timedelta(0)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds, the resolution of Spark timestamps."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for `window` and `withWatermark`."""
    return f"{micros(duration)} microseconds"


def from_epoch_millis(millis: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + millis * MILLISECOND


def get_run_time(as_of: datetime | None) -> Column:
    """Return the job's reference time: `as_of` if given, otherwise the current timestamp."""
    if as_of is None:
        return current_timestamp()
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    return lit(as_of)


def shift_time(time: ColumnLike, offset: timedelta) -> Column:
    """Shift `time` by exactly `offset`. A day is always 24 hours."""
    return timestamp_micros(unix_micros(time) + micros(offset))


def is_due_between(
    time: ColumnLike, delay: timedelta, start: Column, end: Column
) -> Column:
    """Check whether `time + delay` is between `start` and `end`, inclusive.

    Shifts the bounds instead of `time` to allow predicate pushdown.
    """
    return as_column(time).between(shift_time(start, -delay), shift_time(end, -delay))


def floor_time(time: ColumnLike, interval: timedelta) -> Column:
    """Round `time` down to a multiple of `interval` since the epoch."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(interval))))


def elapsed_units(start: ColumnLike, end: ColumnLike, unit: timedelta) -> Column:
    """Return the number of whole `unit`s from `start` to `end`, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / micros(unit))


def utc_date(time: ColumnLike) -> Column:
    """Return the calendar date of `time` in UTC."""
    return date_from_unix_date(floor(unix_seconds(time) / (DAY // SECOND)).cast("int"))


def utc_midnight(date: ColumnLike) -> Column:
    """Return the timestamp at the start of `date` in UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * (DAY // SECOND))


def format_utc(time: ColumnLike, pattern: str) -> Column:
    """Format `time` in UTC. Uses `to_csv` because `date_format` has no time zone option."""
    options = {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    time = as_column(time)
    return when(time.isNotNull(), to_csv(struct(time), options))


def parse_utc(text: ColumnLike) -> Column:
    """Parse a UTC timestamp in the exact form `2025-04-30 22:44:15.227`, or return null."""
    text = as_column(text)
    is_well_formed = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def parse_instant(text: ColumnLike) -> Column:
    """Parse an ISO 8601 or SQL timestamp, assuming UTC unless it specifies an offset."""
    text = as_column(text)
    parsed_as_utc = concat(text, lit("Z")).try_cast("timestamp")
    return coalesce(parsed_as_utc, when(text.contains(":"), text.try_cast("timestamp")))
