"""Epoch-based timestamp arithmetic, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_seconds,
    when,
)

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of `seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS)))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(DAY)) / HOUR).cast("int")


def from_epoch_millis(text: Column) -> Column:
    """Parse 1 to 13 ASCII digits as epoch milliseconds. Returns null for any other input."""
    return timestamp_millis(when(text.rlike(r"\A[0-9]{1,13}\z"), text).try_cast("long"))
