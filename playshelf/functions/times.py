"""Helpers for `timestamp_ntz` values, independent of the session and system time zones."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    return F.expr(f"INTERVAL {int(count)} DAYS")


def units_since_epoch(unit: str, timestamp: Column | str) -> Column:
    """Return the number of whole units, such as 'MINUTE', from the Unix epoch to `timestamp`."""
    return F.timestamp_diff(unit, timestamp_ntz_lit(_EPOCH), timestamp)


def from_microseconds(microseconds: int) -> Column:
    """Convert epoch microseconds to a `timestamp_ntz` literal; the inverse of `units_since_epoch` for one value."""
    return timestamp_ntz_lit(_EPOCH + timedelta(microseconds=microseconds))
