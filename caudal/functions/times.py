"""Helpers for wall-clock timestamps (TIMESTAMP_NTZ), independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName, column

# The utility records timestamps at a fixed UTC offset, without daylight saving time.
UTC_OFFSET_HOURS = -6

_EPOCH = datetime(1970, 1, 1)


def local_time(utc: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the utility's local time."""
    return column(utc) + F.expr(f"INTERVAL {UTC_OFFSET_HOURS} HOURS")


def wall_time_literal(dt: datetime) -> Column:
    """Return `dt` as a TIMESTAMP_NTZ literal, ignoring its time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return `run_time` (default: now) in the utility's local time. Naive input is read as UTC."""
    dt = run_time or datetime.now(UTC)
    return local_time(wall_time_literal(dt.astimezone(UTC) if dt.tzinfo else dt))


def micros(span: timedelta) -> int:
    """Convert `span` to microseconds."""
    return span // timedelta(microseconds=1)


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01, with no time zone adjustment."""
    seconds = (column(time) - wall_time_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def from_epoch_micros(count: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `epoch_micros`."""
    return wall_time_literal(_EPOCH) + column(count) * F.expr("INTERVAL 1 MICROSECOND")


def in_year(time: ColumnOrName, year: int) -> Column:
    """Return whether a date or timestamp falls in `year`. Supports Parquet predicate pushdown."""
    return (column(time) >= f"{year:04d}-01-01") & (
        column(time) < f"{year + 1:04d}-01-01"
    )
