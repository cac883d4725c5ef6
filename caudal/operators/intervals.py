"""Event aggregation over time windows, without a range join between windows and events.

Events are pre-aggregated into day, minute and microsecond buckets. A window decomposes into its
full days, the full minutes of its first and last day, and the microseconds of its first and last
minute. Each window therefore joins to a bounded number of buckets, regardless of its event count.

Join `explode_window_probes` to `aggregate_event_buckets` on the keys and `BUCKET_KEY`, then filter
with `is_bucket_in_window`.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.times import micros

BUCKET_KEY = ["_parent_width", "_parent"]


def aggregate_event_buckets(
    events_df: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    max_window: timedelta,
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate each key's events into day, minute and microsecond buckets using `agg_exprs`.

    `event_time` is in microseconds. `max_window` is an upper bound on the window length.
    """
    bucket_structs = ", ".join(
        f"struct({parent_width}L AS _parent_width, _at - pmod(_at, {parent_width}L) AS _parent, "
        f"{width}L AS _width, _at - pmod(_at, {width}L) AS _bucket)"
        for parent_width, width in pairwise(_bucket_widths(max_window))
    )
    return (
        events_df.withColumn("_at", event_time)
        .filter("_at IS NOT NULL")
        .selectExpr("*", f"inline(array({bucket_structs}))")
        .groupBy(*keys, *BUCKET_KEY, "_width", "_bucket")
        .agg(*agg_exprs)
    )


def explode_window_probes(
    windows_df: DataFrame, start: Column, end: Column, max_window: timedelta
) -> DataFrame:
    """Explode each window into one row per partially covered bucket at its boundaries.

    `start` and `end` are inclusive bounds in microseconds.
    """
    parent_structs = ", ".join(
        f"struct({width}L AS _parent_width, {bound} - pmod({bound}, {width}L) AS _parent)"
        for width in _bucket_widths(max_window)[:-1]
        for bound in ("_first", "_last")
    )
    return (
        windows_df.withColumns({"_first": start, "_last": end})
        .filter("_first <= _last")
        .selectExpr("*", f"inline(array_distinct(array({parent_structs})))")
        .filter("_parent < _first OR _parent + _parent_width - 1 > _last")
    )


def is_bucket_in_window() -> Column:
    """Return whether a joined bucket is fully contained in the window."""
    return F.expr("_bucket >= _first AND _bucket + _width - 1 <= _last")


def _bucket_widths(max_window: timedelta) -> list[int]:
    """Return bucket widths in microseconds, in descending order.

    The first width exceeds `max_window`, so a window overlaps at most two top-level buckets.
    """
    durations = (
        timedelta(days=max_window.days + 2),
        timedelta(days=1),
        timedelta(minutes=1),
    )
    return [*map(micros, durations), 1]
