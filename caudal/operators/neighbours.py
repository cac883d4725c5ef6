"""Spatiotemporal range joins that count events per point and find the nearest or earliest one."""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.grid import cell_index
from caudal.functions.times import micros
from caudal.operators.intervals import (
    BUCKET_KEY,
    is_bucket_in_window,
    aggregate_event_buckets,
    explode_window_probes,
)
from caudal.operators.joins import lookup_join_materialized, salted_join
from caudal.operators.quadtree import Quadtree
from caudal.session import materialize, pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

# Maximum event summaries per grid cell to join directly; larger cells are indexed with a quadtree.
SKEW_THRESHOLD = 256
_POINTS_PER_TASK = 4_000
_POINTS_PER_BATCH = 128
_GRID_CELL_AXES = {"square_x": "x", "square_y": "y"}
_MATCH_SCHEMA = "id long, x long, y long, t long, event_x long, event_y long, event_t long, event_id long"


def find_nearby_events(
    points: DataFrame,
    events: DataFrame,
    radius: float,
    before: timedelta,
    after: timedelta,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Find events within `radius` of each point and in the inclusive window [t - before, t + after].

    Both inputs have bigint columns `id`, `x`, `y` and `t` (time in microseconds); rows with a null
    in any of them never match. Returns each matched point's `id`, its `events` count, and the
    `nearest_id` (ties go to the smallest id) with its `distance`. `points` is scanned several times.

    Events are pre-aggregated by location and time bucket, then joined to points on the grid cells
    that the search radius overlaps. Skewed cells with more than `crowd` summaries are searched with
    a quadtree instead, with the task count scaled to the number of points. This bounds the work per
    point while keeping the counts exact.
    """
    matches, id_range = _match_events(
        points, events, radius, before, after, [], "nearest", crowd
    )
    return matches.groupBy("id").agg(
        F.sum("events").alias("events"),
        F.min_by(
            "event_id", _packed_sort_key(_sq_distance(), radius**2, id_range)
        ).alias("nearest_id"),
        F.sqrt(F.min(_sq_distance())).alias("distance"),
    )


def find_following_events(
    points: DataFrame,
    events: DataFrame,
    radius: float,
    max_delay: timedelta,
    alike: Sequence[str] = (),
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Find nearby events that occur strictly after each point, up to `max_delay` later.

    Works like `find_nearby_events`, with the `alike` columns as additional join keys. Returns each
    matched point's `id`, its `events` count, and the `first_id` (ties go to the smallest id) with
    its `delay` in microseconds.
    """
    before = -timedelta(microseconds=1)
    delay = F.col("event_t") - F.col("t")
    matches, id_range = _match_events(
        points, events, radius, before, max_delay, alike, "first", crowd
    )
    return matches.groupBy("id").agg(
        F.sum("events").alias("events"),
        F.min_by(
            "event_id", _packed_sort_key(delay, micros(max_delay), id_range)
        ).alias("first_id"),
        F.min(delay).alias("delay"),
    )


def _match_events(
    points: DataFrame,
    events: DataFrame,
    radius: float,
    before: timedelta,
    after: timedelta,
    alike: Sequence[str],
    wanted: str,
    crowd: int,
) -> tuple[DataFrame, range]:
    """Return partially aggregated matches for each point and the range of candidate event ids.

    Each row has an `events` count and the candidate selected by `wanted` ("nearest" or "first").
    """
    max_offset = math.floor(radius)
    cell_width = 2 * max_offset + 1
    time = F.col("t")
    join_keys = [*alike, *_GRID_CELL_AXES, *BUCKET_KEY]

    point_cells = points.dropna()
    for name, axis in _GRID_CELL_AXES.items():
        cell_bounds = (
            cell_index(F.col(axis) + offset, cell_width)
            for offset in (-max_offset, max_offset)
        )
        point_cells = point_cells.withColumn(name, F.explode(F.sequence(*cell_bounds)))
    probes = explode_window_probes(
        point_cells, time - micros(before), time + micros(after), before + after
    )

    event_id = F.min("id") if wanted == "nearest" else F.min(F.struct("t", "id"))["id"]
    agg_exprs = (
        F.count("*").alias("events"),
        F.min("t").alias("event_t"),
        event_id.alias("event_id"),
    )
    buckets = materialize(
        aggregate_event_buckets(
            events.dropna(), [*alike, "x", "y"], time, before + after, *agg_exprs
        )
        .withColumns(
            {
                name: cell_index(axis, cell_width)
                for name, axis in _GRID_CELL_AXES.items()
            }
        )
        .withColumnsRenamed({"x": "event_x", "y": "event_y"})
        .withColumn(
            "crowded", F.count("*").over(Window.partitionBy(*join_keys)) > crowd
        )
    )
    min_id, max_id, has_skew = buckets.selectExpr(
        "coalesce(min(event_id), 0)", "coalesce(max(event_id), 0)", "any(crowded)"
    ).first()

    matches = salted_join(
        probes, buckets.filter("NOT crowded"), join_keys, "inner"
    ).filter(is_bucket_in_window() & (_sq_distance() <= radius**2))
    if has_skew:
        skewed_matches = _match_skewed_groups(
            probes, buckets.filter("crowded"), join_keys, radius, wanted
        )
        matches = matches.select(skewed_matches.columns).unionByName(skewed_matches)
    return matches, range(min_id, max_id + 1)


def _match_skewed_groups(
    probes: DataFrame,
    buckets: DataFrame,
    join_keys: list[str],
    radius: float,
    wanted: str,
) -> DataFrame:
    """Match skewed groups by salting their probes and replicating their summaries to each task."""
    task_counts = materialize(
        probes.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / _POINTS_PER_TASK).alias("tasks"))
        .join(buckets.select(*join_keys).distinct(), join_keys)
    )
    salted_probes = lookup_join_materialized(probes, task_counts, join_keys, "inner")
    salted_probes = salted_probes.withColumn("task", F.pmod(F.xxhash64("id"), "tasks"))
    task_ids = F.expr("explode(sequence(0, tasks - 1))")
    replicated_buckets = buckets.join(task_counts, join_keys).withColumn(
        "task", task_ids
    )
    # These rows are small but expensive to process, so Spark must not coalesce their partitions.
    left, right = (
        df.toDF(*df.columns)
        .repartition(get_shuffle_partitions(df.sparkSession), *join_keys, "task")
        .groupBy(*join_keys, "task")
        for df in (salted_probes, replicated_buckets)
    )
    search = partial(_search_summaries, radius=radius, wanted=wanted)
    return left.cogroup(right).applyInArrow(
        lambda probes, summaries: search(probes, summaries),
        f"{_MATCH_SCHEMA}, events long",
    )


def _search_summaries(
    probes: pa.Table, summaries: pa.Table, radius: float, wanted: str
) -> pa.Table:
    def stack_columns(table: pa.Table, *names: str) -> np.ndarray:
        return np.array([table[name].to_numpy() for name in names])

    summaries = summaries.sort_by([("event_t", "ascending"), ("event_id", "ascending")])
    tree = Quadtree(
        stack_columns(summaries, "event_x", "event_y"),
        *stack_columns(summaries, "_bucket", "events", "event_id"),
    )
    bucket_width = summaries["_width"][0].as_py()
    matches = []
    sorted_probes = probes.sort_by([("x", "ascending"), ("y", "ascending")])
    for batch in sorted_probes.to_batches(_POINTS_PER_BATCH):
        start_times, end_times = stack_columns(batch, "_first", "_last")
        result = tree.search(
            stack_columns(batch, "x", "y"),
            radius**2,
            start_times,
            end_times - bucket_width + 1,
        )
        hit_indices = np.flatnonzero(result.weight)
        matched_probes, matched_events = batch.take(hit_indices), summaries.take(
            getattr(result, wanted)[hit_indices]
        )
        columns = {name: matched_probes[name] for name in ("id", "x", "y", "t")}
        columns |= {
            name: matched_events[name]
            for name in ("event_x", "event_y", "event_t", "event_id")
        }
        matches.append(pa.table(columns | {"events": result.weight[hit_indices]}))
    return pa.concat_tables(matches)


def _sq_distance() -> Column:
    return F.expr("(x - event_x) * (x - event_x) + (y - event_y) * (y - event_y)")


def _packed_sort_key(metric: Column, max_metric: float, id_range: range) -> Column:
    """Pack an integer `metric` and the event id into one numeric key that sorts by both in turn.

    A numeric key lets Spark use hash aggregation as matches are produced. A struct key would
    force sort-based aggregation, which buffers and sorts every match.
    """
    num_ids = id_range.stop - id_range.start
    dtype = (
        "bigint" if num_ids * (math.ceil(max_metric) + 1) < 2**63 else "decimal(38, 0)"
    )
    id_span, min_id = (
        F.lit(str(number)).cast(dtype) for number in (num_ids, id_range.start)
    )
    return metric * id_span + (F.col("event_id") - min_id)
