"""Grid-based spatiotemporal clustering that avoids an all-pairs comparison."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.grid import cell_index
from caudal.functions.times import micros
from caudal.operators.graphs import connected_components
from caudal.operators.joins import salted_join
from caudal.session import materialize

_CELL_KEY = ["cell_x", "cell_y", "cell_t"]
_BLOCK_KEY = ["block_x", "block_y", "block_t"]
_CELLS_PER_BLOCK_SIDE = 6
_BLOCKS_PER_DISTRICT_SIDE = 6


def cluster_by_proximity(
    points: DataFrame, radius: float, max_gap: timedelta
) -> DataFrame:
    """Cluster points into connected components, linking those within `radius` and `max_gap`.

    `points` has a unique `id`, integer `x` and `y`, and a time `t` in microseconds; a point with a
    null `x`, `y` or `t` forms its own cluster. Returns each `id` with its cluster's smallest id,
    size and earliest time, as `group_id`, `group_points` and `group_start`.

    Space and time are divided into grid cells small enough that all points in a cell are linked.
    The graph is built over cells instead of points, so a dense location collapses to one node.
    One link is enough to connect neighbouring cells, so the search stops at the first match.
    """
    if radius < 0 or max_gap < timedelta(0):
        raise ValueError("The distance and the time gap can't be negative")
    cell_cols = {
        f"cell_{axis}": cell_index(axis, width)
        for axis, width in _cell_widths(radius, max_gap).items()
    }
    points = materialize(
        points.selectExpr("id", "bigint(x)", "bigint(y)", "t").withColumns(cell_cols)
    )
    cells = materialize(_summarize_cells(points.dropna(subset=_CELL_KEY)))
    components = connected_components(_find_linked_cells(cells, radius, max_gap))

    cell_components = materialize(
        cells.join(components, "node", "left").select(
            *_CELL_KEY,
            "node",
            "points",
            "min_t",
            F.coalesce("component", "node").alias("component"),
        )
    )
    clusters = cell_components.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.sum("points").alias("group_points"),
        F.min("min_t").alias("group_start"),
    )
    multi_point_clusters = clusters.filter("group_points > 1")
    cell_clusters = salted_join(
        cell_components.select(*_CELL_KEY, "component"),
        multi_point_clusters,
        ["component"],
        "inner",
    )
    return salted_join(points, cell_clusters, _CELL_KEY, "left").select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_points", F.lit(1)).alias("group_points"),
        F.coalesce("group_start", "t").alias("group_start"),
    )


def _cell_widths(radius: float, max_gap: timedelta) -> dict[str, int]:
    width = math.isqrt(math.floor(radius**2 / 2)) + 1
    return {"x": width, "y": width, "t": micros(max_gap) + 1}


def _summarize_cells(points: DataFrame) -> DataFrame:
    """Compute each cell's bounding box and collect its sites (distinct locations).

    Coordinates are integers, so the number of sites is bounded by the cell's area.
    """
    sites = points.groupBy(*_CELL_KEY, "x", "y").agg(
        F.min("id").alias("id"),
        F.count("*").alias("points"),
        F.min("t").alias("min_t"),
        F.max("t").alias("max_t"),
    )
    return sites.groupBy(*_CELL_KEY).agg(
        F.min("id").alias("node"),
        F.sum("points").alias("points"),
        *[
            F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
            for axis in "xy"
            for agg_func in ("min", "max")
        ],
        F.min("min_t").alias("min_t"),
        F.max("max_t").alias("max_t"),
        F.collect_list(F.struct("x", "y", "min_t", "max_t")).alias("sites"),
    )


def _find_linked_cells(
    cells: DataFrame, radius: float, max_gap: timedelta
) -> DataFrame:
    """Find pairs of linked cells with a self-join on fixed-size blocks of cells."""
    max_offsets = {
        "x": math.floor(radius),
        "y": math.floor(radius),
        "t": micros(max_gap),
    }
    indexed_cells = probe_cells = cells.drop(*_CELL_KEY, "points")
    for axis, cell_width in _cell_widths(radius, max_gap).items():
        block_width = cell_width * _CELLS_PER_BLOCK_SIDE
        low = F.col(f"min_{axis}")
        high = F.col(f"max_{axis}")
        candidate_blocks = F.sequence(
            cell_index(low - max_offsets[axis], block_width),
            cell_index(high + max_offsets[axis], block_width),
        )
        indexed_cells = indexed_cells.withColumn(
            f"block_{axis}", cell_index(low, block_width)
        )
        probe_cells = probe_cells.withColumn(
            f"block_{axis}", F.explode(candidate_blocks)
        )

    bounds_in_range = " AND ".join(
        f"a.min_{axis} - b.max_{axis} <= {limit} AND b.min_{axis} - a.max_{axis} <= {limit}"
        for axis, limit in max_offsets.items()
    )
    # A site's timestamps span at most `max_gap`, so comparing its min and max is sufficient.
    has_link = f"""
        exists(a.sites, p ->
            pow(greatest(b.min_x - p.x, p.x - b.max_x, 0), 2)
                + pow(greatest(b.min_y - p.y, p.y - b.max_y, 0), 2) <= {radius**2}
            AND p.min_t - b.max_t <= {max_offsets["t"]} AND b.min_t - p.max_t <= {max_offsets["t"]}
            AND exists(b.sites, q ->
                (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= {math.floor(radius**2)}
                AND p.min_t - q.max_t <= {max_offsets["t"]} AND q.min_t - p.max_t <= {max_offsets["t"]}))
    """
    return (
        probe_cells.alias("a")
        .join(indexed_cells.alias("b"), _BLOCK_KEY)
        .filter(f"a.node < b.node AND {bounds_in_range} AND {has_link}")
        # Co-locate edges from adjacent blocks so that most components resolve in the first pass.
        .repartition(
            *[
                cell_index(block_col, _BLOCKS_PER_DISTRICT_SIDE)
                for block_col in _BLOCK_KEY
            ]
        )
        .selectExpr("a.node AS a", "b.node AS b")
    )
