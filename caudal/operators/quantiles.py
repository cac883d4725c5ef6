"""Exact order statistics for arbitrarily large columns.

Spark's built-in exact percentile holds every distinct value in one task. This module instead uses
a quantile sketch to iteratively narrow the range containing the target rank, then sorts only the
few remaining values.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName, column
from caudal.operators.ordering import with_ranks

SORT_LIMIT = 10_000
_QUANTILE_GRID_SIZE = 1_000


@dataclass(frozen=True)
class _RankBounds:
    """Bounds on the value at a target rank, with at most `inside` values strictly between them."""

    low: float
    high: float
    inside: int

    def probe(self, value: Column, sort_limit: int) -> Column:
        """Build an aggregate of the range's rank offset, size, and sorted values or quantile sketch."""
        value_in_range = F.when((value > self.low) & (value < self.high), value)
        if self.inside <= sort_limit:
            values = F.sort_array(F.collect_list(value_in_range))
        else:
            # A single string literal keeps the query plan much smaller than one literal per step.
            grid_literal = F.lit(
                " ".join(
                    str(step / _QUANTILE_GRID_SIZE)
                    for step in range(_QUANTILE_GRID_SIZE + 1)
                )
            )
            grid = F.split(grid_literal, " ").cast("array<double>")
            values = F.percentile_approx(value_in_range, grid, 2 * _QUANTILE_GRID_SIZE)
        return F.struct(
            F.count_if(value <= self.low).alias("before"),
            F.count(value_in_range).alias("inside"),
            values.alias("values"),
        )


def get_values_at_ranks(
    rows: DataFrame,
    value: ColumnOrName,
    ranks: Iterable[int],
    count: int,
    sort_limit: int = SORT_LIMIT,
) -> dict[int, float]:
    """Return a column's values at the given 0-based `ranks`, ranked in ascending order.

    `count` is the number of values, excluding nulls and NaN. Each pass reduces the candidates by
    a factor of about 200, and all ranks are computed in the same passes.
    """
    value = column(value).cast("double")
    pending = dict.fromkeys(ranks, _RankBounds(-math.inf, math.inf, count))
    values_by_rank = {}
    while pending:
        distinct_bounds = list(set(pending.values()))
        probes = rows.agg(
            *[bounds.probe(value, sort_limit) for bounds in distinct_bounds]
        ).first()
        next_pending = {}
        for rank, rank_bounds in pending.items():
            probe = probes[distinct_bounds.index(rank_bounds)]
            local_rank = rank - probe["before"]
            if local_rank < 0:
                values_by_rank[rank] = rank_bounds.low
            elif local_rank >= probe["inside"]:
                values_by_rank[rank] = rank_bounds.high
            elif rank_bounds.inside <= sort_limit:
                values_by_rank[rank] = probe["values"][local_rank]
            else:
                next_pending[rank] = _narrow_bounds(probe, local_rank)
        pending = next_pending
    return values_by_rank


def _narrow_bounds(probe: Row, local_rank: int) -> _RankBounds:
    """Narrow the bounds around `local_rank` using the probe's quantile sketch.

    The sketch error is at most half a grid step, so the margin guarantees the rank stays in bounds.
    """
    num_values = probe["inside"]
    grid = probe["values"]
    step = local_rank * _QUANTILE_GRID_SIZE // num_values
    margin = 2 + 2 * _QUANTILE_GRID_SIZE // num_values
    low_step = max(step - margin, 0)
    high_step = min(step + 1 + margin, _QUANTILE_GRID_SIZE)
    max_count = min(
        num_values - 1,
        (high_step - low_step + 1) * num_values // _QUANTILE_GRID_SIZE + 2,
    )
    return _RankBounds(grid[low_step], grid[high_step], max_count)


def compute_exact_quantiles(
    rows: DataFrame,
    name: str,
    probabilities: Sequence[float | Fraction],
    count: int | None = None,
) -> list[float | None]:
    """Compute exact quantiles with linear interpolation; each is None if the column has no values.

    If the number of non-null, non-NaN values is known, pass it as `count` to save a scan.
    """
    if count is None:
        count = rows.filter(F.col(name).isNotNull() & ~F.isnan(name)).count()
    if count == 0:
        return [None] * len(probabilities)
    # Use Fraction so floating-point error can't shift a position like 0.8 * 15 off its integer value.
    positions = [
        Fraction(str(probability)) * (count - 1) for probability in probabilities
    ]
    ranks = {
        round_func(position)
        for position in positions
        for round_func in (math.floor, math.ceil)
    }
    values_by_rank = get_values_at_ranks(rows, name, ranks, count)

    def interpolate(position: Fraction) -> float:
        low = values_by_rank[math.floor(position)]
        high = values_by_rank[math.ceil(position)]
        return low if low == high else low + (high - low) * float(position % 1)

    return [interpolate(position) for position in positions]


def median(rows: DataFrame, name: str, count: int | None = None) -> float | None:
    """Return a column's exact median, averaging the two middle values when the count is even."""
    return compute_exact_quantiles(rows, name, [0.5], count)[0]


def build_bottom_n_filter(
    rows: DataFrame, value: Column, tiebreaker: str, n: int, count: int
) -> Column:
    """Build a predicate that selects the `n` rows with the smallest `value` out of `count` rows.

    Ties are broken in ascending order of the `tiebreaker` column, which must be unique.
    """
    if not 0 < n < count:
        return F.lit(n > 0)
    boundary_values = get_values_at_ranks(rows, value, [n - 1, n], count)
    cutoff = boundary_values[n - 1]
    if cutoff < boundary_values[n]:
        return value <= cutoff
    num_ties_to_keep = n - rows.filter(value < cutoff).count()
    ranked_ties = with_ranks(
        rows.filter(value == cutoff).select(tiebreaker), [tiebreaker], "_place"
    )
    tiebreaker_cutoff = ranked_ties.filter(F.col("_place") == num_ties_to_keep).first()[
        tiebreaker
    ]
    return (value < cutoff) | (
        (value == cutoff) & (F.col(tiebreaker) <= F.lit(tiebreaker_cutoff))
    )
