"""Missing value imputation for numeric columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.columns import quoted


class ColumnStats(NamedTuple):
    """A column's non-null count and mean. The mean is None if there are no values."""

    values: int
    mean: float | None


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute the non-null count and mean of each column in a single pass."""
    # Clamp the mean to [min, max] so rounding error can't add variance to a constant column.
    agg_exprs = [
        f"struct(count({name}), least(greatest(avg({name}), min({name})), max({name})))"
        for name in map(quoted, columns)
    ]
    stats_row = df.selectExpr(*agg_exprs).first()
    return {name: ColumnStats(*stats) for name, stats in zip(columns, stats_row)}


def fill_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing values with 0."""
    return df.fillna(0, list(columns))


def fill_with_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the column mean, or 0 if all values are null. The columns become doubles.

    Computing the means scans `df` once, so materialize it first if it is expensive to compute.
    """
    if not columns:
        return df
    return df.withColumns(
        {
            name: F.coalesce(quoted(name), F.lit(stats.mean or 0.0))
            for name, stats in compute_column_stats(df, columns).items()
        }
    )
