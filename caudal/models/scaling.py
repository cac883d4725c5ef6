"""Feature standardization (z-score scaling)."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A stddev this small relative to the mean is rounding noise, so the feature is treated as constant.
EPSILON = 1e-13


@dataclass(frozen=True)
class FeatureScale:
    """Scaling parameters that derive the standardized feature `name` from the column `source`."""

    name: str
    source: str
    mean: float
    deviation: float
    constant: bool


@dataclass(frozen=True)
class ScaledFeatures:
    """Model input: a DataFrame with a unique `key` and standardized features."""

    rows: DataFrame
    key: str
    scales: list[FeatureScale]
    count: int

    @property
    def features(self) -> list[str]:
        """The names of the standardized columns."""
        return [scale.name for scale in self.scales]


def standardize(df: DataFrame, key: str, features: Mapping[str, str]) -> ScaledFeatures:
    """Add z-score columns using the population standard deviation. Constant features become 0.

    `features` maps each output column to its source, which must be finite in every row. The models
    scan `df` several times, so materialize it first if it is expensive to compute.
    """
    agg_exprs = [
        F.struct(F.avg(source), F.stddev_pop(source), F.count(source))
        for source in features.values()
    ]
    row_count, *feature_stats = df.agg(F.count("*"), *agg_exprs).first()
    scales = []
    for (name, source), (mean, stddev, non_null_count) in zip(
        features.items(), feature_stats
    ):
        mean, stddev = mean or 0.0, stddev or 0.0
        if non_null_count < row_count or not math.isfinite(stddev):
            raise ValueError(
                f"{source} has missing or non-finite values; fill them first"
            )
        is_constant = stddev <= EPSILON * abs(mean)
        scales.append(
            FeatureScale(
                name, source, mean, 1.0 if is_constant else stddev, is_constant
            )
        )
    return ScaledFeatures(apply_scales(df, scales), key, scales, row_count)


def apply_scales(df: DataFrame, scales: list[FeatureScale]) -> DataFrame:
    """Add standardized feature columns using `scales`, which may have been fitted on other data."""
    scaled_cols = {}
    for scale in scales:
        offset = F.col(scale.source) - scale.mean
        if scale.constant:
            offset = F.when(F.abs(offset) <= EPSILON * abs(scale.mean), 0.0).otherwise(
                offset
            )
        scaled_cols[scale.name] = offset / scale.deviation
    return df.withColumns(scaled_cols)
