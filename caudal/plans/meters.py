"""Leak and tampering detection based on each meter's reading history.

All windows here run over readings deduplicated by meter and period, so window partition size is
bounded by the number of periods, regardless of how many raw records a meter has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.numbers import is_positive
from caudal.models.kmeans import fit_kmeans
from caudal.models.outliers import CONTAMINATION, detect_outliers
from caudal.models.scaling import ScaledFeatures, standardize
from caudal.operators.joins import lookup_join
from caudal.plans.readings import (
    QUANTILE_ACCURACY,
    get_latest_readings,
    usable_readings,
)
from caudal.session import materialize

METER_FEATURES = {
    "z_size": "log_mean",
    "z_variation": "variation",
    "z_zeros": "zero_share",
}

# Minimum number of readings needed for a reliable meter baseline.
MIN_READINGS = 3
# Number of preceding readings in a meter's rolling median baseline.
LOOKBACK_READINGS = 6
# Number of consecutive zero-volume periods after which a meter is considered stopped.
MIN_CONSECUTIVE_ZEROS = 3


def filter_spikes(
    readings: DataFrame, factor: float = 2.0, lookback: int = LOOKBACK_READINGS
) -> DataFrame:
    """Keep valid `readings` above `factor` times the median of the meter's previous `lookback`."""
    volume = F.col("consumo_total")
    return (
        _with_previous_readings(readings, lookback)
        # Pre-filter on the minimum, which eliminates most rows without sorting the array.
        .filter(volume > F.array_min("_earlier") * factor)
        .withColumn("baseline_m3", _median_of_previous_readings())
        .filter(is_spike(factor))
        .withColumn("ratio", F.try_divide(volume, "baseline_m3"))
        .drop("_earlier")
    )


def is_spike(factor: float = 2.0) -> Column:
    """Return whether a reading exceeds `factor` times its `baseline_m3`, which must be positive."""
    return (F.col("baseline_m3") > 0) & (
        F.col("consumo_total") > F.col("baseline_m3") * factor
    )


def meter_spikes(consumption: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return readings far above the meter's rolling baseline, which usually indicates a leak."""
    return filter_spikes(usable_readings(consumption), factor).select(
        "id_toma", "periodo", "id_lectura", "consumo_total", "baseline_m3", "ratio"
    )


def find_zero_runs(
    consumption: DataFrame,
    min_periods: int = MIN_CONSECUTIVE_ZEROS,
    period_months: int = 2,
) -> DataFrame:
    """Return each meter's runs of consecutive zero readings, with the preceding positive volume."""
    return (
        with_zero_runs(get_latest_readings(consumption), period_months)
        .filter("zeros > 0")
        .groupBy("id_toma", "first_period")
        .agg(
            F.max("periodo").alias("last_period"),
            F.count("*").alias("periods"),
            F.max("previous_m3").alias("previous_m3"),
        )
        .filter(F.col("periods") >= min_periods)
    )


def with_zero_runs(latest_readings: DataFrame, period_months: int = 2) -> DataFrame:
    """Add `zeros`, the running count of consecutive zero-volume periods (0 for any other volume).

    `first_period` is the start of the run, and `previous_m3` is the last positive volume before it.
    """
    meter_window = Window.partitionBy("id_toma").orderBy("periodo")
    running_window = meter_window.rowsBetween(Window.unboundedPreceding, 0)
    is_zero = F.col("consumo_total").eqNullSafe(0)
    month, first_month = (
        F.year(name) * 12 + F.month(name) for name in ("periodo", "first_period")
    )
    continues_run = (
        F.lag(F.when(is_zero, month))
        .over(meter_window)
        .eqNullSafe(month - period_months)
    )
    positive_volume = F.when(is_positive("consumo_total"), F.col("consumo_total"))
    run_length = F.floor((month - first_month) / period_months) + 1
    return (
        latest_readings.withColumn("_start", F.when(~continues_run, F.col("periodo")))
        .withColumns(
            {
                "first_period": F.max("_start").over(running_window),
                "previous_m3": F.last(positive_volume, ignorenulls=True).over(
                    running_window
                ),
            }
        )
        .withColumn("zeros", F.when(is_zero, run_length).otherwise(0))
        .drop("_start")
    )


def with_tampering_flags(readings: DataFrame, drop_ratio: float = 0.25) -> DataFrame:
    """Add the rolling median `baseline_m3` and two tampering flags to valid readings.

    `drops` marks the first reading from which all of the meter's remaining readings (at least two,
    including that one) are positive but below `drop_ratio` times its baseline. `stops` marks the
    first of two consecutive zero readings that follow a positive one.
    """
    meter_window = Window.partitionBy("id_toma").orderBy("periodo")
    forward_window = meter_window.rowsBetween(0, Window.unboundedFollowing)
    volume = F.col("consumo_total")
    stays_low = F.col("_stays_low")
    next_volume = F.lead(volume).over(meter_window)
    is_low = (F.min(volume).over(forward_window) > 0) & (
        F.max(volume).over(forward_window) < F.col("baseline_m3") * drop_ratio
    )
    is_stopped = (
        (F.lag(volume).over(meter_window) > 0) & (volume == 0) & (next_volume == 0)
    )
    return (
        _with_previous_readings(readings, LOOKBACK_READINGS)
        .withColumn("baseline_m3", _median_of_previous_readings())
        .withColumn("_stays_low", (is_low & next_volume.isNotNull()).eqNullSafe(True))
        .withColumn(
            "drops", stays_low & (F.count_if(stays_low).over(meter_window) == 1)
        )
        .withColumn("stops", is_stopped.eqNullSafe(True))
        .drop("_earlier", "_stays_low")
    )


def detect_meter_drops(consumption: DataFrame, drop_ratio: float = 0.25) -> DataFrame:
    """Return the first reading of a sustained drop to a non-zero level, which suggests a bypass."""
    flagged = with_tampering_flags(usable_readings(consumption), drop_ratio).filter(
        "drops"
    )
    return flagged.select(
        "id_toma", "periodo", "id_lectura", "consumo_total", "baseline_m3"
    )


def compute_meter_baselines(consumption: DataFrame, cutoff_date: date) -> DataFrame:
    """Return each meter's median volume before `cutoff_date`, if positive with enough readings."""
    return (
        usable_readings(consumption.filter(F.col("periodo") < cutoff_date))
        .groupBy("id_toma")
        .agg(
            F.count("*").alias("readings"),
            F.median("consumo_total").alias("baseline_m3"),
        )
        .filter((F.col("readings") >= MIN_READINGS) & (F.col("baseline_m3") > 0))
        .drop("readings")
    )


def meter_features(consumption: DataFrame) -> DataFrame:
    """Build consumption level and variability features for meters with enough valid readings."""
    mean = F.avg("consumo_total")
    variation = F.coalesce(
        F.try_divide(F.stddev_pop("consumo_total"), mean), F.lit(0.0)
    )
    return (
        usable_readings(consumption)
        .groupBy("id_toma")
        .agg(
            F.count("*").alias("readings"),
            F.log1p(mean).alias("log_mean"),
            variation.alias("variation"),
            F.avg((F.col("consumo_total") == 0).cast("int")).alias("zero_share"),
        )
        .filter(F.col("readings") >= MIN_READINGS)
    )


def segment_meters(consumption: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Return the output of `meter_features` with each meter's k-means `segment`."""
    features = _standardize_meter_features(consumption)
    segment = fit_kmeans(features, k, seed=seed).label()
    return features.rows.withColumn("segment", segment).drop(*METER_FEATURES)


def score_meters(
    consumption: DataFrame, contamination: float = CONTAMINATION, seed: int = 42
) -> DataFrame:
    """Return the output of `meter_features` with isolation scores and outlier labels."""
    outliers = detect_outliers(
        _standardize_meter_features(consumption), contamination, seed
    )
    return outliers.rows.drop(*METER_FEATURES)


def compute_anomaly_thresholds(
    consumption: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Compute each period's approximate anomaly score threshold and count the readings above it.

    A reading's score is its absolute distance from the meter's median on a log scale.
    """
    meter_median = F.percentile("consumo_total", 0.5).over(
        Window.partitionBy("id_toma")
    )
    score = F.abs(F.log((1 + F.col("consumo_total")) / (1 + meter_median)))
    scores = materialize(
        usable_readings(consumption).select("periodo", score.alias("score"))
    )
    thresholds = scores.groupBy("periodo").agg(
        F.percentile_approx("score", 1 - contamination, QUANTILE_ACCURACY).alias(
            "cutoff"
        )
    )
    return (
        lookup_join(scores, thresholds, ["periodo"], "inner")
        .groupBy("periodo")
        .agg(
            F.count("*").alias("readings"),
            F.max("cutoff").alias("cutoff"),
            F.count_if(F.col("score") > F.col("cutoff")).alias("flagged"),
        )
    )


def _standardize_meter_features(consumption: DataFrame) -> ScaledFeatures:
    return standardize(
        materialize(meter_features(consumption)), "id_toma", METER_FEATURES
    )


def _with_previous_readings(readings: DataFrame, lookback: int) -> DataFrame:
    meter_window = Window.partitionBy("id_toma").orderBy("periodo")
    lags = [
        F.lag("consumo_total", offset).over(meter_window)
        for offset in range(1, lookback + 1)
    ]
    return readings.withColumn("_earlier", F.array(*lags))


def _median_of_previous_readings() -> Column:
    sorted_volumes = F.sort_array(F.array_compact("_earlier"))
    count = F.size(sorted_volumes)
    median_terms = [
        sorted_volumes[F.shiftright(index, 1)] / 2 for index in (count - 1, count)
    ]
    return F.when(count >= MIN_READINGS, sum(median_terms))
