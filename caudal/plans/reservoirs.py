"""Reservoir storage levels and trends, mainly at the end of the dry season."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.numbers import is_positive, is_non_negative, percent
from caudal.operators.versions import get_latest_records
from caudal.session import materialize

# Year-over-year comparisons use each year's last reading in these months.
CUTOFF_MONTHS = [3, 4]


def storage_level_pct() -> Column:
    """Return the stored volume as a percentage of capacity, not capped at 100."""
    return percent("stored_m3", "capacity_m3")


def filter_valid_levels(readings: DataFrame) -> DataFrame:
    """Keep readings with a timestamp, a non-negative stored volume and a positive capacity."""
    return readings.filter(
        F.isnotnull("ts") & is_non_negative("stored_m3") & is_positive("capacity_m3")
    )


def get_cutoff_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading in `CUTOFF_MONTHS` per reservoir and `cutoff_year`."""
    in_season = filter_valid_levels(readings).filter(F.month("ts").isin(CUTOFF_MONTHS))
    with_year = in_season.select(
        "reservoir_id",
        F.year("ts").alias("cutoff_year"),
        "ts",
        "id",
        "stored_m3",
        "capacity_m3",
    )
    return get_latest_records(with_year, ["reservoir_id", "cutoff_year"], ["ts", "id"])


def storage_trend(readings: DataFrame) -> DataFrame:
    """Compute the combined level of all reservoirs at each yearly cutoff and flag the lowest."""
    yearly_totals = materialize(
        get_cutoff_readings(readings)
        .groupBy("cutoff_year")
        .agg(
            F.count("*").alias("reservoirs"),
            F.sum("stored_m3").alias("stored_m3"),
            F.sum("capacity_m3").alias("capacity_m3"),
        )
        .withColumn("level_pct", storage_level_pct())
    )
    critical_year = yearly_totals.agg(
        F.min(F.struct("level_pct", "cutoff_year"))["cutoff_year"]
    ).scalar()
    return yearly_totals.withColumn(
        "is_critical", F.col("cutoff_year") == critical_year
    )


def find_lowest_cutoff_levels(readings: DataFrame) -> DataFrame:
    """Return each reservoir's lowest cutoff level (earliest year on ties) and its latest one."""
    lowest = F.min(F.struct("level_pct", "cutoff_year"))
    return (
        get_cutoff_readings(readings)
        .withColumn("level_pct", storage_level_pct())
        .groupBy("reservoir_id")
        .agg(
            F.count("*").alias("years_measured"),
            lowest["cutoff_year"].alias("critical_year"),
            lowest["level_pct"].alias("critical_pct"),
            F.max("cutoff_year").alias("latest_year"),
            F.max_by("level_pct", "cutoff_year").alias("latest_pct"),
        )
    )


def forecast_reservoir_levels(
    readings: DataFrame, floor_pct: float = 20.0, min_years: int = 3
) -> DataFrame:
    """Fit a linear trend to each reservoir's cutoff levels and estimate the years to `floor_pct`.

    `years_to_floor` is extrapolated from the latest level. It is 0 at or below the floor, and null
    if the level is above the floor and not falling.
    """
    slope = F.regr_slope("level_pct", "cutoff_year")
    latest_pct = F.max_by("level_pct", "cutoff_year")
    is_falling = F.round(slope, 9) < 0
    years_to_floor = F.when(latest_pct <= floor_pct, 0.0).when(
        is_falling, (floor_pct - latest_pct) / slope
    )
    return (
        get_cutoff_readings(readings)
        .withColumn("level_pct", storage_level_pct())
        .groupBy("reservoir_id")
        .agg(
            F.count("*").alias("years_measured"),
            F.max("cutoff_year").alias("latest_year"),
            latest_pct.alias("latest_pct"),
            slope.alias("points_per_year"),
            years_to_floor.alias("years_to_floor"),
        )
        .filter(F.col("years_measured") >= min_years)
    )


def get_latest_and_lowest_levels(readings: DataFrame) -> DataFrame:
    """Return each reservoir's latest and lowest levels from unordered batch or streaming input."""
    latest = F.max(F.struct("ts", "id", "level_pct"))
    lowest = F.min(F.struct("level_pct", "ts"))
    return (
        filter_valid_levels(readings)
        .withColumn("level_pct", storage_level_pct())
        .groupBy("reservoir_id")
        .agg(
            latest["ts"].alias("latest_ts"),
            latest["level_pct"].alias("latest_pct"),
            lowest["ts"].alias("lowest_ts"),
            lowest["level_pct"].alias("lowest_pct"),
        )
    )
