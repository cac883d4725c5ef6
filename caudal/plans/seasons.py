"""Seasonal consumption estimates: imputation of missing readings and demand forecasting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.numbers import finite_or_null, is_non_negative, safe_divide
from caudal.operators.joins import lookup_join_materialized
from caudal.plans.readings import get_latest_readings, usable_readings
from caudal.plans.zones import sum_by_zone
from caudal.session import materialize, write_out

MIN_HISTORY = 3
# Each total's ratio to its zone median is clipped to this range when computing seasonal factors.
_PLAUSIBLE_RATIO_RANGE = 0.5, 1.5


def estimate_missing_readings(consumption: DataFrame) -> DataFrame:
    """Impute a volume for each period without a valid reading, from a meter's first period onward.

    A period's level is the mean of all its valid readings. The estimate is that level, scaled by
    the ratio of the meter's valid readings to the levels of their periods. `reason` is 'unusable'
    for an invalid reading and 'skipped' for a missing one. Estimates use only observed values.
    """
    valid_volume = F.when(
        is_non_negative("consumo_total"), F.col("consumo_total")
    ).alias("usable_m3")
    readings = write_out(
        get_latest_readings(consumption).select("id_toma", "periodo", valid_volume)
    )
    level = F.avg("usable_m3").alias("level")
    period_levels = materialize(readings.dropna().groupBy("periodo").agg(level))
    is_valid = F.isnotnull("usable_m3")
    measured_level = F.when(is_valid, F.col("level"))
    # Array sizes are bounded by the number of periods, since readings are deduplicated.
    histories = (
        lookup_join_materialized(readings, period_levels, ["periodo"])
        .groupBy("id_toma")
        .agg(
            F.collect_list("periodo").alias("read"),
            F.collect_list(F.when(is_valid, F.col("periodo"))).alias("measured"),
            F.try_divide(F.sum("usable_m3"), F.sum(measured_level)).alias("scale"),
        )
        .withColumn(
            "calendar",
            period_levels.agg(F.collect_list(F.struct("periodo", "level"))).scalar(),
        )
    )
    gaps = """
        filter(calendar,
               it -> it.periodo >= array_min(read) AND NOT array_contains(measured, it.periodo))
    """
    return histories.selectExpr("*", f"inline({gaps})").selectExpr(
        "id_toma",
        "periodo",
        "if(array_contains(read, periodo), 'unusable', 'skipped') AS reason",
        "bigint(size(measured)) AS readings",
        "level * scale AS estimated_m3",
    )


def forecast_zone_demand(
    consumption: DataFrame,
    aliases: DataFrame,
    cutoff_date: date,
    horizon: int = 3,
    period_months: int = 2,
) -> DataFrame:
    """Forecast each zone's billed volume for `horizon` periods from `cutoff_date`, with actuals.

    Only periods before the cutoff are used for training. A month's seasonal factor is the mean
    clipped ratio of that month's zone totals to their zone medians. The forecast is that factor
    times the median of the zone's deseasonalized totals, so it is robust to data entry errors.
    """
    readings = usable_readings(consumption, "alcaldia")
    actual = F.col("actual_m3")
    measures = {"actual_m3": F.col("consumo_total")}
    totals = write_out(sum_by_zone(readings, aliases, measures, ["periodo"]))
    history = totals.filter(F.col("periodo") < cutoff_date)

    zone_median = F.percentile(actual, 0.5).over(Window.partitionBy("alcaldia"))
    min_ratio, max_ratio = map(F.lit, _PLAUSIBLE_RATIO_RANGE)
    factor_by_month = dict(
        history.select(
            F.month("periodo").alias("month"),
            safe_divide(actual, zone_median).alias("factor"),
        )
        .dropna()
        .groupBy("month")
        .agg(F.round(F.avg(F.least(F.greatest("factor", min_ratio), max_ratio)), 9))
        .collect()
    )
    seasonal_factor = F.lit([factor_by_month.get(month, 1.0) for month in range(13)])[
        F.month("periodo")
    ]

    forecast_periods = [
        F.add_months(F.lit(cutoff_date), step * period_months)
        for step in range(horizon)
    ]
    return (
        history.groupBy("alcaldia")
        .agg(
            F.count("*").alias("history_periods"),
            F.avg(actual).alias("mean_m3"),
            F.median(actual / seasonal_factor).alias("level"),
        )
        .filter(F.col("history_periods") >= MIN_HISTORY)
        .withColumn("periodo", F.explode(F.array(*forecast_periods)))
        .withColumn(
            "forecast_m3",
            F.coalesce(finite_or_null(F.col("level") * seasonal_factor), F.lit(0.0)),
        )
        .join(totals, ["alcaldia", "periodo"], "left")
        .drop("level")
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the MAE of the forecast and of the mean baseline, where actuals exist."""
    return forecast.selectExpr(
        "count(actual_m3) AS periods_compared",
        "avg(abs(forecast_m3 - actual_m3)) AS forecast_mae",
        "avg(abs(mean_m3 - actual_m3)) AS plain_mean_mae",
    )
