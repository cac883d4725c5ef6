"""Views of the stored analyses: current state, history and dashboard metrics.

Per-zone windows run on at most one analysis per day, so their size is bounded by the day count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.numbers import (
    finite_or_null,
    is_positive,
    percent,
    round_even,
    sum_or_zero,
)
from caudal.functions.risk import HIGH, RISK_LEVELS, classify_risk, risk_sort_key
from caudal.operators.ordering import with_ranks
from caudal.operators.versions import get_latest_records
from caudal.plans.zones import sum_by_zone, with_zone_key

ANALYSIS_VERSION_COLUMNS = ["fecha_analisis", "id"]
_ANALYSIS_RESULT_COLUMNS = [
    "alcaldia",
    *ANALYSIS_VERSION_COLUMNS,
    "es_anomalia",
    "desviacion_consumo",
]


def get_or_derive_risk(analyses: DataFrame) -> Column:
    """Return an analysis's published risk level (`riesgo`), deriving it only when missing."""
    has_risk_col = "riesgo" in analyses.columns
    return (
        F.coalesce("riesgo", classify_risk()) if has_risk_col else classify_risk()
    ).alias("riesgo")


def sum_deviations() -> Column:
    """Sum the signed deviations. Within one analysis run they cancel out by construction."""
    return sum_or_zero(finite_or_null("desviacion_consumo"))


def sum_excess_volume() -> Column:
    """Sum the positive deviations."""
    return sum_or_zero(
        F.when(is_positive("desviacion_consumo"), F.col("desviacion_consumo"))
    )


def count_critical_alerts(analyses: DataFrame) -> Column:
    """Count the high-risk rows."""
    return F.count_if(get_or_derive_risk(analyses) == HIGH)


def get_latest_analyses(analyses: DataFrame) -> DataFrame:
    """Return each zone's latest analysis with its `riesgo`; null timestamps sort as oldest."""
    return get_latest_records(
        analyses.select(*_ANALYSIS_RESULT_COLUMNS, get_or_derive_risk(analyses)),
        ["alcaldia"],
        ANALYSIS_VERSION_COLUMNS,
    )


def get_latest_daily_analyses(analyses: DataFrame) -> DataFrame:
    """Return the latest analysis per zone and `run_date`, with its `riesgo`."""
    dated_analyses = analyses.filter("fecha_analisis IS NOT NULL").select(
        *_ANALYSIS_RESULT_COLUMNS,
        F.to_date("fecha_analisis").alias("run_date"),
        get_or_derive_risk(analyses),
    )
    return get_latest_records(
        dated_analyses, ["alcaldia", "run_date"], ANALYSIS_VERSION_COLUMNS
    )


def with_report_counts(
    zones: DataFrame, reports: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add each zone's report count as `total_reportes`. `zones` must have one row per zone."""
    report_counts = sum_by_zone(reports, aliases, {"total_reportes": F.lit(1)})
    return (
        with_zone_key(zones, aliases)
        .join(
            report_counts.withColumnRenamed("alcaldia", "zone_key"), "zone_key", "left"
        )
        .select(
            *zones.columns,
            F.coalesce("total_reportes", F.lit(0)).alias("total_reportes"),
        )
    )


def record_counts(analyses: DataFrame) -> DataFrame:
    """Return a single row with the total analysis count and the anomaly count."""
    return analyses.agg(
        F.count("*").alias("total_registros"),
        F.count_if("es_anomalia").alias("anomalias_totales"),
    )


def build_audit_table(analyses: DataFrame) -> DataFrame:
    """Format all analyses for the admin view. The excess flag and risk use unrounded values."""
    return analyses.select(
        "id",
        F.upper("alcaldia").alias("alcaldia"),
        round_even("consumo_total", 1).alias("consumo_real"),
        round_even("desviacion_consumo", 2).alias("desviacion"),
        is_positive("desviacion_consumo").eqNullSafe(True).alias("exceso"),
        get_or_derive_risk(analyses),
    )


def rank_zones(analyses: DataFrame) -> DataFrame:
    """Rank zones by their latest risk level and then by deviation, highest first."""
    zones = get_latest_analyses(analyses).select(
        "alcaldia",
        "riesgo",
        finite_or_null("desviacion_consumo").alias("desviacion_consumo"),
    )
    order_by = [
        risk_sort_key("riesgo"),
        F.desc_nulls_last("desviacion_consumo"),
        "alcaldia",
    ]
    return with_ranks(zones, order_by, "ranking")


def summarize_analysis_history(analyses: DataFrame) -> DataFrame:
    """Compute dashboard metrics per run date, with the change in critical alerts between dates."""
    daily_metrics = (
        get_latest_daily_analyses(analyses)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("zones"),
            F.count_if("es_anomalia").alias("anomalies"),
            *[
                F.count_if(F.col("riesgo") == risk).alias(risk.lower())
                for risk in RISK_LEVELS
            ],
            sum_excess_volume().alias("m3_exceso"),
        )
    )
    # Only one row per day remains after aggregation, so an unpartitioned window is safe.
    previous_high_count = F.lag("alto").over(Window.orderBy("run_date"))
    return daily_metrics.withColumn("alto_change", F.col("alto") - previous_high_count)


def count_risk_transitions(analyses: DataFrame) -> DataFrame:
    """Count transitions between risk levels across each zone's consecutive daily analyses."""
    next_risk = F.lead("riesgo").over(
        Window.partitionBy("alcaldia").orderBy("run_date")
    )
    from_risk_total = F.sum("transitions").over(Window.partitionBy("from_risk"))
    return (
        get_latest_daily_analyses(analyses)
        .select(F.col("riesgo").alias("from_risk"), next_risk.alias("to_risk"))
        .filter("to_risk IS NOT NULL")
        .groupBy("from_risk", "to_risk")
        .agg(F.count("*").alias("transitions"))
        .withColumn("share_pct", percent("transitions", from_risk_total))
    )


def find_high_risk_streaks(analyses: DataFrame, min_analyses: int = 3) -> DataFrame:
    """Find streaks of consecutive high-risk analyses per zone and flag those still ongoing."""
    zone_window = Window.partitionBy("alcaldia").orderBy("run_date")
    is_high_risk = F.col("riesgo") == HIGH
    return (
        get_latest_daily_analyses(analyses)
        .withColumns(
            {
                "breaks": F.count_if(~is_high_risk).over(zone_window),
                "is_last": F.lead("run_date").over(zone_window).isNull(),
            }
        )
        .filter(is_high_risk)
        .groupBy("alcaldia", "breaks")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count("*").alias("analyses"),
            F.avg("desviacion_consumo").alias("mean_deviation"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("analyses") >= min_analyses)
        .drop("breaks")
    )
