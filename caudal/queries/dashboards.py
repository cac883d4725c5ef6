"""Queries on the stored analyses for the admin and client dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions import risk
from caudal.jobs.client import write_client_view
from caudal.plans import administration, analyses, diagnostics, faults, finance, repairs
from caudal.plans.tariffs import DEFAULT_SCHEDULE, TariffSchedule
from caudal.session import materialize, new_scratch_path
from caudal.sources.datasets import Dataset


def admin_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count analysed rows, anomalies, pending leads and total leads."""
    data = Dataset(spark, folder)
    return administration.build_admin_summary(*data.read_all("anomalias", "leads"))


def client_summary(
    spark: SparkSession, folder: str, tariff: float = finance.DEFAULT_TARIFF
) -> DataFrame:
    """Summarize deviation volume, revenue at risk and critical alerts."""
    return finance.client_summary(Dataset(spark, folder).read("anomalias"), tariff)


def client_view(
    spark: SparkSession, folder: str, tariff: float = finance.DEFAULT_TARIFF
) -> DataFrame:
    """Return the zone ranking with revenue at risk, critical alerts and unaccounted-for water."""
    return write_client_view(
        Dataset(spark, folder), new_scratch_path(spark, "view"), tariff
    ).read()


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report key, not-null and length constraint violations in the stored tables and forms."""
    data = Dataset(spark, folder)
    return administration.check_constraints(
        {name: data.read(name) for name in administration.RULES_BY_TABLE}
    )


def risk_class(
    spark: SparkSession,
    folder: str,
    high_above: float = 0.0,
    medium_above: float = 500.0,
) -> DataFrame:
    """Classify each stored analysis as high, medium or low risk."""
    risk_col = risk.classify_risk(
        high_above=high_above, medium_above=medium_above
    ).alias("riesgo")
    analyses_df = Dataset(spark, folder).read("anomalias")
    return analyses_df.select(
        "id", "alcaldia", "es_anomalia", "desviacion_consumo", risk_col
    )


def anomaly_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored analyses flagged as anomalous."""
    anomalies_df = Dataset(spark, folder).read("anomalias").filter("es_anomalia")
    return anomalies_df.select(
        "id",
        "alcaldia",
        "poblacion",
        "consumo_total",
        "desviacion_consumo",
        "fecha_analisis",
    )


def corroborated_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return anomalous zones whose fault report count exceeds the median across all zones."""
    corroborated_df = diagnostics.corroborated(
        _load_zones_with_report_counts(spark, folder), F.col("es_anomalia")
    )
    return corroborated_df.select(
        "alcaldia", "id", "desviacion_consumo", "total_reportes", "median_reports"
    )


def detection_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of anomalous zones with more fault reports than the median zone."""
    return diagnostics.compute_detection_confidence(
        _load_zones_with_report_counts(spark, folder), F.col("es_anomalia")
    )


def audit_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each analysis with rounded measures, an excess indicator and its risk class."""
    return analyses.build_audit_table(Dataset(spark, folder).read("anomalias"))


def zone_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all zones by descending urgency."""
    return analyses.rank_zones(Dataset(spark, folder).read("anomalias"))


def economic_impact(
    spark: SparkSession, folder: str, tariff: float = finance.DEFAULT_TARIFF
) -> DataFrame:
    """Price each zone's consumption deviation at the given tariff."""
    return finance.compute_economic_impact(
        Dataset(spark, folder).read("anomalias"), tariff
    )


def savings_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate savings by tariff and repair capacity for each zone with excess consumption."""
    data = Dataset(spark, folder)
    return finance.savings_scenarios(*data.read_all("anomalias", "scenarios"))


def repair_priority(
    spark: SparkSession, folder: str, target_pct: float = 80.0
) -> DataFrame:
    """Select the fewest zones whose repair would recover `target_pct` of the total excess volume."""
    return finance.prioritize_repairs(
        Dataset(spark, folder).read("anomalias"), target_pct
    )


def repair_payback(
    spark: SparkSession,
    folder: str,
    terms: repairs.RepairAssumptions = repairs.RepairAssumptions(),
    schedule: TariffSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Compute repair cost, savings and return per zone with excess consumption, shortest payback first."""
    source_dfs = Dataset(spark, folder).read_all(
        "anomalias", "consumo", "reportes", "aliases"
    )
    return repairs.repair_payback(*source_dfs, terms, schedule)


def analysis_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the dashboard metrics for each analysis run."""
    return analyses.summarize_analysis_history(Dataset(spark, folder).read("anomalias"))


def risk_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count risk class transitions between consecutive analyses of the same zone."""
    return analyses.count_risk_transitions(Dataset(spark, folder).read("anomalias"))


def persistent_high_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Find zones classified as high risk in three or more consecutive analyses."""
    return analyses.find_high_risk_streaks(Dataset(spark, folder).read("anomalias"))


def reports_after_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Compare risk classes with the fault reports received after each analysis."""
    data = Dataset(spark, folder)
    return faults.count_reports_after_analysis(
        *data.read_all("anomalias", "reportes", "aliases")
    )


def _load_zones_with_report_counts(spark: SparkSession, folder: str) -> DataFrame:
    data = Dataset(spark, folder)
    zones_df = analyses.get_latest_analyses(data.read("anomalias"))
    return materialize(
        analyses.with_report_counts(zones_df, *data.read_all("reportes", "aliases"))
    )
