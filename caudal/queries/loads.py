"""Incremental loads that replay a dataset's history as two batches, split at a cutover time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.times import wall_time_literal
from caudal.jobs.loads import CurrentReadings, CurrentReports, ZoneStatus
from caudal.jobs.master import IncrementalMaster
from caudal.plans.master import build_activity
from caudal.session import new_scratch_path
from caudal.sources.datasets import Dataset
from caudal.sources.tables import LoadId

CUT_OVER = datetime(2025, 7, 1)


def upsert_consumption(
    spark: SparkSession, folder: str, cut: datetime = CUT_OVER
) -> DataFrame:
    """Upsert both batches in order, retry the later one, and return the current readings."""
    earlier_df, later_df = _split_by_time(
        Dataset(spark, folder).read("consumo"), "fecha_carga", cut
    )
    readings = CurrentReadings(spark, new_scratch_path(spark, "readings"))
    for batch_df in (earlier_df, later_df, later_df):
        readings.merge(batch_df)
    return readings.read()


def upsert_reports(
    spark: SparkSession, folder: str, cut: datetime = CUT_OVER
) -> DataFrame:
    """Upsert the later batch, backfill the earlier one, and return the current fault reports."""
    earlier_df, later_df = _split_by_time(
        Dataset(spark, folder).read("reportes"), "fecha_carga", cut
    )
    reports = CurrentReports(spark, new_scratch_path(spark, "reports"))
    for batch_df in (later_df, earlier_df):
        reports.merge(batch_df)
    return reports.read().drop("este_m", "norte_m", "descripcion")


def upsert_zone_status(
    spark: SparkSession, folder: str, cut: datetime = CUT_OVER
) -> DataFrame:
    """Upsert both batches of analysis runs in order and return the current row for each zone."""
    status = ZoneStatus(spark, new_scratch_path(spark, "zone-status"))
    for batch_df in _split_by_time(
        Dataset(spark, folder).read("anomalias"), "fecha_analisis", cut
    ):
        status.merge(batch_df)
    return status.read().select(
        "alcaldia",
        "id",
        "consumo_total",
        "desviacion_consumo",
        "es_anomalia",
        "riesgo",
        "fecha_analisis",
    )


def incremental_master(
    spark: SparkSession, folder: str, cut: datetime = CUT_OVER
) -> DataFrame:
    """Build the master table from the earlier batch, then apply the later batch incrementally."""
    data = Dataset(spark, folder)
    master = IncrementalMaster(data, new_scratch_path(spark, "master"))
    consumption_batches = _split_by_time(data.read("consumo"), "fecha_carga", cut)
    report_batches = _split_by_time(data.read("reportes"), "fecha_carga", cut)
    for label, consumption_df, reports_df in zip(
        ("before", "from"), consumption_batches, report_batches
    ):
        master.apply(
            build_activity(consumption_df, reports_df),
            LoadId(f"{label} {cut.isoformat()}"),
        )
    return master.read()


def _split_by_time(
    rows: DataFrame, timestamp_col: str, cut: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before `cut` (including null timestamps) and those at or after it."""
    is_later = F.col(timestamp_col) >= wall_time_literal(cut)
    return rows.filter(F.isnull(timestamp_col) | ~is_later), rows.filter(is_later)
