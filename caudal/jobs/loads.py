"""Current-state tables that tolerate late, duplicate and out-of-order loads.

A record is only replaced by a newer version with the same key, so merges are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal import schemas
from caudal.operators.versions import get_latest_records
from caudal.plans.analyses import ANALYSIS_VERSION_COLUMNS, get_or_derive_risk
from caudal.plans.faults import REPORT_KEY_COLUMNS, REPORT_VERSION_COLUMNS
from caudal.plans.readings import (
    READING_KEY_COLUMNS,
    READING_VERSION_COLUMNS,
    drop_null_keys,
)
from caudal.sources.keyed_tables import KeyedTable
from caudal.sources.tables import Table


class CurrentReadings:
    """The latest reading for each meter and period, partitioned by period."""

    COLUMNS = [
        "id_toma",
        "periodo",
        "id_lectura",
        "alcaldia",
        "consumo_total",
        "fecha_carga",
    ]

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, schemas.only(schemas.CONSUMPTION, self.COLUMNS), "periodo"
        )

    def merge(self, consumption_df: DataFrame) -> None:
        """Upsert a load of readings. Only the affected partitions are read and rewritten."""
        readings_df = drop_null_keys(consumption_df).select(*self.COLUMNS)
        if self.table.exists():
            existing_df = self.table.read().filter(self.table.touched_by(readings_df))
            readings_df = readings_df.unionByName(existing_df)
        self.table.replace_partitions(
            get_latest_records(
                readings_df, READING_KEY_COLUMNS, READING_VERSION_COLUMNS
            )
        )

    def read(self) -> DataFrame:
        """Return the current readings, including invalid ones."""
        return self.table.read()


class CurrentReports:
    """The most recently loaded version of each fault report."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, schemas.REPORTS, REPORT_KEY_COLUMNS)

    def merge(self, reports_df: DataFrame) -> None:
        """Upsert a load of reports. Only new or changed reports are written."""
        self.table.merge_latest(
            reports_df.select(*self.table.columns), REPORT_VERSION_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the current reports with an `is_open` flag."""
        return self.table.read().withColumn("is_open", F.isnull("fecha_atencion"))


class ZoneStatus:
    """The latest analysis of each zone, so that dashboards don't count a zone once per run."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, schemas.PUBLISHED_ANALYSES, ["alcaldia"])

    def merge(self, analyses_df: DataFrame) -> None:
        """Upsert analyses from one or more runs. Zones absent from the input are left unchanged."""
        classified_df = analyses_df.withColumn(
            "riesgo", get_or_derive_risk(analyses_df)
        ).select(*self.table.columns)
        self.table.merge_latest(classified_df, ANALYSIS_VERSION_COLUMNS)

    def read(self) -> DataFrame:
        """Return one row per zone."""
        return self.table.read()
