"""Publish scored zones to the dashboard table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal import schemas
from caudal.functions.risk import is_outlier
from caudal.functions.times import run_timestamp
from caudal.operators.ordering import with_ranks
from caudal.operators.quality import enforce_rules
from caudal.plans.administration import ANALYSIS_KEY_RULES
from caudal.sources.tables import LoadId, Table


def published_table(spark: SparkSession, path: str) -> Table:
    """Return the dashboard table, which is empty until the first publish."""
    return Table(spark, path, schemas.PUBLISHED_ANALYSES)


def publish(
    results_df: DataFrame,
    table: Table,
    run_time: datetime | None = None,
    load_id: LoadId | None = None,
) -> None:
    """Validate key constraints, then overwrite the table with all results, including normal zones.

    Ids are assigned in zone name order, so they are deterministic for a given run.
    """
    analyses_df = results_df.select(
        "alcaldia",
        F.bround("poblacion").alias("poblacion"),
        "consumo_total",
        "desviacion_consumo",
        is_outlier().alias("es_anomalia"),
        "riesgo",
        run_timestamp(run_time).alias("fecha_analisis"),
    )
    numbered_df = with_ranks(analyses_df, ["alcaldia"], "id")
    enforce_rules(numbered_df, ANALYSIS_KEY_RULES)
    table.replace(numbered_df, load_id)
