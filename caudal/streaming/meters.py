"""Streaming leak alerts from meter readings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caudal.functions.numbers import is_positive
from caudal.operators.joins import lookup_join
from caudal.plans.meters import compute_meter_baselines
from caudal.schemas import DATE, DOUBLE, LONG, schema
from caudal.sources.datasets import Dataset
from caudal.sources.tables import Table
from caudal.streaming.feeds import create_checkpointed_writer, first_seen

ALERT_SCHEMA = schema(
    id_lectura=LONG,
    id_toma=LONG,
    periodo=DATE,
    consumo_total=DOUBLE,
    baseline_m3=DOUBLE,
)


class MeterAlerts:
    """Emit one alert per record above `factor` times its baseline, from period `since` onward.

    Baselines are computed from the dataset's earlier periods and persisted on the first run, so
    restarts reuse them. Corrections are evaluated independently and never retract an alert.
    """

    FEEDS = ("consumo",)

    def __init__(self, data: Dataset, folder: str, since: date, factor: float = 2.0):
        self.data = data
        self.folder = folder
        self.since = since
        self.factor = factor
        self.baselines = Table(data.spark, f"{folder}/baselines")
        self.alerts_path = f"{folder}/alerts"

    def writer(self, consumption_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer for the consumption stream. Only alerts are kept in state."""
        history_df = self.data.read("consumo")
        if not self.baselines.exists():
            self.baselines.replace(compute_meter_baselines(history_df, self.since))
        recent_df = consumption_df.filter(
            (F.col("periodo") >= self.since) & is_positive("consumo_total")
        )
        readings_df = recent_df.select(
            "id_lectura", "id_toma", "periodo", "consumo_total"
        )
        alerts_df = (
            lookup_join(
                readings_df,
                self.baselines.read(),
                ["id_toma"],
                "inner",
                keys_like=history_df,
            )
            .filter(F.col("consumo_total") > F.col("baseline_m3") * self.factor)
            .select(*ALERT_SCHEMA.names)
            .transform(first_seen)
        )
        return (
            create_checkpointed_writer(alerts_df, self.folder)
            .format("parquet")
            .option("path", self.alerts_path)
        )

    def read(self) -> DataFrame:
        """Return the alerts from all committed batches."""
        return self.data.spark.read.schema(ALERT_SCHEMA).parquet(self.alerts_path)
