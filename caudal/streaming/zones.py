"""Streaming updates to the master table and zone risk ratings from consumption and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from caudal.jobs.master import IncrementalMaster
from caudal.jobs.scoring import load_models
from caudal.plans.master import MASTER_SCHEMA, build_activity
from caudal.schemas import DOUBLE, INT, LONG, TEXT, schema
from caudal.sources.datasets import Dataset
from caudal.sources.keyed_tables import KeyedTable
from caudal.sources.tables import LoadId
from caudal.streaming.feeds import create_incremental_writer

_RATING_SCHEMA = schema(
    alcaldia=TEXT,
    consumo_total=DOUBLE,
    total_reportes=LONG,
    anomaly_score=DOUBLE,
    cutoff=DOUBLE,
    es_anomalia=INT,
    desviacion_consumo=DOUBLE,
    riesgo=TEXT,
)


class LiveMaster:
    """Maintain the master table, writing only the zones present in each batch."""

    FEEDS = ("consumo", "reportes")

    def __init__(self, data: Dataset, folder: str):
        self.folder = folder
        self.master = IncrementalMaster(data, folder)

    def writer(
        self, consumption_df: DataFrame, reports_df: DataFrame
    ) -> DataStreamWriter:
        """Return an unstarted writer for the consumption and reports streams."""
        return create_incremental_writer(
            build_activity(consumption_df, reports_df), self.folder, self.master.apply
        )

    def read(self) -> DataFrame:
        """Return the master table as of the last batch."""
        return self.master.read().select(*MASTER_SCHEMA.names)


class LiveRisk:
    """Maintain each zone's risk rating for one year, using saved models without retraining.

    Each batch changes the means used to impute missing values, so zones with imputed values are
    rescored along with the zones in the batch.
    """

    FEEDS = ("consumo", "reportes")

    def __init__(self, data: Dataset, folder: str, models_path: str, year: int):
        self.folder = folder
        self.year = year
        self.models = load_models(data.spark, models_path)
        self.master = IncrementalMaster(data, folder)
        self.ratings = KeyedTable(
            data.spark, f"{folder}/ratings", _RATING_SCHEMA, ["alcaldia"]
        )

    def writer(
        self, consumption_df: DataFrame, reports_df: DataFrame
    ) -> DataStreamWriter:
        """Return an unstarted writer for the consumption and reports streams."""
        return create_incremental_writer(
            build_activity(consumption_df, reports_df, self.year),
            self.folder,
            self._take_in,
        )

    def read(self) -> DataFrame:
        """Return the ratings as of the last batch."""
        return self.ratings.read()

    def _take_in(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self.master.apply(batch_df, load_id)
        write_ratings = (
            self.ratings.replace
            if self.master.was_derived_anew()
            else self.ratings.upsert
        )
        write_ratings(self.models.rate(self.master.read_moved()), load_id)
