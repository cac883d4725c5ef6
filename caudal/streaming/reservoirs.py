"""Streaming reservoir levels, with support for out-of-order readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from caudal.plans.reservoirs import get_latest_and_lowest_levels
from caudal.schemas import DOUBLE, LONG, TIMESTAMP_NTZ, schema
from caudal.sources.datasets import Dataset
from caudal.sources.keyed_tables import KeyedTable
from caudal.streaming.feeds import create_incremental_writer

LEVELS_SCHEMA = schema(
    reservoir_id=LONG,
    latest_ts=TIMESTAMP_NTZ,
    latest_pct=DOUBLE,
    lowest_ts=TIMESTAMP_NTZ,
    lowest_pct=DOUBLE,
)


class ReservoirLevels:
    """Track each reservoir's latest and lowest levels, with one state row per reservoir."""

    FEEDS = ("reservoir_readings",)

    def __init__(self, data: Dataset, folder: str):
        self.folder = folder
        self.levels = KeyedTable(
            data.spark, f"{folder}/levels", LEVELS_SCHEMA, ["reservoir_id"]
        )

    def writer(self, readings_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer for the readings stream."""
        return create_incremental_writer(
            get_latest_and_lowest_levels(readings_df), self.folder, self.levels.upsert
        )

    def read(self) -> DataFrame:
        """Return the levels as of the last batch."""
        return self.levels.read()
