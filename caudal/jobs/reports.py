"""Export chart and city map data as CSV tables in a report folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from caudal.plans.balance import network_efficiency
from caudal.plans.faults import map_cells
from caudal.plans.reservoirs import storage_trend
from caudal.sources.datasets import Dataset
from caudal.sources.exports import CsvExport, export_csv

REPORTS: dict[str, Callable[[Dataset], DataFrame]] = {
    "storage_trend": lambda dataset: storage_trend(dataset.read("reservoir_readings")),
    "network_efficiency": lambda dataset: network_efficiency(
        *dataset.read_all("suministro", "consumo")
    ),
    "map_cells": lambda dataset: map_cells(*dataset.read_all("consumo", "reportes")),
}


def write_report(dataset: Dataset, name: str, folder: str) -> CsvExport:
    """Overwrite the report `name` in `folder`, creating the folder if needed."""
    return export_csv(REPORTS[name](dataset), f"{folder}/{name}")
