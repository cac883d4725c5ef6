"""Client-facing exports: the network overview and the demand forecast."""

import logging
from datetime import date

from caudal.jobs.loads import ZoneStatus
from caudal.plans.finance import DEFAULT_TARIFF, client_view
from caudal.plans.seasons import compute_forecast_errors, forecast_zone_demand
from caudal.session import new_scratch_path
from caudal.sources.datasets import Dataset
from caudal.sources.exports import CsvExport, export_csv

log = logging.getLogger(__name__)


def write_client_view(
    dataset: Dataset, path: str, tariff: float = DEFAULT_TARIFF
) -> CsvExport:
    """Stage each zone's latest analysis and risk, then overwrite the client view at `path`."""
    analyses_df, supply_df, consumption_df = dataset.read_all(
        "anomalias", "suministro", "consumo"
    )
    status = ZoneStatus(dataset.spark, new_scratch_path(dataset.spark, "zone-status"))
    status.merge(analyses_df)
    return export_csv(
        client_view(status.read(), supply_df, consumption_df, tariff), path
    )


def write_forecast(dataset: Dataset, folder: str, cutoff_date: date) -> CsvExport:
    """Overwrite the `forecast` and `errors` exports in `folder` and log the error metrics."""
    forecast_df = forecast_zone_demand(
        *dataset.read_all("consumo", "aliases"), cutoff_date
    )
    export = export_csv(forecast_df, f"{folder}/forecast")
    metrics = (
        export_csv(compute_forecast_errors(export.read()), f"{folder}/errors")
        .read()
        .first()
    )
    log.info(
        "Mean absolute error over %s periods: forecast %s, plain mean %s", *metrics
    )
    return export
