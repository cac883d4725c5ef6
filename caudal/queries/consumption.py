"""Queries on billed water consumption, from meter level to network level."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caudal.jobs import validation
from caudal.jobs.client import write_forecast
from caudal.plans import meters, readings, repairs, seasons
from caudal.plans.tariffs import DEFAULT_SCHEDULE, TariffSchedule, bill_readings
from caudal.session import new_scratch_path
from caudal.sources.datasets import Dataset


def validate_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Validate consumption records and return the quarantined rows with their rejection reason."""
    path = new_scratch_path(spark, "validation")
    result = validation.validate_consumption(Dataset(spark, folder), path)
    return result.quarantined.select("id_lectura", "alcaldia", "reason", "copies")


def consumption_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all consumption records by zone key."""
    data = Dataset(spark, folder)
    return readings.aggregate_consumption_by_zone(*data.read_all("consumo", "aliases"))


def consumption_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up billed volume by land use and period, with subtotals and shares of the total."""
    data = Dataset(spark, folder)
    return readings.roll_up_consumption(
        *data.read_all("consumo", "superficie", "aliases")
    )


def approx_consumption_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate consumption quantiles by period and usage type."""
    return readings.compute_consumption_quantiles(
        Dataset(spark, folder).read("consumo")
    )


def approx_active_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of meters with consumption, per zone and overall."""
    data = Dataset(spark, folder)
    return readings.count_active_meters(*data.read_all("consumo", "aliases"))


def approx_anomaly_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the anomaly score threshold that flags the top 20% of each period's readings."""
    return meters.compute_anomaly_thresholds(Dataset(spark, folder).read("consumo"))


def meter_spikes(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Detect readings that spike above the meter's recent consumption."""
    return meters.meter_spikes(Dataset(spark, folder).read("consumo"), factor)


def meter_zero_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find meters with zero consumption for three or more consecutive periods."""
    return meters.find_zero_runs(Dataset(spark, folder).read("consumo"))


def meter_drops(spark: SparkSession, folder: str, share: float = 0.25) -> DataFrame:
    """Detect meters with a sustained drop to a nonzero level below `share` of their baseline."""
    return meters.detect_meter_drops(Dataset(spark, folder).read("consumo"), share)


def segment_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Segment meters by consumption volume and variability."""
    return meters.segment_meters(Dataset(spark, folder).read("consumo"))


def score_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the isolation score and outlier label for each meter."""
    return meters.score_meters(Dataset(spark, folder).read("consumo"))


def block_tariff_billing(
    spark: SparkSession, folder: str, schedule: TariffSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Bill each meter and period using the increasing block tariff for its usage type."""
    return bill_readings(Dataset(spark, folder).read("consumo"), schedule)


def inspection_worklist(
    spark: SparkSession, folder: str, schedule: TariffSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Rank the meters to inspect in each zone, with the volume and revenue at risk."""
    source_dfs = Dataset(spark, folder).read_all("consumo", "aliases")
    return repairs.build_inspection_worklist(*source_dfs, schedule)


def estimate_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each meter's consumption for periods without a valid reading."""
    return seasons.estimate_missing_readings(Dataset(spark, folder).read("consumo"))


def forecast_zone_demand(
    spark: SparkSession, folder: str, cut_off: date = date(2025, 7, 1)
) -> DataFrame:
    """Return forecast and actual billed volume per zone for the three periods from `cut_off`."""
    return write_forecast(
        Dataset(spark, folder), new_scratch_path(spark, "forecast"), cut_off
    ).read()
