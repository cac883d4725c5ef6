"""Queries on the water network: reservoirs, supply, losses and faults."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from caudal.jobs.reports import write_report
from caudal.plans import balance, causes, faults, repairs, reservoirs
from caudal.plans.master import REFERENCE_TABLES, ZoneReferenceData
from caudal.session import new_scratch_path
from caudal.sources.datasets import Dataset


def storage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored volume as a percentage of capacity at each year's March/April cutoff."""
    return _write_and_read_report(spark, folder, "storage_trend")


def critical_point(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest and latest annual cutoff levels for each reservoir."""
    return reservoirs.find_lowest_cutoff_levels(
        Dataset(spark, folder).read("reservoir_readings")
    )


def reservoir_outlook(
    spark: SparkSession, folder: str, floor_pct: float = 20.0
) -> DataFrame:
    """Estimate each reservoir's trend and the years until its level reaches `floor_pct`."""
    readings_df = Dataset(spark, folder).read("reservoir_readings")
    return reservoirs.forecast_reservoir_levels(readings_df, floor_pct)


def network_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Break down total supply into billed and unaccounted-for water."""
    return _write_and_read_report(spark, folder, "network_efficiency")


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source type's share of the supplied volume per period."""
    return balance.compute_supply_mix(Dataset(spark, folder).read("suministro"))


def zone_water_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare supplied and billed volume by zone and period."""
    data = Dataset(spark, folder)
    return balance.zone_water_balance(
        *data.read_all("suministro", "consumo", "aliases")
    )


def loss_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trend in each zone's water loss rate and flag those that are clearly worsening."""
    return balance.compute_loss_trend(zone_water_balance(spark, folder))


def leak_or_theft(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each zone with water losses by likely cause: leaks or unauthorized extraction."""
    source_dfs = Dataset(spark, folder).read_all(
        *REFERENCE_TABLES, "suministro", "consumo", "reportes"
    )
    *reference_dfs, supply_df, consumption_df, reports_df = source_dfs
    return causes.classify_loss_cause(
        ZoneReferenceData(*reference_dfs), supply_df, consumption_df, reports_df
    )


def reports_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Count fault report rows, distinct reports and leaks by zone key."""
    data = Dataset(spark, folder)
    return faults.count_reports_by_zone(*data.read_all("reportes", "aliases"))


def repair_times(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each zone's open report count and the repair times of its resolved reports."""
    return faults.summarize_repair_times(
        *Dataset(spark, folder).read_all("reportes", "aliases")
    )


def failed_repairs(
    spark: SparkSession,
    folder: str,
    radius_m: float = 100,
    within: timedelta = timedelta(days=30),
) -> DataFrame:
    """Find repairs that may have failed, based on a later report of the same fault type nearby."""
    return repairs.find_failed_repairs(
        Dataset(spark, folder).read("reportes"), radius_m, within
    )


def report_incidents(
    spark: SparkSession,
    folder: str,
    radius_m: float = 100,
    gap: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Group fault reports into incidents by location and time."""
    return faults.group_reports_into_incidents(
        Dataset(spark, folder).read("reportes"), radius_m, gap
    )


def spikes_near_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Match each meter spike to fault reports that are close in location and time."""
    data = Dataset(spark, folder)
    return faults.match_spikes_to_reports(*data.read_all("consumo", "reportes"))


def map_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Build the map layer of billed volume and fault reports per square-kilometre grid cell."""
    return _write_and_read_report(spark, folder, "map_cells")


def _write_and_read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return write_report(
        Dataset(spark, folder), name, new_scratch_path(spark, "reports")
    ).read()
