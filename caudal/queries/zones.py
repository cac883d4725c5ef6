"""Queries on zone keys, census data and the master table."""

from pyspark.sql import DataFrame, SparkSession

from caudal.jobs.master import write_master
from caudal.plans import census, master, zones
from caudal.session import new_scratch_path
from caudal.sources.datasets import Dataset


def zone_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw zone name in the master table's sources to its zone key."""
    areas_df, sources_by_name, aliases_df = _load_sources(spark, folder)
    return zones.build_zone_key_map(
        {"superficie": areas_df, **sources_by_name}, aliases_df
    )


def key_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched keys between the zone reference table and each source."""
    return zones.reconcile_zone_keys(*_load_sources(spark, folder))


def suggest_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a reference zone for each unmatched name, as a candidate for the alias table."""
    return zones.suggest_aliases(*_load_sources(spark, folder))


def resolve_alias_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each alias transitively to its canonical name."""
    return zones.resolve_alias_chains(Dataset(spark, folder).read("aliases"))


def demographic_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the census with its 13 counts expressed as percentages."""
    data = Dataset(spark, folder)
    return census.demographic_rates(*data.read_all("demografico", "aliases"))


def build_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build the zone master table, write it as CSV and read it back."""
    master_table = write_master(
        Dataset(spark, folder), new_scratch_path(spark, "master")
    )
    return master_table.read().select(*master.MASTER_SCHEMA.names)


def master_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing values in the master table that require imputation."""
    return master.find_missing_values(
        master.build_unimputed_master(Dataset(spark, folder))
    )


def per_capita_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by per capita consumption, overall and within each land use."""
    *reference_dfs, consumption_df = Dataset(spark, folder).read_all(
        *master.REFERENCE_TABLES, "consumo"
    )
    billed_totals_df = master.sum_by_raw_zone_name(
        master.build_billing_activity(consumption_df)
    )
    joined_df = master.join_sources(
        master.ZoneReferenceData(*reference_dfs), billed_totals_df
    )
    return master.per_capita_ranking(master.with_ratios(joined_df))


def _load_sources(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Load the zone reference table, the other sources keyed by table name, and the alias table."""
    table_names = ["demografico", "consumo", "reportes"]
    areas_df, aliases_df, *source_dfs = Dataset(spark, folder).read_all(
        "superficie", "aliases", *table_names
    )
    return areas_df, dict(zip(table_names, source_dfs)), aliases_df
