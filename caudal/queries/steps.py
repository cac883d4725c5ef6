"""Queries that run individual job steps so their output can be inspected in isolation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal import schemas
from caudal.functions import numbers
from caudal.functions.text import normalize_name, slug
from caudal.models.outliers import CONTAMINATION, detect_outliers
from caudal.operators.versions import get_new_records
from caudal.plans import (
    analyses,
    census,
    diagnostics,
    expectation,
    leads,
    master,
    reservoirs,
)
from caudal.plans.finance import DEFAULT_TARIFF
from caudal.plans.scoring import ZONE_FEATURES, standardize_zone_features
from caudal.queries.leads import INTAKE_TIME
from caudal.session import new_scratch_path
from caudal.sources.datasets import Dataset
from caudal.sources.exports import export_csv


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored analyses with the table's declared schema."""
    return Dataset(spark, folder).read("anomalias").select(*schemas.ANALYSES.names)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the leads through a CSV export, preserving quotes, newlines and empty strings."""
    leads_df = Dataset(spark, folder).read("leads").select(*schemas.LEADS.names)
    return export_csv(leads_df, new_scratch_path(spark, "export")).read()


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw zone name in the consumption records with its normalized form."""
    names_df = Dataset(spark, folder).read("consumo").select("alcaldia").distinct()
    return names_df.withColumn("normalized", normalize_name("alcaldia"))


def clean_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return all census rows with zone names resolved to zone keys."""
    data = Dataset(spark, folder)
    census_df = census.clean_census(*data.read_all("demografico", "aliases"))
    return census_df.select(*schemas.CENSUS.names)


def master_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the four sources for each reference zone, without ratios or imputation."""
    return _build_unimputed_master(spark, folder).drop(
        "consumo_per_capita", "densidad_poblacional"
    )


def per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's per capita consumption, or null where it can't be computed."""
    master_df = _build_unimputed_master(spark, folder)
    return master_df.select(
        "alcaldia", "consumo_total", "poblacion", "consumo_per_capita"
    )


def population_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's population per square kilometre, or null where it can't be computed."""
    master_df = _build_unimputed_master(spark, folder)
    return master_df.select(
        "alcaldia", "poblacion", "superficie_km2", "densidad_poblacional"
    )


def fill_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Impute all missing measures in the master table with 0."""
    return master.impute_missing_values(
        _build_unimputed_master(spark, folder), zero_filled=master.MEASURE_COLUMNS
    )


def fill_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Impute all missing measures in the master table, including report counts, with the column mean."""
    return master.impute_missing_values(
        _build_unimputed_master(spark, folder), zero_filled=[]
    )


def feature_select(spark: SparkSession, folder: str) -> DataFrame:
    """Select the three unscaled model features for each zone."""
    feature_cols = [F.col(name).cast("double") for name in ZONE_FEATURES.values()]
    return _build_imputed_master(spark, folder).select("alcaldia", *feature_cols)


def anomaly_flag(
    spark: SparkSession, folder: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return each zone's isolation score, the score threshold and the resulting anomaly flag."""
    outliers = detect_outliers(
        standardize_zone_features(_build_imputed_master(spark, folder)), contamination
    )
    cutoff = F.lit(outliers.cutoff).cast("double").alias("cutoff")
    return outliers.rows.select("alcaldia", "anomaly_score", cutoff, "es_anomalia")


def consumption_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute actual minus expected consumption for each zone."""
    predictions_df = expectation.predict_consumption(
        _build_imputed_master(spark, folder)
    )
    return predictions_df.select("alcaldia", "desviacion_consumo")


def report_median(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of zones in the master table and their exact median fault report count."""
    master_df = _build_imputed_master(spark, folder)
    median = diagnostics.compute_median_report_count(master_df)
    return master_df.agg(F.count("*").alias("zones"), median.alias("median_reports"))


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all stored analyses and those flagged as anomalous."""
    return analyses.record_counts(Dataset(spark, folder).read("anomalias"))


def lead_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count new leads and total leads."""
    return leads.count_leads(Dataset(spark, folder).read("leads"))


def total_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signed sum of all stored deviations and the sum of the positive ones."""
    return (
        Dataset(spark, folder)
        .read("anomalias")
        .agg(
            analyses.sum_deviations().alias("m3_totales"),
            analyses.sum_excess_volume().alias("m3_exceso"),
        )
    )


def critical_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored analyses classified as high risk."""
    analyses_df = Dataset(spark, folder).read("anomalias")
    return analyses_df.agg(
        analyses.count_critical_alerts(analyses_df).alias("alertas_criticas")
    )


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the form that would be inserted for each id not already in the leads table."""
    leads_df, forms_df = Dataset(spark, folder).read_all("leads", "lead_forms")
    new_forms_df = get_new_records(
        leads_df, leads.filter_complete_forms(forms_df), ["id"], ["id_envio"]
    )
    return new_forms_df.select("id", "id_envio")


def local_timestamp(
    spark: SparkSession, folder: str, run_time: datetime = INTAKE_TIME
) -> DataFrame:
    """Return each form's UTC receipt timestamp and its local registration timestamp."""
    registered_at = leads.registration_time("recibido_utc", run_time).alias(
        "fecha_registro"
    )
    return (
        Dataset(spark, folder)
        .read("lead_forms")
        .select("id_envio", "recibido_utc", registered_at)
    )


def status_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each lead's status to a slug."""
    leads_df = Dataset(spark, folder).read("leads")
    return leads_df.select("id", "status", slug("status").alias("status_slug"))


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Round each analysis's consumption and deviation for display."""
    audit_df = analyses.build_audit_table(Dataset(spark, folder).read("anomalias"))
    return audit_df.select("id", "consumo_real", "desviacion")


def format_money(
    spark: SparkSession, folder: str, tariff: float = DEFAULT_TARIFF
) -> DataFrame:
    """Price each analysis's deviation at the given tariff and format it as currency."""
    formatted_cost = numbers.format_money(F.col("desviacion_consumo") * tariff)
    return (
        Dataset(spark, folder)
        .read("anomalias")
        .select("id", formatted_cost.alias("impacto_texto"))
    )


def format_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Format the storage level of each valid reservoir reading as a percentage."""
    valid_df = reservoirs.filter_valid_levels(
        Dataset(spark, folder).read("reservoir_readings")
    )
    return valid_df.select(
        "id",
        numbers.format_percent(reservoirs.storage_level_pct(), 1).alias("level_text"),
    )


def _build_unimputed_master(spark: SparkSession, folder: str) -> DataFrame:
    return master.build_unimputed_master(Dataset(spark, folder))


def _build_imputed_master(spark: SparkSession, folder: str) -> DataFrame:
    return master.build_master_table(Dataset(spark, folder))
