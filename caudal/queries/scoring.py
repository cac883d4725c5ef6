"""Queries for zone segmentation, outlier detection and risk scoring."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from caudal.jobs.master import write_master
from caudal.jobs.publish import publish, published_table
from caudal.jobs.refresh import Refresh
from caudal.jobs.scoring import load_models, score_master, train_models
from caudal.models.kmeans import fit_kmeans_range, fit_kmeans
from caudal.models.outliers import detect_outliers
from caudal.models.pca import fit_pca
from caudal.models.scaling import ScaledFeatures
from caudal.plans import diagnostics, scoring
from caudal.plans.finance import DEFAULT_TARIFF
from caudal.plans.master import MASTER_SCHEMA, build_master_table
from caudal.session import run_concurrently, new_scratch_path
from caudal.sources.datasets import Dataset
from caudal.sources.tables import Table


def score_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's segment, outlier label, expected consumption and risk class.

    Writes the master table and reads it back for scoring. The results are written along with
    the elbow curve, principal components and detection confidence.
    """
    output_dir = new_scratch_path(spark, "scoring")
    master_table = write_master(Dataset(spark, folder), f"{output_dir}/master")
    results_table = score_master(spark, master_table.path, output_dir).results
    return results_table.read().select(*MASTER_SCHEMA.names, *scoring.SCORING_COLUMNS)


def publish_anomalies(
    spark: SparkSession,
    folder: str,
    run_time: datetime = datetime(2026, 7, 1, 3, tzinfo=UTC),
) -> DataFrame:
    """Overwrite a working copy of the dashboard table with newly scored zones and return it."""
    data = Dataset(spark, folder)
    table = published_table(spark, new_scratch_path(spark, "anomalias"))
    scored_df, _ = run_concurrently(
        spark,
        lambda: scoring.score_zone_risk(
            scoring.standardize_zone_features(build_master_table(data))
        ),
        lambda: Table(spark, table.path).replace(data.read("anomalias")),
    )
    publish(scored_df, table, run_time)
    return table.read()


def refresh_all(
    spark: SparkSession, folder: str, tariff: float = DEFAULT_TARIFF
) -> DataFrame:
    """Return dashboard metrics from a full refresh that is stopped after the master step and resumed."""
    data = Dataset(spark, folder)
    output_dir = new_scratch_path(spark, "refresh")
    Refresh(data, output_dir).run(until="master")
    resumed_refresh = Refresh(data, output_dir)
    resumed_refresh.run()
    return resumed_refresh.figures(tariff)


def score_with_saved_models(
    spark: SparkSession, folder: str, train_year: int = 2024, score_year: int = 2025
) -> DataFrame:
    """Train and save models on `train_year`, then reload them to score zones for `score_year`."""
    data = Dataset(spark, folder)
    model_path = new_scratch_path(spark, "models")
    master_df, _ = run_concurrently(
        spark,
        lambda: build_master_table(data, score_year),
        lambda: train_models(build_master_table(data, train_year), model_path),
    )
    scored_df = load_models(spark, model_path).rate(master_df)
    return scored_df.select(
        "alcaldia",
        *scoring.ZONE_FEATURES,
        "cluster_kmeans",
        "anomaly_score",
        "cutoff",
        "es_anomalia",
        "desviacion_consumo",
        "riesgo",
    )


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three standardized features for each zone."""
    scaled = _load_zone_features(spark, folder)
    return scaled.rows.select(scaled.key, *scaled.features)


def kmeans_segments(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Segment zones with k-means on per capita consumption, density and fault report count."""
    scaled = _load_zone_features(spark, folder)
    return diagnostics.get_segment_members(scaled, fit_kmeans(scaled, k))


def elbow_curve(spark: SparkSession, folder: str, max_k: int = 10) -> DataFrame:
    """Compute the k-means inertia for each k from 1 to `max_k`."""
    scaled = _load_zone_features(spark, folder)
    return diagnostics.elbow_curve(
        scaled, fit_kmeans_range(scaled, range(1, max_k + 1))
    )


def segment_profiles(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Profile each segment in the original feature units, with a measure of cluster separation."""
    scaled = _load_zone_features(spark, folder)
    return diagnostics.profile_segments(scaled, fit_kmeans(scaled, k))


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each zone onto the first two principal components and include its segment."""
    scaled = _load_zone_features(spark, folder)
    models = run_concurrently(
        spark, lambda: fit_pca(scaled), lambda: fit_kmeans(scaled)
    )
    return diagnostics.compute_pca_projection(scaled, *models)


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature loadings and explained variance of each principal component."""
    scaled = _load_zone_features(spark, folder)
    return diagnostics.get_pca_loadings(scaled, fit_pca(scaled))


def isolation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's isolation score and flag the top 20% as anomalous."""
    scaled = _load_zone_features(spark, folder)
    scored_df = detect_outliers(scaled).rows
    return scored_df.select(
        scaled.key, *scaled.features, "anomaly_score", "es_anomalia"
    )


def contamination_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare alerts and detection confidence across several contamination rates."""
    return diagnostics.contamination_sweep(_load_zone_features(spark, folder))


def explain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feature contributions to each flagged zone's anomaly score."""
    return diagnostics.explain_anomalies(_load_zone_features(spark, folder))


def _load_zone_features(spark: SparkSession, folder: str) -> ScaledFeatures:
    return scoring.standardize_zone_features(build_master_table(Dataset(spark, folder)))
