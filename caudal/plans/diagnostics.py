"""Diagnostic tables for explaining and validating the zone models."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.numbers import format_percent, percent
from caudal.functions.risk import is_outlier
from caudal.models.forest import fit_forest
from caudal.models.kmeans import KMeansModel
from caudal.models.outliers import CONTAMINATION, detect_outliers, score_cutoffs
from caudal.models.pca import PrincipalComponents
from caudal.models.scaling import ScaledFeatures
from caudal.operators.quantiles import median
from caudal.plans.expectation import fit_consumption_model, with_deviation
from caudal.session import run_concurrently, materialize, create_small_df


def get_segment_members(scaled: ScaledFeatures, kmeans: KMeansModel) -> DataFrame:
    """Return each zone's standardized features, cluster and squared distance to the centroid."""
    labelled = scaled.rows.select(
        scaled.key, *scaled.features, kmeans.label().alias("cluster_kmeans")
    )
    return labelled.withColumn(
        "sq_distance", kmeans.sq_distance(F.col("cluster_kmeans"))
    )


def profile_segments(scaled: ScaledFeatures, kmeans: KMeansModel) -> DataFrame:
    """Summarize each cluster in the original units, with its mean silhouette score."""
    return (
        scaled.rows.withColumn("cluster_kmeans", kmeans.label())
        .groupBy("cluster_kmeans")
        .agg(
            F.count("*").alias("zones"),
            F.sum("poblacion").alias("poblacion"),
            F.sum("consumo_total").alias("consumo_total"),
            *[
                F.avg(scale.source).alias(_feature_column_name("mean", scale.name))
                for scale in scaled.scales
            ],
            F.avg(kmeans.silhouette(F.col("cluster_kmeans"))).alias("silhouette"),
        )
    )


def elbow_curve(
    scaled: ScaledFeatures, models_by_k: Mapping[int, KMeansModel]
) -> DataFrame:
    """Return the k-means inertia for each number of clusters."""
    rows = [
        (k, scaled.count, kmeans.inertia) for k, kmeans in sorted(models_by_k.items())
    ]
    return create_small_df(
        scaled.rows.sparkSession, rows, "k int, zones bigint, inertia double"
    )


def compute_pca_projection(
    scaled: ScaledFeatures, components: PrincipalComponents, kmeans: KMeansModel
) -> DataFrame:
    """Project each zone onto the first two principal components and add its cluster label."""
    return scaled.rows.select(
        scaled.key,
        components.coordinate(0).alias("pc1"),
        components.coordinate(1).alias("pc2"),
        kmeans.label().alias("cluster_kmeans"),
    )


def get_pca_loadings(
    scaled: ScaledFeatures, components: PrincipalComponents
) -> DataFrame:
    """Return each component's explained variance, explained variance ratio and feature loadings."""
    total_variance = sum(components.variances)
    rows = [
        (
            component,
            variance,
            variance / total_variance if total_variance else None,
            *loadings,
        )
        for component, (variance, loadings) in enumerate(
            zip(components.variances, components.loadings), start=1
        )
    ]
    double_cols = ["explained_variance", "explained_share"]
    double_cols += [
        _feature_column_name("load", feature) for feature in scaled.features
    ]
    schema = ", ".join(["component int", *(f"{name} double" for name in double_cols)])
    return create_small_df(
        scaled.rows.sparkSession, rows if scaled.count else [], schema
    )


def compute_median_report_count(
    zones: DataFrame, row_count: int | None = None
) -> Column:
    """Return the exact median of `total_reportes` over all zones, flagged or not, as a literal."""
    return F.lit(median(zones, "total_reportes", row_count)).cast("double")


def compute_detection_confidence(
    zones: DataFrame, is_flagged: Column, row_count: int | None = None
) -> DataFrame:
    """Return one row with the percentage of flagged zones above the median fault report count."""
    median_reports = compute_median_report_count(zones, row_count)
    counts = zones.agg(
        F.count("*").alias("zones"),
        median_reports.alias("median_reports"),
        F.count_if(is_flagged).alias("anomalies"),
        F.count_if(is_flagged & (F.col("total_reportes") > median_reports)).alias(
            "corroborated"
        ),
    )
    confidence = _confidence_pct("anomalies")
    return counts.withColumns(
        {"confidence_pct": confidence, "confidence_text": format_percent(confidence, 2)}
    )


def corroborated(zones: DataFrame, is_flagged: Column) -> DataFrame:
    """Return the flagged zones whose fault report count is above the median."""
    with_median = zones.withColumn("median_reports", compute_median_report_count(zones))
    return with_median.filter(
        is_flagged & (F.col("total_reportes") > F.col("median_reports"))
    )


def contamination_sweep(
    scaled: ScaledFeatures,
    percentages: Sequence[int] = (5, 10, 15, 20, 25, 30),
    seed: int = 42,
) -> DataFrame:
    """Compute alert counts and detection confidence for each contamination percentage.

    The zones are scored once, and all percentages are evaluated in the same passes over the scores.
    """
    forest, linear_model, median_reports = run_concurrently(
        scaled.rows.sparkSession,
        lambda: fit_forest(scaled, seed=seed),
        lambda: fit_consumption_model(scaled.rows),
        lambda: compute_median_report_count(scaled.rows, scaled.count),
    )
    scored = materialize(
        with_deviation(scaled.rows, linear_model.prediction()).select(
            forest.score().alias("anomaly_score"),
            (F.col("total_reportes") > median_reports).alias("reported"),
            (F.col("desviacion_consumo") > 0).alias("in_excess"),
        )
    )
    cutoffs = score_cutoffs(
        scored, [percentage / 100 for percentage in percentages], scaled.count
    )

    def build_metrics(percentage: int, cutoff: float | None) -> Column:
        is_flagged = F.col("anomaly_score") > F.lit(cutoff)
        return F.struct(
            F.lit(percentage).alias("contamination_pct"),
            F.count("*").alias("zones"),
            median_reports.alias("median_reports"),
            F.lit(cutoff).cast("double").alias("cutoff"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_flagged & F.col("reported")).alias("corroborated"),
            F.count_if(is_flagged & F.col("in_excess")).alias("high_risk"),
        )

    aggregated = scored.agg(
        F.array(*map(build_metrics, percentages, cutoffs)).alias("outcomes")
    )
    metrics = aggregated.select(F.inline("outcomes"))
    return metrics.withColumn("confidence_pct", _confidence_pct("flagged"))


def explain_anomalies(
    scaled: ScaledFeatures, contamination: float = CONTAMINATION, seed: int = 42
) -> DataFrame:
    """Return feature contributions to the anomaly score, one row per flagged zone and feature.

    The baseline is a point with the median of each feature, whose score is `typical_score`.
    A zone's contributions sum to its score minus the baseline score.
    `importance` ranks the features by contribution; an inspector should check rank 1 first.
    """
    outliers, *baseline = run_concurrently(
        scaled.rows.sparkSession,
        lambda: detect_outliers(scaled, contamination, seed),
        *[
            partial(median, scaled.rows, feature, scaled.count)
            for feature in scaled.features
        ],
    )
    baseline = [value or 0.0 for value in baseline]
    feature_structs = [
        F.struct(
            F.col("contributions")[i].alias("contribution"),
            F.lit(scale.source).alias("feature"),
            F.col(scale.source).cast("double").alias("value"),
            F.lit(scale.mean + baseline[i] * scale.deviation).alias("typical_value"),
            F.col(scale.name).alias("z_score"),
        )
        for i, scale in enumerate(scaled.scales)
    ]
    baseline_score = float(outliers.forest.score_points(np.array([baseline]))[0])
    return (
        outliers.rows.filter(is_outlier())
        .withColumn("contributions", outliers.forest.contributions(baseline))
        .select(
            scaled.key,
            "anomaly_score",
            F.posexplode(F.sort_array(F.array(*feature_structs), asc=False)),
        )
        .select(
            scaled.key,
            "col.feature",
            "col.value",
            "col.typical_value",
            "col.z_score",
            "col.contribution",
            percent("col.contribution", F.col("anomaly_score") - baseline_score).alias(
                "share_pct"
            ),
            (F.col("pos") + 1).alias("importance"),
            "anomaly_score",
            F.lit(baseline_score).alias("typical_score"),
        )
    )


def _confidence_pct(flagged_count_col: str) -> Column:
    return F.coalesce(percent("corroborated", flagged_count_col), F.lit(0.0))


def _feature_column_name(prefix: str, feature: str) -> str:
    return f"{prefix}_{feature.removeprefix('z_')}"
