"""Zone scoring: segmentation, outlier detection, expected consumption and risk classification."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.columns import quoted
from caudal.functions.risk import is_outlier, outlier_label, classify_risk
from caudal.models.forest import IsolationForest
from caudal.models.kmeans import KMeansModel, fit_kmeans_range
from caudal.models.outliers import CONTAMINATION, detect_outliers
from caudal.models.regression import LinearModel
from caudal.models.scaling import (
    ScaledFeatures,
    FeatureScale,
    apply_scales,
    standardize,
)
from caudal.plans.expectation import (
    PREDICTION_COLUMNS,
    fit_consumption_model,
    with_deviation,
)
from caudal.session import run_concurrently

# Maps each standardized feature column to its source column.
ZONE_FEATURES = {
    "z_per_capita": "consumo_per_capita",
    "z_density": "densidad_poblacional",
    "z_reports": "total_reportes",
}

# Columns that scoring adds to the master table.
SCORING_COLUMNS = [
    "cluster_kmeans",
    "anomaly_score",
    "es_anomalia",
    *PREDICTION_COLUMNS,
    "riesgo",
]


@dataclass(frozen=True)
class ScoringConfig:
    """Hyperparameters and thresholds for zone scoring.

    K-means fits `segments` clusters and keeps the best of `starts` initializations. `contamination`
    is the expected fraction of anomalous zones. A deviation over `medium_above` cubic metres is a
    medium risk even if the zone is not flagged as an outlier.
    """

    segments: int = 3
    starts: int = 10
    contamination: float = CONTAMINATION
    medium_above: float = 500.0
    seed: int = 42


@dataclass(frozen=True)
class ZoneModels:
    """Scaling parameters and models fitted on one master table, reusable for scoring another."""

    scales: list[FeatureScale]
    segments: KMeansModel
    forest: IsolationForest
    cutoff: float | None
    line: LinearModel
    settings: ScoringConfig

    @classmethod
    def from_dict(cls, data: dict) -> "ZoneModels":
        """Deserialize the models from the output of `dataclasses.asdict`."""
        return cls(
            scales=[FeatureScale(**scale) for scale in data["scales"]],
            segments=KMeansModel(**data["segments"]),
            forest=IsolationForest(**data["forest"]),
            cutoff=data["cutoff"],
            line=LinearModel(**data["line"]),
            settings=ScoringConfig(**data["settings"]),
        )

    def rate(self, master: DataFrame) -> DataFrame:
        """Score the zones of any master table without refitting or shuffling."""
        scored = apply_scales(master, self.scales).withColumns(
            {
                "cluster_kmeans": self.segments.nearest_mean(),
                "anomaly_score": self.forest.score(),
                "cutoff": F.lit(self.cutoff).cast("double"),
            }
        )
        labelled = scored.withColumn(
            "es_anomalia", outlier_label("anomaly_score", self.cutoff)
        )
        return _with_risk(labelled, self.line, self.settings)


@dataclass(frozen=True)
class ScoringResult:
    """Scored zones, the fitted models, and the k-means model for each candidate k."""

    zones: DataFrame
    models: ZoneModels
    splits: dict[int, KMeansModel]

    @property
    def results(self) -> DataFrame:
        """The master table and scoring columns, without the standardized features."""
        return self.zones.drop(*ZONE_FEATURES)


def standardize_zone_features(master: DataFrame) -> ScaledFeatures:
    """Standardize the zone features of the master table."""
    return standardize(master, "alcaldia", ZONE_FEATURES)


def score_zones(
    features: ScaledFeatures,
    config: ScoringConfig = ScoringConfig(),
    other_ks: Sequence[int] = (),
) -> ScoringResult:
    """Fit the k-means, outlier and regression models concurrently and score the training zones.

    The segment is descriptive only and never affects risk. `other_ks` are additional cluster
    counts to fit in the same passes, for an elbow curve.
    """
    ks = [config.segments, *other_ks]
    kmeans_by_k, outliers, linear_model = run_concurrently(
        features.rows.sparkSession,
        lambda: fit_kmeans_range(features, ks, config.starts, config.seed),
        lambda: detect_outliers(features, config.contamination, config.seed),
        lambda: fit_consumption_model(features.rows),
    )
    kmeans = kmeans_by_k[config.segments]
    labelled = outliers.rows.select(
        *map(quoted, features.rows.columns),
        kmeans.label().alias("cluster_kmeans"),
        "anomaly_score",
        "es_anomalia",
    )
    models = ZoneModels(
        features.scales, kmeans, outliers.forest, outliers.cutoff, linear_model, config
    )
    return ScoringResult(
        _with_risk(labelled, linear_model, config), models, kmeans_by_k
    )


def score_zone_risk(
    features: ScaledFeatures, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Score zones as in `score_zones`, but skip k-means, which is the slowest model to fit."""
    outliers, linear_model = run_concurrently(
        features.rows.sparkSession,
        lambda: detect_outliers(features, config.contamination, config.seed),
        lambda: fit_consumption_model(features.rows),
    )
    return _with_risk(outliers.rows, linear_model, config).drop(*ZONE_FEATURES)


def _with_risk(
    labelled: DataFrame, linear_model: LinearModel, config: ScoringConfig
) -> DataFrame:
    risk = classify_risk(is_outlier(), medium_above=config.medium_above)
    return with_deviation(labelled, linear_model.prediction()).withColumn(
        "riesgo", risk
    )
