"""Outlier detection that labels the rows with the highest isolation forest scores as anomalous."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from caudal.functions.risk import outlier_label
from caudal.models.forest import IsolationForest, fit_forest
from caudal.models.scaling import ScaledFeatures
from caudal.operators.quantiles import compute_exact_quantiles
from caudal.session import materialize

# The fraction of rows assumed to be anomalous.
CONTAMINATION = 0.2


@dataclass(frozen=True)
class OutlierResult:
    """Rows with their `anomaly_score` and `es_anomalia` label, plus the forest and cutoff used."""

    rows: DataFrame
    forest: IsolationForest
    cutoff: float | None


def detect_outliers(
    points: ScaledFeatures, contamination: float = CONTAMINATION, seed: int = 42
) -> OutlierResult:
    """Score every point once and flag those strictly above the cutoff, so ties stay normal."""
    forest = fit_forest(points, seed=seed)
    scored_df = materialize(points.rows.withColumn("anomaly_score", forest.score()))
    (cutoff,) = score_cutoffs(scored_df, [contamination], points.count)
    labelled_df = scored_df.withColumn(
        "es_anomalia", outlier_label("anomaly_score", cutoff)
    )
    return OutlierResult(labelled_df, forest, cutoff)


def score_cutoffs(
    scored_df: DataFrame, contaminations: Sequence[float], row_count: int
) -> list[float | None]:
    """Return the exact (1 - rate) quantile of `anomaly_score` for each contamination rate."""
    if not all(0 <= rate <= 1 for rate in contaminations):
        raise ValueError("Contamination is a share from 0 to 1")
    probabilities = [1 - Fraction(str(rate)) for rate in contaminations]
    return compute_exact_quantiles(scored_df, "anomaly_score", probabilities, row_count)
