"""Score the zones in a saved master table, and train, save and load the zone models."""

import json
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caudal.functions.risk import is_outlier
from caudal.jobs.master import read_master
from caudal.models.pca import fit_pca
from caudal.plans import diagnostics
from caudal.plans.scoring import (
    ScoringConfig,
    ZoneModels,
    score_zones,
    standardize_zone_features,
)
from caudal.session import run_concurrently, create_small_df, write_out
from caudal.sources.exports import CsvExport, export_csv
from caudal.sources.tables import LoadId, Table


class ScoringResult(NamedTuple):
    """The results export and the detection confidence, formatted like '66.67%'."""

    results: CsvExport
    confidence: str


def results_table(spark: SparkSession, folder: str) -> CsvExport:
    """Return the export that `score_master` writes scored zones to."""
    return CsvExport(spark, f"{folder}/results")


def score_master(
    spark: SparkSession,
    master_path: str,
    folder: str,
    settings: ScoringConfig = ScoringConfig(),
    max_k: int = 10,
    load: LoadId | None = None,
) -> ScoringResult:
    """Score every zone and write the CSV tables `elbow`, `pca`, `confidence` and `results`.

    The results are written last, so they are never newer than their diagnostics.
    """
    # Materialize as Parquet so that each model pass benefits from column pruning.
    features = standardize_zone_features(write_out(read_master(spark, master_path)))
    scoring, components = run_concurrently(
        spark,
        lambda: score_zones(features, settings, other_ks=range(1, max_k + 1)),
        lambda: fit_pca(features),
    )

    def export_confidence() -> str:
        confidence_df = diagnostics.compute_detection_confidence(
            scoring.zones, is_outlier(), features.count
        )
        return (
            export_csv(confidence_df, f"{folder}/confidence")
            .read()
            .first()
            .confidence_text
        )

    projection_df = diagnostics.compute_pca_projection(
        features, components, scoring.models.segments
    )
    confidence, *_ = run_concurrently(
        spark,
        export_confidence,
        lambda: export_csv(
            diagnostics.elbow_curve(features, scoring.splits), f"{folder}/elbow"
        ),
        lambda: export_csv(projection_df, f"{folder}/pca"),
    )
    results = results_table(spark, folder)
    results.replace(scoring.results, load)
    return ScoringResult(results, confidence)


def train_models(
    master_df: DataFrame, path: str, settings: ScoringConfig = ScoringConfig()
) -> None:
    """Fit and save the scaler, clustering, isolation forest, outlier threshold and regression."""
    spark = master_df.sparkSession
    models = score_zones(standardize_zone_features(master_df), settings).models
    rows = [
        (name, json.dumps(parameters)) for name, parameters in asdict(models).items()
    ]
    Table(spark, path).replace(
        create_small_df(spark, rows, "model string, parameters string")
    )


def load_models(spark: SparkSession, path: str) -> ZoneModels:
    """Load the models most recently saved at `path` by `train_models`."""
    table = Table(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"No saved models at {path}")
    return ZoneModels.from_dict(
        {name: json.loads(params_json) for name, params_json in table.read().collect()}
    )
