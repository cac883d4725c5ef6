"""Test queries that have no SQL equivalent against reference model implementations."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from caudal.plans.scoring import ZONE_FEATURES
from caudal.queries import consumption, regression, scoring
from caudal.queries.statements import load_statement
from tests import plain_models
from tests.helpers import run_sql, get_sample_folder, run_reference_query

SOURCES = list(ZONE_FEATURES.values())
SCALED = list(ZONE_FEATURES)
INPUTS = ["poblacion", "densidad_poblacional"]
METER_FEATURES = ["log_mean", "variation", "zero_share"]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else get_sample_folder("sf0.01")


@pytest.fixture(scope="module")
def master(folder):
    return (
        run_reference_query(folder, "build_master")
        .to_pandas()
        .set_index("alcaldia")
        .sort_index()
    )


@pytest.fixture(scope="module")
def scaled(master):
    return plain_models.z_scores(master[SOURCES].to_numpy())


@pytest.fixture(scope="module")
def rated(spark, folder):
    return to_indexed_pandas(scoring.score_zones(spark, folder))


def to_indexed_pandas(df):
    return df.toArrow().to_pandas().set_index(df.columns[0]).sort_index()


def assert_top_fifth_flagged(scored):
    above_cutoff = scored.anomaly_score > np.percentile(scored.anomaly_score, 80)
    assert (scored.es_anomalia == np.where(above_cutoff, -1, 1)).all()


def test_zone_scores_match_reference_models(rated, master, scaled):
    pd.testing.assert_frame_equal(rated[master.columns], master)
    plain_models.assert_good_segments(scaled, rated.cluster_kmeans.to_numpy())
    plain_models.assert_good_scores(scaled, scaled, rated.anomaly_score)
    assert_top_fifth_flagged(rated)
    features = master[INPUTS].to_numpy()
    expected = plain_models.predict_linear_regression(
        features, master.consumo_total, features
    )
    assert np.allclose(rated.consumo_teorico_esperado, expected, rtol=0, atol=1e-5)
    assert np.allclose(
        rated.desviacion_consumo, master.consumo_total - expected, rtol=0, atol=1e-5
    )
    assert rated.riesgo.tolist() == plain_models.classify_risk(
        rated.es_anomalia, rated.desviacion_consumo
    )


def test_segments_are_consistent_across_queries(spark, folder, rated, scaled):
    assignments = to_indexed_pandas(scoring.kmeans_segments(spark, folder))
    labels = assignments.cluster_kmeans.to_numpy()
    centroids = plain_models.segment_means(scaled, labels)
    assert (labels == rated.cluster_kmeans).all()
    assert np.allclose(assignments[SCALED], scaled)
    assert np.allclose(
        assignments.sq_distance, ((scaled - centroids[labels]) ** 2).sum(axis=1)
    )

    profiles = to_indexed_pandas(scoring.segment_profiles(spark, folder))
    groups = rated.groupby(labels)
    sum_columns = ["poblacion", "consumo_total"]
    assert profiles.zones.tolist() == groups.size().tolist()
    assert np.allclose(profiles[sum_columns], groups[sum_columns].sum())
    assert np.allclose(profiles.filter(like="mean_"), groups[SOURCES].mean())


def test_elbow_curve_decreases_and_approximates_reference_inertia(
    spark, folder, scaled
):
    curve = to_indexed_pandas(scoring.elbow_curve(spark, folder))
    assert curve.index.tolist() == list(range(1, 11))
    assert curve.inertia[1] == pytest.approx(scaled.size)
    assert curve.inertia.is_monotonic_decreasing
    for k, inertia in curve.inertia.items():
        assert 0.7 <= inertia / plain_models.find_lowest_inertia(scaled, k) <= 1.1


def test_pca_matches_numpy_svd(spark, folder, scaled):
    _, singular_values, vectors = np.linalg.svd(scaled, full_matrices=False)
    vectors *= np.sign(vectors[range(3), np.abs(vectors).argmax(axis=1)])[:, None]
    loadings = to_indexed_pandas(scoring.pca_loadings(spark, folder))
    assert np.allclose(loadings.explained_variance, singular_values**2 / len(scaled))
    assert np.allclose(loadings.explained_share, singular_values**2 / scaled.size)
    assert np.allclose(loadings.filter(like="load_"), vectors)
    projection = to_indexed_pandas(scoring.pca_projection(spark, folder))
    assert np.allclose(projection[["pc1", "pc2"]], scaled @ vectors[:2].T)


def test_contamination_sweep_counts_flagged_zones_per_cutoff(spark, folder, rated):
    scores = to_indexed_pandas(scoring.isolation_scores(spark, folder)).anomaly_score
    assert (scores == rated.anomaly_score).all()
    sweep = to_indexed_pandas(scoring.contamination_sweep(spark, folder))
    assert sweep.index.tolist() == [5, 10, 15, 20, 25, 30]
    for percentage, row in sweep.iterrows():
        flagged = rated[scores > row.cutoff]
        assert row.cutoff == pytest.approx(np.percentile(scores, 100 - percentage))
        assert row.median_reports == rated.total_reportes.median()
        assert (
            row.flagged
            == len(flagged)
            <= math.ceil((len(rated) - 1) * percentage / 100)
        )
        assert row.corroborated == (flagged.total_reportes > row.median_reports).sum()
        assert row.high_risk == (flagged.desviacion_consumo > 0).sum()
        assert row.confidence_pct == pytest.approx(100 * row.corroborated / row.flagged)


def test_feature_contributions_sum_to_score_minus_baseline(spark, folder, rated):
    contributions = to_indexed_pandas(scoring.explain_anomalies(spark, folder))
    flagged = rated[rated.es_anomalia == -1]
    by_zone = contributions.groupby("alcaldia")
    assert by_zone.size().to_dict() == dict.fromkeys(flagged.index, 3)
    assert np.allclose(
        by_zone.contribution.sum(), flagged.anomaly_score - by_zone.typical_score.max()
    )
    assert (
        contributions[contributions.importance == 1].contribution
        == by_zone.contribution.max()
    ).all()
    assert np.allclose(
        contributions.typical_value, rated[SOURCES].median()[contributions.feature]
    )


def test_publish_and_refresh_persist_scoring_results(spark, folder, rated):
    published_df = scoring.publish_anomalies(spark, folder)
    stored = to_indexed_pandas(
        published_df.select("alcaldia", *published_df.drop("alcaldia").columns)
    )
    assert stored.id.is_unique and stored.id.notna().all()
    assert (stored.poblacion == rated.poblacion.round()).all()
    assert (stored.es_anomalia == (rated.es_anomalia == -1)).all()
    assert (stored.riesgo == rated.riesgo).all()
    assert (stored.fecha_analisis == datetime(2026, 6, 30, 21)).all()

    excess = rated.desviacion_consumo.clip(lower=0).sum()
    counts = [len(rated), stored.es_anomalia.sum(), (rated.riesgo == "Alto").sum()]
    expected = [*counts, rated.consumo_total.sum(), excess, 18 * excess]
    assert list(scoring.refresh_all(spark, folder).first()) == pytest.approx(expected)


def test_saved_models_trained_on_one_year_score_the_next(spark, folder):
    def build_master_for_year(year):
        filters = {
            "consumo": f"year(periodo) = {year}",
            "reportes": f"year(fecha_reporte) = {year}",
        }
        table = run_sql(folder, load_statement("build_master"), filters)
        return table.to_pandas().set_index("alcaldia").sort_index()

    train = build_master_for_year(2024)
    test = build_master_for_year(2025)
    scored = to_indexed_pandas(scoring.score_with_saved_models(spark, folder))
    x_train = train[SOURCES].to_numpy()
    x_test = test[SOURCES].to_numpy()
    assert np.allclose(
        scored[SCALED], (x_test - x_train.mean(axis=0)) / x_train.std(axis=0)
    )
    plain_models.assert_good_scores(x_train, x_test, scored.anomaly_score)
    train_scores = plain_models.isolation_scores(x_train, x_train)
    assert np.allclose(scored.cutoff, np.percentile(train_scores, 80), atol=0.02)
    assert ((scored.es_anomalia == -1) == (scored.anomaly_score > scored.cutoff)).all()
    expected = plain_models.predict_linear_regression(
        train[INPUTS].values, train.consumo_total, test[INPUTS].values
    )
    assert np.allclose(
        scored.desviacion_consumo, test.consumo_total - expected, rtol=0, atol=1e-5
    )
    assert scored.riesgo.tolist() == plain_models.classify_risk(
        scored.es_anomalia, scored.desviacion_consumo
    )


def test_trimmed_regression_matches_numpy_reference(spark, folder, master):
    features = master[INPUTS].to_numpy()
    target = master.consumo_total.to_numpy()
    expected = plain_models.predict_linear_regression(features, target, features)
    for _ in range(10):
        inliers = np.argsort(abs(target - expected), kind="stable")[
            : math.ceil(4 * len(target) / 5)
        ]
        expected = plain_models.predict_linear_regression(
            features[inliers], target[inliers], features
        )
    actual = to_indexed_pandas(regression.trimmed_regression(spark, folder))
    assert np.flatnonzero(actual.kept).tolist() == sorted(inliers)
    assert np.allclose(actual.consumo_teorico_esperado, expected, rtol=0, atol=1e-5)


def test_meter_segments_and_scores_match_reference_models(spark, folder):
    expected = (
        run_reference_query(folder, "meter_features")
        .to_pandas()
        .set_index("id_toma")
        .sort_index()
    )
    features = expected[METER_FEATURES].to_numpy()
    segmented = to_indexed_pandas(consumption.segment_meters(spark, folder))
    scored = to_indexed_pandas(consumption.score_meters(spark, folder))
    for actual in (segmented, scored):
        pd.testing.assert_frame_equal(actual[expected.columns], expected)
    plain_models.assert_good_segments(
        plain_models.z_scores(features), segmented.segment.values
    )
    plain_models.assert_good_scores(features, features, scored.anomaly_score)
    assert_top_fifth_flagged(scored)
