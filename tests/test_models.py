"""Test the models on small datasets with known results, including degenerate cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caudal.models import kmeans
from caudal.models.forest import average_path_length, fit_forest
from caudal.models.kmeans import fit_kmeans_range, fit_kmeans
from caudal.models.outliers import detect_outliers
from caudal.models.pca import fit_pca
from caudal.models.regression import fit_linear_model, fit_least_trimmed_squares
from caudal.models.scaling import standardize
from caudal.session import create_small_df
from tests import plain_models
from tests.helpers import to_sorted_tuples

FEATURES = {"za": "a", "zb": "b", "zc": "c"}


def make_features_df(spark, values):
    rows = [(key, *map(float, row)) for key, row in enumerate(values)]
    return create_small_df(spark, rows, "key bigint, a double, b double, c double")


def make_standardized_points(spark, values, num_partitions=3):
    return standardize(
        make_features_df(spark, values).repartition(num_partitions, "key"),
        "key",
        FEATURES,
    )


def column(df, expression):
    return np.array(
        [value for _, value in to_sorted_tuples(df.select("key", expression))]
    )


def generate_random_points(count, seed=0):
    return np.random.default_rng(seed).lognormal(sigma=0.6, size=(count, 3))


def test_standardize_uses_population_stddev(spark):
    points = make_standardized_points(spark, [(1, 0.1, 0), (2, 0.1, 0), (3, 0.1, 0)])
    assert column(points.rows, "za") == pytest.approx([-1.224745, 0, 1.224745])
    assert not column(points.rows, "zb").any() and not column(points.rows, "zc").any()


def test_standardize_rejects_missing_feature_values(spark):
    with pytest.raises(ValueError, match="b has missing"):
        make_standardized_points(spark, [(1, float("nan"), 0), (2, 1, 0)])


def test_kmeans_recovers_known_clusters(spark):
    values = np.array([0, 2, 100, 102, 400, 402])
    points = make_standardized_points(spark, [(value, 0, 0) for value in values])
    models_by_k = fit_kmeans_range(points, range(1, 9))
    assert column(points.rows, models_by_k[3].label()).tolist() == [0, 0, 1, 1, 2, 2]
    inertias = [models_by_k[k].inertia * values.var() for k in range(1, 6)]
    assert inertias == pytest.approx([173339.333333, 10006, 6, 4, 2])
    assert [models_by_k[k].inertia for k in (6, 7, 8)] == [0, 0, 0]


def test_kmeans_finds_single_outlier_and_exact_centroids(spark):
    values = np.vstack([generate_random_points(3000), [(400, 1, 1)]])
    points = make_standardized_points(spark, values)
    model = fit_kmeans(points, 4)
    labels = column(points.rows, model.label())
    scaled = plain_models.z_scores(values)
    plain_models.assert_good_segments(scaled, labels, k=4)
    assert np.allclose(model.means, plain_models.segment_means(scaled, labels))


def test_every_kmeans_initialization_converges_on_full_dataset(spark, monkeypatch):
    values = np.vstack(
        [generate_random_points(60_000), generate_random_points(25) + 90]
    )
    points = make_standardized_points(spark, values)
    passes = []
    original_tally = kmeans._tally
    monkeypatch.setattr(
        kmeans,
        "_tally",
        lambda *args: passes.append(original_tally(*args)) or passes[-1],
    )
    model = fit_kmeans(points)
    labels = column(points.rows, model.label())
    plain_models.assert_good_segments(plain_models.z_scores(values), labels)
    assert model.sizes[-1] == 25

    def has_converged(run):
        cost_reduction = sum(
            np.square(stats.offsets).sum() / stats.size for stats in run
        )
        return cost_reduction <= kmeans.TOLERANCE * sum(stats.cost for stats in run)

    assert {sum(stats.size for stats in run) for runs in passes for run in runs} == {
        len(values)
    }
    assert sum(has_converged(run) for runs in passes[1:] for run in runs) == 10


def test_distinct_point_near_duplicates_gets_own_cluster(spark):
    points = make_standardized_points(
        spark, [(0, 0, 0)] * 500 + [(9, 0, 0)] * 500 + [(1e-3, 0, 0)]
    )
    model = fit_kmeans(points, 3)
    assert model.sizes == [500, 1, 500]
    assert model.inertia == 0


def test_silhouette_scores_match_brute_force(spark):
    values = np.vstack([generate_random_points(40), [(90, 90, 90)]])
    points = make_standardized_points(spark, values)
    model = fit_kmeans(points)
    labelled_df = points.rows.withColumn("label", model.label())
    labels = column(labelled_df, "label")
    scaled = plain_models.z_scores(values)

    def compute_silhouette(distances, label):
        if (labels == label).sum() == 1:
            return 0
        intra_distance = distances[labels == label].sum() / (
            (labels == label).sum() - 1
        )
        inter_distance = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    expected = list(
        map(compute_silhouette, plain_models.sq_distances(scaled, scaled), labels)
    )
    assert column(labelled_df, model.silhouette(F.col("label"))) == pytest.approx(
        expected
    )


def test_average_path_length_matches_known_values():
    path_lengths = [average_path_length(size) for size in (1, 2, 16, 256)]
    assert path_lengths == pytest.approx([0, 1, 4.695532, 10.244771])


@pytest.mark.parametrize(("count", "flagged"), [(16, 3), (25, 5), (2000, 400)])
def test_detect_outliers_flags_top_20_percent(spark, count, flagged):
    values = np.vstack([generate_random_points(count - 1), [(60, 60, 60)]])
    scored_df = detect_outliers(make_standardized_points(spark, values)).rows
    scores = column(scored_df, "anomaly_score")
    plain_models.assert_good_scores(values, values, scores)
    assert scores.argmax() == count - 1
    assert (column(scored_df, "es_anomalia") == -1).sum() == flagged


@pytest.mark.parametrize("count", [1, 30])
def test_identical_rows_are_not_outliers(spark, count):
    scored_df = detect_outliers(
        make_standardized_points(spark, [(1, 2, 3)] * count)
    ).rows
    assert column(scored_df, "anomaly_score") == pytest.approx(0.5)
    assert set(column(scored_df, "es_anomalia")) == {1}


def test_forest_and_kmeans_are_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        make_standardized_points(spark, generate_random_points(1500), n) for n in (1, 7)
    )
    forests = [
        fit_forest(points, trees=5, sample_size=32)
        for points in (single_partition, multi_partition)
    ]
    assert forests[0].path == forests[1].path
    assert (
        column(single_partition.rows, forests[0].score())
        == column(multi_partition.rows, forests[1].score())
    ).all()
    labels = [
        column(points.rows, fit_kmeans(points).label())
        for points in (single_partition, multi_partition)
    ]
    assert (labels[0] == labels[1]).all()


def test_extreme_feature_has_largest_contribution(spark):
    points = make_standardized_points(
        spark,
        np.vstack([generate_random_points(200), np.ones((3, 3)) + 30 * np.eye(3)]),
    )
    forest = fit_forest(points)
    baseline = [-0.1, -0.1, -0.1]
    contributions = column(points.rows, forest.contributions(baseline))
    score_deltas = column(points.rows, forest.score()) - forest.score_points(
        np.array([baseline])
    )
    assert contributions.sum(axis=1) == pytest.approx(score_deltas)
    assert contributions[-3:].argmax(axis=1).tolist() == [0, 1, 2]


def test_pca_components_are_sign_normalized_and_sorted_by_variance(spark):
    components = fit_pca(
        make_standardized_points(spark, [(1, 2, 1), (1, 2, -1), (3, 9, 1), (3, 9, -1)])
    )
    assert components.variances == pytest.approx([2, 1, 0])
    assert np.allclose(components.loadings[:2], [[0.5**0.5, 0.5**0.5, 0], [0, 0, 1]])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([(0, 0, 11), (1, 0, 11), (0, 1, 12), (1, 1, 16)], [10, 2, 3]),
        ([(0.1, 0.2, 1.5), (0.2, 0.4, 2), (0.7, 1.4, 4.5)], [1, 1, 2]),
        ([(0.1, 1, 5), (0.1, 2, 7), (0.1, 4, 11)], [3, 0, 2]),
        ([(1, 2, 7)], [7, 0, 0]),
    ],
    ids=["unique", "collinear", "constant input", "one row"],
)
def test_least_squares_returns_minimum_norm_slopes(spark, values, expected):
    model = fit_linear_model(make_features_df(spark, values), "c", ["a", "b"])
    assert [model.intercept, *model.slopes] == pytest.approx(expected)


def test_least_trimmed_squares_is_robust_to_injected_outliers(spark):
    values = generate_random_points(100)
    values[:, 2] = 5 + 2 * values[:, 0] - values[:, 1] + 50 * (np.arange(100) < 15)
    df = make_features_df(spark, values)
    model, is_inlier = fit_least_trimmed_squares(df, "c", ["a", "b"], "key", refits=3)
    assert [model.intercept, *model.slopes] == pytest.approx([5, 2, -1])
    assert column(df, is_inlier).sum() == 80 and not column(df, is_inlier)[:15].any()
