"""Naive NumPy reference implementations used to validate the Spark models."""

import math

import numpy as np


def z_scores(values: np.ndarray) -> np.ndarray:
    std = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(std > 0, std, 1)


def sq_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def segment_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def find_lowest_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            weights = sq_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        prev_centroids = None
        while not np.array_equal(prev_centroids, centroids):
            labels = sq_distances(points, centroids).argmin(axis=1)
            prev_centroids = centroids
            centroids = segment_means(points, labels)
        inertias.append(sq_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def assert_good_segments(points: np.ndarray, labels: np.ndarray, k: int = 3) -> None:
    assert set(labels) == set(range(k))
    distances = sq_distances(points, segment_means(points, labels))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[
        np.arange(len(points)), labels
    ].sum() <= 1.05 * find_lowest_inertia(points, k)


def _average_path_length(n_samples: int) -> float:
    if n_samples <= 2:
        return n_samples - 1
    return 2 * (math.log(n_samples - 1) + 0.5772157) - 2 * (n_samples - 1) / n_samples


def isolation_scores(
    train_points: np.ndarray, points: np.ndarray, n_trees: int = 600
) -> np.ndarray:
    rng = np.random.default_rng(0)
    sample_size = min(256, len(train_points))
    path_lengths = np.zeros(len(points))

    def accumulate_path_lengths(
        sample: np.ndarray, indices: np.ndarray, depth: int
    ) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[indices] += depth + _average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        low = sample[:, feature].min()
        high = sample[:, feature].max()
        split = min(rng.uniform(low, high), np.nextafter(high, low))
        accumulate_path_lengths(
            sample[sample[:, feature] <= split],
            indices[points[indices, feature] <= split],
            depth + 1,
        )
        accumulate_path_lengths(
            sample[sample[:, feature] > split],
            indices[points[indices, feature] > split],
            depth + 1,
        )

    for _ in range(n_trees):
        accumulate_path_lengths(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / n_trees / _average_path_length(sample_size))


def assert_good_scores(
    train_points: np.ndarray, points: np.ndarray, scores: np.ndarray
) -> None:
    errors = np.abs(scores - isolation_scores(train_points, points))
    assert errors.max() < 0.1 and errors.mean() < 0.02


def predict_linear_regression(
    train_points: np.ndarray, target: np.ndarray, points: np.ndarray
) -> np.ndarray:
    feature_means = train_points.mean(axis=0)
    coefficients = np.linalg.lstsq(
        train_points - feature_means, target - target.mean(), rcond=1e-10
    )[0]
    return target.mean() + (points - feature_means) @ coefficients


def classify_risk(labels: np.ndarray, deviations: np.ndarray) -> list[str]:
    is_high = (labels == -1) & (deviations > 0)
    is_medium = (labels == -1) | (deviations > 500)
    return np.select([is_high, is_medium], ["Alto", "Medio"], "Bajo").tolist()
