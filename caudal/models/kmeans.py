"""Multi-start k-means for several values of k at once, always fitted on the full dataset.

Each start samples candidate centres from all rows using k-means|| (Bahmani et al., "Scalable
k-means++", 2012), then runs Lloyd's algorithm on all rows until convergence. All starts and values
of k share the same passes over the data, whereas MLlib would need a multi-pass fit for each.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from caudal.functions.columns import quoted
from caudal.functions.numbers import hash_uniform
from caudal.models.scaling import ScaledFeatures
from caudal.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

INIT_STEPS = 3
# Candidates sampled per start in each initialization step, or twice the largest k if greater.
SAMPLES_PER_STEP = 100
SPLIT_MERGE_ATTEMPTS = 2
MAX_ITERATIONS = 300
# A run has converged when updating its centres would reduce inertia by less than this fraction.
TOLERANCE = 1e-5

_CLUSTER_STATS_SCHEMA = (
    "run long, segment long, size long, offsets array<double>, cost double, "
    "reach double, farthest array<double>"
)
Centres = list[list[float]]


class _ClusterStats(NamedTuple):
    """A cluster's size, summed offsets and squared distances from its centre, and farthest point."""

    run: int
    segment: int
    size: int
    offsets: list[float]
    cost: float
    reach: float
    farthest: list[float]


@dataclass(frozen=True)
class KMeansModel:
    """A fitted k-means model with each cluster's centre, mean, size and scatter.

    Scatter is the sum of squared distances to the cluster mean. Clusters are numbered in the order
    of their centres. After convergence, centres and means are nearly identical.
    """

    features: list[str]
    centres: list[list[float]]
    means: list[list[float]]
    sizes: list[int]
    scatter: list[float]

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each point to its cluster mean."""
        return math.fsum(self.scatter)

    def label(self) -> Column:
        """Return the cluster label of a training point, using the nearest centre."""
        return self._nearest(self.centres)

    def nearest_mean(self) -> Column:
        """Return the cluster label of a new point, using the nearest mean."""
        return self._nearest(self.means)

    def sq_distance(self, label: Column) -> Column:
        """Return the squared distance to the mean of cluster `label`."""
        return self._sq_distances(self.means)[label]

    def silhouette(self, label: Column) -> Column:
        """Return a training point's silhouette score using squared distance, or 0 if undefined.

        The mean squared distance to a cluster's points equals the squared distance to their mean
        plus their variance, so no pairwise distances are needed.
        """
        if len(self.means) < 2:
            return F.lit(0.0)
        variances = F.lit(
            [scatter / size for scatter, size in zip(self.scatter, self.sizes)]
        )
        mean_distances = F.zip_with(
            self._sq_distances(self.means), variances, lambda a, b: a + b
        )
        size = F.lit(self.sizes)[label]
        intra = F.try_divide(mean_distances[label] * size, size - 1)
        inter = F.array_min(
            F.filter(mean_distances, lambda _, cluster_id: cluster_id != label)
        )
        return F.coalesce(
            F.try_divide(inter - intra, F.greatest(intra, inter)), F.lit(0.0)
        )

    def _nearest(self, centres: list[list[float]]) -> Column:
        distances = self._sq_distances(centres)
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def _sq_distances(self, centres: list[list[float]]) -> Column:
        names = [quoted(name) for name in self.features]
        distance_exprs = [
            " + ".join(
                f"pow({name} - {coord!r}D, 2)" for name, coord in zip(names, centre)
            )
            for centre in centres
        ]
        return F.array(*map(F.expr, distance_exprs)).cast("array<double>")


def fit_kmeans(
    points: ScaledFeatures, k: int = 3, num_starts: int = 10, seed: int = 42
) -> KMeansModel:
    """Return the best of `num_starts` fits. With fewer than k distinct points, each is a cluster."""
    return fit_kmeans_range(points, [k], num_starts, seed)[k]


def fit_kmeans_range(
    points: ScaledFeatures,
    k_values: Iterable[int],
    num_starts: int = 10,
    seed: int = 42,
) -> dict[int, KMeansModel]:
    """Like `fit_kmeans`, for all `k_values` in shared passes. Inertia never increases with k."""
    k_values = sorted(set(k_values))
    if k_values[0] < 1 or num_starts < 1:
        raise ValueError("K-means needs at least one segment and one start")
    if points.count == 0:
        return {k: KMeansModel(points.features, [], [], [], []) for k in k_values}

    features_df = points.rows.select(
        F.xxhash64(points.key, F.lit(seed)).alias("_lot"), *points.features
    )
    points = replace(points, rows=materialize(features_df), key="_lot")
    candidates = _sample_candidate_centres(
        points, num_starts, max(SAMPLES_PER_STEP, 2 * k_values[-1])
    )
    runs = [
        (k, _init_centres(start_candidates, k, np.random.default_rng([seed, k, start])))
        for k in k_values
        for start, start_candidates in enumerate(candidates)
    ]
    models = _run_lloyd(points, runs)
    for prev_k, k in pairwise(k_values):
        if models[k].inertia > models[prev_k].inertia:
            warm_start_model = _run_lloyd(points, [(k, models[prev_k].means)])[k]
            models[k] = min(
                warm_start_model, models[prev_k], key=lambda model: model.inertia
            )
    return models


def _sample_candidate_centres(
    points: ScaledFeatures, num_starts: int, draws: int
) -> list[KMeansModel]:
    """Sample candidate centres for each start and assign every row to its nearest candidate.

    Each step samples rows weighted by their squared distance to the nearest existing candidate.
    """
    drawn = [[] for _ in range(num_starts)]
    rank = F.row_number().over(Window.partitionBy("start").orderBy("wait", "point"))
    for step in range(INIT_STEPS):
        uniforms = [
            hash_uniform(points.key, F.lit(step), F.lit(start))
            for start in range(num_starts)
        ]
        exponential_keys = [
            (-F.log(u)).alias(f"_wait_{start}") for start, u in enumerate(uniforms)
        ]
        sampled_rows = (
            points.rows.select(*exponential_keys, *points.features)
            .mapInArrow(
                partial(_weighted_sample_batches, drawn=drawn, draws=draws),
                "start long, wait double, point array<double>",
            )
            .withColumn("place", rank)
            .filter(F.col("place") <= draws)
            .collect()
        )
        for row in sorted(sampled_rows):
            drawn[row.start].append(row.point)
    return [
        _build_model(points.features, *model_args)
        for model_args in zip(drawn, _tally(points, drawn))
    ]


def _weighted_sample_batches(
    batches: Iterator[pa.RecordBatch], drawn: list[Centres], draws: int
) -> Iterator[pa.RecordBatch]:
    """Sample each batch's rows with the smallest ratio of exponential key to squared distance."""
    for batch in batches:
        exponential_keys, coords = np.split(
            np.array([col.to_numpy() for col in batch.columns]), [len(drawn)]
        )
        for start, centres in enumerate(drawn):
            weights = (
                _assign_clusters(coords, np.array(centres))[1]
                if centres
                else np.ones(batch.num_rows)
            )
            eligible = np.flatnonzero(weights)
            sort_keys = exponential_keys[start, eligible] / weights[eligible]
            selected = np.argsort(sort_keys)[:draws]
            if len(selected):
                sample = coords[:, eligible[selected]].T.tolist()
                yield pa.record_batch(
                    {
                        "start": [start] * len(selected),
                        "wait": sort_keys[selected],
                        "point": sample,
                    }
                )


def _init_centres(candidates: KMeansModel, k: int, rng: np.random.Generator) -> Centres:
    """Compute initial centres by clustering one start's candidates, weighted by row count."""
    coords = np.array(candidates.means).T.copy()
    weights = np.array(candidates.sizes, float)
    centres = _run_local_lloyd(
        coords, weights, _kmeans_plus_plus(coords, weights, k, rng)
    )
    for _ in range(SPLIT_MERGE_ATTEMPTS):
        centres = _split_and_merge(coords, weights, centres, rng)
    return centres.tolist()


def _run_lloyd(
    points: ScaledFeatures, runs: list[tuple[int, Centres]]
) -> dict[int, KMeansModel]:
    """Run Lloyd's algorithm on all rows until every run converges; return the best model per k."""
    active_runs = {run_id: centres for run_id, (_, centres) in enumerate(runs)}
    models = {}
    for _ in range(MAX_ITERATIONS):
        run_ids = list(active_runs)
        run_centres = [sorted(centres) for centres in active_runs.values()]
        active_runs = {}
        for run_id, centres, cluster_stats in zip(
            run_ids, run_centres, _tally(points, run_centres)
        ):
            models[run_id] = model = _build_model(
                points.features, centres, cluster_stats
            )
            max_distance, farthest = max(
                (stats.reach, stats.farthest) for stats in cluster_stats
            )
            cost = math.fsum(stats.cost for stats in cluster_stats)
            if len(cluster_stats) < runs[run_id][0] and max_distance > 0:
                active_runs[run_id] = [*model.centres, farthest]
            elif (
                cost - model.inertia > TOLERANCE * cost and model.means != model.centres
            ):
                active_runs[run_id] = model.means
        if not active_runs:
            break

    best_models = {}
    for (k, _), model in zip(runs, models.values()):
        if k not in best_models or model.inertia < best_models[k].inertia * (1 - 1e-12):
            best_models[k] = model
    return best_models


def _tally(points: ScaledFeatures, runs: list[Centres]) -> list[list[_ClusterStats]]:
    """Aggregate statistics for each run's non-empty clusters in a single pass over all rows."""
    offset_exprs = [f"sum(offsets[{axis}])" for axis in range(len(points.features))]
    stats_rows = (
        points.rows.select(*points.features)
        .mapInArrow(partial(_compute_partition_stats, runs=runs), _CLUSTER_STATS_SCHEMA)
        .groupBy("run", "segment")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr(f"array({', '.join(offset_exprs)}) AS offsets"),
            F.expr("sum(cost) AS cost"),
            F.expr("max(reach) AS reach"),
            F.expr("max(struct(reach, farthest)).farthest AS farthest"),
        )
        .collect()
    )
    stats_by_run = [[] for _ in runs]
    for stats in sorted(map(_ClusterStats._make, stats_rows)):
        stats_by_run[stats.run].append(stats)
    return stats_by_run


def _build_model(
    features: list[str], centres: Centres, cluster_stats: list[_ClusterStats]
) -> KMeansModel:
    used_centres = np.array([centres[stats.segment] for stats in cluster_stats])
    sizes = np.array([stats.size for stats in cluster_stats])
    costs = np.array([stats.cost for stats in cluster_stats])
    shifts = np.array([stats.offsets for stats in cluster_stats]) / sizes[:, None]
    scatter = np.maximum(costs - sizes * (shifts**2).sum(axis=1), 0.0)
    means = used_centres + shifts
    return KMeansModel(
        features,
        used_centres.tolist(),
        means.tolist(),
        sizes.tolist(),
        scatter.tolist(),
    )


def _compute_partition_stats(
    batches: Iterator[pa.RecordBatch], runs: list[Centres]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows == 0:
            continue
        coords = np.array([col.to_numpy() for col in batch.columns])
        for run_id, centres in enumerate(map(np.array, runs)):
            labels, distances = _assign_clusters(coords, centres)
            sizes, offsets = _sum_offsets(
                coords, centres, labels, np.ones(batch.num_rows)
            )
            max_distances = np.zeros(len(centres))
            farthest = np.zeros(len(centres), np.intp)
            np.maximum.at(max_distances, labels, distances)
            max_indices = np.flatnonzero(distances == max_distances[labels])
            farthest[labels[max_indices]] = max_indices
            non_empty = np.flatnonzero(sizes)
            yield pa.record_batch(
                {
                    "run": np.full(len(non_empty), run_id),
                    "segment": non_empty,
                    "size": sizes[non_empty].astype(np.int64),
                    "offsets": offsets[non_empty].tolist(),
                    "cost": np.bincount(labels, distances)[non_empty],
                    "reach": max_distances[non_empty],
                    "farthest": coords[:, farthest[non_empty]].T.tolist(),
                }
            )


def _kmeans_plus_plus(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), stopping if distinct points run out."""
    centre_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    distances = _squared_distances(coords, coords[:, centre_indices[0]])
    while len(centre_indices) < k and distances.any():
        costs = weights * distances
        trials = rng.choice(len(weights), 2 + int(math.log(k)), p=costs / costs.sum())
        trial_distances = [
            np.minimum(distances, _squared_distances(coords, coords[:, trial]))
            for trial in trials
        ]
        best = np.argmin([(weights * dist).sum() for dist in trial_distances])
        centre_indices.append(trials[best])
        distances = trial_distances[best]
    return coords[:, centre_indices].T


def _run_local_lloyd(
    coords: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    prev_labels = None
    for _ in range(MAX_ITERATIONS):
        labels, _ = _assign_clusters(coords, centres)
        if np.array_equal(labels, prev_labels):
            break
        sizes, offsets = _sum_offsets(coords, centres, labels, weights)
        non_empty = sizes > 0
        centres = centres[non_empty] + offsets[non_empty] / sizes[non_empty, None]
        prev_labels = labels
    return centres


def _split_and_merge(
    coords: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Try to escape a local optimum: add a centre, then merge the lowest-cost pair of clusters."""
    costs = weights * _assign_clusters(coords, centres)[1]
    if len(centres) < 2 or not costs.any():
        return centres
    new_centre = coords[:, rng.choice(len(weights), p=costs / costs.sum())]
    split = _run_local_lloyd(coords, weights, np.vstack([centres, new_centre]))
    sizes = np.bincount(_assign_clusters(coords, split)[0], weights, len(split))

    def merge_cost(pair: list[int]) -> float:
        return (
            sizes[pair].prod()
            / sizes[pair].sum()
            * (np.diff(split[pair], axis=0) ** 2).sum()
        )

    pair = min(map(list, combinations(range(len(split)), 2)), key=merge_cost)
    pair_mean = np.average(split[pair], axis=0, weights=sizes[pair])
    merged = _run_local_lloyd(
        coords, weights, np.vstack([np.delete(split, pair, axis=0), pair_mean])
    )
    return (
        merged
        if (weights * _assign_clusters(coords, merged)[1]).sum() < costs.sum()
        else centres
    )


def _squared_distances(coords: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((coords - centre[:, None]) ** 2).sum(axis=0)


def _assign_clusters(
    coords: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and squared distance. Ties go to the lowest index."""
    labels = np.zeros(coords.shape[1], dtype=np.intp)
    min_distances = _squared_distances(coords, centres[0])
    for cluster_id in range(1, len(centres)):
        distances = _squared_distances(coords, centres[cluster_id])
        np.putmask(labels, distances < min_distances, cluster_id)
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def _sum_offsets(
    coords: np.ndarray, centres: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's total weight and weighted sum of offsets from its centre.

    Points identical to the centre contribute an offset of exactly 0.
    """
    offsets = [
        np.bincount(labels, (values - centre_values[labels]) * weights, len(centres))
        for values, centre_values in zip(coords, centres.T)
    ]
    return np.bincount(labels, weights, len(centres)), np.column_stack(offsets)
