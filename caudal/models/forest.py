"""Isolation forest (Liu, Ting and Zhou, 2008), which MLlib lacks.

Each tree's rows are sampled by a hash of their key, so the forest is independent of partitioning,
row order and task retries. Both tree building and scoring run on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.numbers import hash_uniform
from caudal.models.scaling import ScaledFeatures
from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

_TREE_SCHEMA = (
    "tree long, feature array<long>, threshold array<double>, path array<double>"
)
_NO_SPLIT_THRESHOLD = float(np.finfo(float).max)
# Standardized values this close differ only due to summation order and are treated as equal.
_EPSILON = 1e-12


def average_path_length(size: int) -> float:
    """Return the expected number of splits needed to isolate one of `size` points."""
    if size <= 2:
        return max(size - 1.0, 0.0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees in heap order: node i has children 2i + 1 and 2i + 2.

    A point goes right when its `feature` exceeds the `threshold`. `path` holds the path length of
    each leaf. A branch that terminates early follows left children down to the last level.
    """

    features: list[str]
    sample_size: int
    feature: list[list[int]]
    threshold: list[list[float]]
    path: list[list[float]]

    def score(self) -> Column:
        """Return each row's anomaly score in (0, 1]. Normal rows score 0.5 or less."""

        @F.arrow_udf("double")
        def isolation_score(*columns: pa.Array) -> pa.Array:
            return pa.array(self.score_points(np.column_stack(columns)))

        return isolation_score(*self.features)

    def contributions(self, baseline: Sequence[float]) -> Column:
        """Return an array of feature contributions to a row's score, relative to point `baseline`.

        These are exact Shapley values: each feature's marginal contribution, averaged over all
        orders of replacing baseline values with the row's. They sum to the score difference.
        """

        @F.arrow_udf("array<double>")
        def isolation_contributions(*columns: pa.Array) -> pa.Array:
            shapley_values = self._shapley_values(
                np.column_stack(columns), np.array(baseline)
            )
            return pa.array(list(shapley_values), pa.list_(pa.float64()))

        return isolation_contributions(*self.features)

    def score_points(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores for an array of shape (n_points, n_features)."""
        if self.sample_size < 2:
            return np.full(len(points), 0.5)
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        path_lengths = np.zeros(len(points))
        for tree in zip(self.feature, self.threshold, self.path):
            feature, threshold, path = map(np.array, tree)
            node = np.zeros(len(points), dtype=np.intp)
            for _ in range(_depth_limit(self.sample_size)):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + feature[node]] > threshold[node])
                )
            path_lengths += path[node - len(feature)]
        return 2.0 ** (
            -path_lengths / len(self.path) / average_path_length(self.sample_size)
        )

    def _shapley_values(self, points: np.ndarray, baseline: np.ndarray) -> np.ndarray:
        feature_indices = np.arange(len(baseline))
        scores = [
            self.score_points(
                np.where(subset_mask >> feature_indices & 1, points, baseline)
            )
            for subset_mask in range(2 ** len(feature_indices))
        ]
        marginal_sums = np.zeros_like(points)
        for order in permutations(feature_indices):
            subset_mask = 0
            for i in order:
                marginal_sums[:, i] += (
                    scores[subset_mask | 1 << i] - scores[subset_mask]
                )
                subset_mask |= 1 << i
        return marginal_sums / math.factorial(len(feature_indices))


def fit_forest(
    points: ScaledFeatures, trees: int = 100, sample_size: int = 256, seed: int = 42
) -> IsolationForest:
    """Fit `trees` isolation trees, each on `sample_size` rows sampled without replacement."""
    features = points.features
    size = min(sample_size, points.count)
    if size < 2:
        return IsolationForest(features, size, [], [], [])

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["_tree"][0].as_py()
        sampled_rows = candidates.sort_by("_draw").slice(0, size)
        sample = np.column_stack([sampled_rows[name].to_numpy() for name in features])
        nodes = _grow_tree(
            sample, _depth_limit(size), np.random.default_rng([seed, tree_id])
        )
        return pa.Table.from_pylist([{"tree": tree_id, **nodes}])

    # Oversample by a wide margin; each tree then keeps the candidates with the lowest `_draw`.
    candidates_per_tree = 2 * size + 64
    pool_size = min(points.count, trees * candidates_per_tree)
    num_partitions = min(
        trees, points.rows.sparkSession.sparkContext.defaultParallelism
    )
    fitted_trees = (
        points.rows.filter(
            hash_uniform(points.key, F.lit(seed)) <= pool_size / points.count
        )
        .withColumn("_tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        .select(
            *features,
            "_tree",
            hash_uniform(points.key, F.lit(seed), "_tree").alias("_draw")
        )
        .filter(F.col("_draw") <= candidates_per_tree / pool_size)
        .repartition(num_partitions, "_tree")
        .groupBy("_tree")
        .applyInArrow(fit_tree, _TREE_SCHEMA)
        .toArrow()
        .sort_by("tree")
    )
    return IsolationForest(
        features, size, **fitted_trees.drop_columns("tree").to_pydict()
    )


def _depth_limit(sample_size: int) -> int:
    return (sample_size - 1).bit_length()


def _grow_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, list]:
    num_internal = 2**max_depth - 1
    feature = [0] * num_internal
    threshold = [_NO_SPLIT_THRESHOLD] * num_internal
    path = [0.0] * (num_internal + 1)
    # Generate random values per node up front, so a change in one branch doesn't affect the others.
    feature_draws, split_draws = rng.random((2, num_internal))
    stack = [(0, 0, sample)]
    while stack:
        node, depth, node_points = stack.pop()
        splittable_features = []
        if depth < max_depth and len(node_points) > 1:
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            splittable_features = np.flatnonzero(high - low > _EPSILON)
        if len(splittable_features) == 0:
            leaf = ((node + 1) << (max_depth - depth)) - 1
            path[leaf - num_internal] = depth + average_path_length(len(node_points))
            continue
        axis = int(
            splittable_features[int(feature_draws[node] * len(splittable_features))]
        )
        split = low[axis] + split_draws[node] * (high[axis] - low[axis])
        feature[node], threshold[node] = axis, float(
            split if split < high[axis] else low[axis]
        )
        right_mask = node_points[:, axis] > threshold[node]
        stack.append((2 * node + 1, depth + 1, node_points[~right_mask]))
        stack.append((2 * node + 2, depth + 1, node_points[right_mask]))
    return {"feature": feature, "threshold": threshold, "path": path}
