"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

Each feature is discretized into quantile bins. Trees grow level by level from histograms of the
logistic loss gradients per node and bin (Chen and Guestrin, "XGBoost", 2016). All trees are
complete and use a heap layout, with the children of node i at 2i + 1 and 2i + 2, so batch
prediction across all trees takes only a few array operations.
"""

from dataclasses import dataclass

import numpy as np

from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Defaults are conservative, as labels are often scarce and noisy."""

    trees: int = 60
    depth: int = 4
    bins: int = 256
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 4.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with a `feature` and `threshold` per split node and log-odds per `leaf`."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        num_trees, num_internal_nodes = self.feature.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.threshold[tree_ids, node_ids])
        return _logistic(
            self.bias + self.leaf[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )

    def to_json(self) -> dict:
        """Serialize the model to a JSON-compatible dict for `from_json`."""
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_json(cls, data: dict) -> "BoostedTrees":
        """Deserialize a model from the output of `to_json`."""
        arrays = (np.array(data[name]) for name in ("feature", "threshold", "leaf"))
        return cls(data["bias"], *arrays)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
    prior: float = 0.5,
) -> BoostedTrees:
    """Fit 0/1 labels. `prior` counts as one extra sample, and is the prediction given no data."""
    positive_rate = (labels.sum() + prior) / (len(labels) + 1)
    num_leaves = 2**params.depth
    model = BoostedTrees(
        bias=float(np.log(positive_rate / (1 - positive_rate))),
        feature=np.zeros((params.trees, num_leaves - 1), np.intp),
        threshold=np.full((params.trees, num_leaves - 1), np.finfo(float).max),
        leaf=np.zeros((params.trees, num_leaves)),
    )
    if not len(labels):
        return model

    quantiles = np.linspace(0, 1, params.bins + 1)[1:-1]
    binned = np.array(
        [
            np.searchsorted(np.quantile(values, quantiles), values)
            for values in features.T
        ]
    )
    log_odds = np.full(len(labels), model.bias)
    for tree_id in range(params.trees):
        predicted = _logistic(log_odds)
        gradient, hessian = labels - predicted, predicted * (1 - predicted)
        node_ids = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            gains = _split_gains(binned, node_ids, num_nodes, gradient, hessian, params)
            goes_right = np.zeros(len(labels), bool)
            for node_id in np.flatnonzero(gains.max(axis=(1, 2)) > params.min_gain):
                node_mask = node_ids == node_id
                feature, threshold = _best_split(
                    gains[node_id], features, binned, node_mask
                )
                model.feature[tree_id, num_nodes - 1 + node_id] = feature
                model.threshold[tree_id, num_nodes - 1 + node_id] = threshold
                goes_right |= node_mask & (features[:, feature] > threshold)
            node_ids = 2 * node_ids + goes_right
        gradient_sum, hessian_sum = (
            np.bincount(node_ids, weights, num_leaves)
            for weights in (gradient, hessian)
        )
        newton_step = gradient_sum / (hessian_sum + params.l2)
        model.leaf[tree_id] = params.learning_rate * newton_step
        log_odds += model.leaf[tree_id, node_ids]
    return model


def _split_gains(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> np.ndarray:
    """Return the loss reduction from splitting after each bin, indexed by (node, feature, bin)."""
    histogram_indices = node_ids * params.bins + binned
    histograms = np.array(
        [
            [
                np.bincount(indices, weights, num_nodes * params.bins)
                for indices in histogram_indices
            ]
            for weights in (gradient, hessian, None)
        ]
    )
    left = (
        histograms.reshape(3, -1, num_nodes, params.bins).swapaxes(1, 2).cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    has_min_rows = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    is_nonempty = np.diff(left[2], prepend=0) > 0
    return np.where(
        has_min_rows & is_nonempty,
        score_node(left) + score_node(right) - score_node(parent),
        0,
    )


def _best_split(
    gains: np.ndarray, features: np.ndarray, binned: np.ndarray, node_mask: np.ndarray
) -> tuple[int, float]:
    """Return the highest-gain (feature, threshold), breaking ties by the widest relative margin."""
    splits = []
    for feature, split_bin in np.argwhere(np.isclose(gains, gains.max())):
        values = features[node_mask, feature]
        left_mask = binned[feature, node_mask] <= split_bin
        left_max = values[left_mask].max()
        right_min = values[~left_mask].min()
        splits.append(
            (
                (right_min - left_max) / np.ptp(values),
                feature,
                (left_max + right_min) / 2,
            )
        )
    return max(splits)[1:]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
