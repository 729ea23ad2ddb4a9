"""A binary random forest classifier (Breiman, 2001), fitted on a bounded sample and small enough for task closures."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SmallForest:
    """A random forest stored as flat node arrays.

    Node ``i`` routes a row to ``left[i]``, or to ``left[i] + 1`` if the feature value exceeds the threshold.
    The first ``n_trees`` nodes are the roots. A leaf points to itself and predicts ``share``, its positive fraction.
    """

    n_trees: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over the trees."""
        nodes = np.tile(np.arange(self.n_trees), (len(features), 1))
        while (self.left[nodes] != nodes).any():
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
        return self.share[nodes].mean(axis=1)


def train_forest(
    features: np.ndarray, labels: np.ndarray, n_trees: int, seed: int
) -> SmallForest:
    """Train fully grown Gini trees on bootstrap samples, considering sqrt(n_features) features at each split."""
    rng = np.random.default_rng(seed)
    node_samples = [
        rng.integers(len(features), size=len(features)) for _ in range(n_trees)
    ]
    nodes = []
    while len(nodes) < len(node_samples):
        indices = node_samples[len(nodes)]
        node_rows, positive_fraction = features[indices], labels[indices].mean()
        nonconstant_features = np.flatnonzero(
            node_rows.min(axis=0) < node_rows.max(axis=0)
        )
        if positive_fraction in (0, 1) or not len(nonconstant_features):
            nodes.append((0, math.inf, len(nodes), positive_fraction))
            continue
        candidate_features = rng.permutation(nonconstant_features)[
            : math.ceil(math.sqrt(features.shape[1]))
        ]
        _, threshold, feature = min(
            (*_find_best_split(node_rows[:, feature], labels[indices]), feature)
            for feature in candidate_features
        )
        nodes.append((feature, threshold, len(node_samples), positive_fraction))
        node_samples += [
            indices[node_rows[:, feature] <= threshold],
            indices[node_rows[:, feature] > threshold],
        ]
    return SmallForest(n_trees, *map(np.array, zip(*nodes)))


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the impurity and threshold of the split that minimises weighted Gini impurity."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[:-1] < values[1:])
    child_counts = [
        (cum_positives[splits], splits + 1),
        (cum_positives[-1] - cum_positives[splits], len(values) - splits - 1),
    ]
    impurity = sum(
        n_positive * (1 - n_positive / n_rows) for n_positive, n_rows in child_counts
    )
    best_split = splits[impurity.argmin()]
    return impurity.min(), (values[best_split] + values[best_split + 1]) / 2
