"""Histogram-based gradient-boosted binary classifier (Friedman, 2001; Ke et al., 2017).

Features are binned once, so a node's best split is found from cumulative sums over its bins. The
nodes of all trees are stored in four flat arrays, allowing vectorized traversal for many rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 256
# Bounds memory during scoring, as each row in a batch holds one node index per tree.
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.15
    min_leaf_rows: int = 2
    # Regularization: the L2 penalty on leaf values, and the minimum gain required to split.
    l2: float = 1.0
    min_gain: float = 0.01


@dataclass(frozen=True)
class Forest:
    """A tree ensemble. Node i routes a row to ``child[i]``, or to ``child[i] + 1`` if its
    ``feature[i]`` exceeds ``threshold[i]`` (NaN never does). A leaf is its own child and adds
    ``value[i]`` to the margin.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""
        margins = np.full(len(features), self.bias)
        for start in range(0, len(features), _ROW_BATCH_SIZE):
            batch = features[start : start + _ROW_BATCH_SIZE]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                feature_values = np.take_along_axis(batch, self.feature[nodes], axis=1)
                nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
            margins[start : start + len(batch)] += self.value[nodes].sum(axis=1)
        return _sigmoid(margins)


def fit(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit trees sequentially, each a Newton step on the logistic loss. Training is deterministic.

    The initial prediction is the smoothed prior of class 1, which is 0.5 for empty input. If
    either class is missing, no trees are fitted and the model predicts only the prior.
    """
    positives = int(labels.sum())
    bias = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    builder = _TreeBuilder(features, config)
    roots = []
    margins = np.full(len(labels), bias)
    for _ in range(config.trees if 0 < positives < len(labels) else 0):
        probs = _sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.grow(np.stack([probs - labels, probs * (1 - probs)]))
    feature, threshold, child, value = (
        np.array(builder.nodes, dtype=float).reshape(-1, 4).T.copy()
    )
    return Forest(
        feature=feature.astype(np.intp),
        threshold=threshold,
        child=child.astype(np.intp),
        value=value,
        roots=np.array(roots, dtype=np.intp),
        depth=config.max_depth,
        bias=bias,
    )


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return roughly equal-frequency bin edges, each midway between adjacent distinct values."""
    finite = values[np.isfinite(values)]
    distinct = np.unique(finite)
    lower_indices = np.arange(max(len(distinct) - 1, 0))
    if len(distinct) > _MAX_BINS:
        quantiles = np.quantile(
            finite, np.arange(1, _MAX_BINS) / _MAX_BINS, method="lower"
        )
        lower_indices = np.intersect1d(lower_indices, distinct.searchsorted(quantiles))
    return distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2


class _TreeBuilder:
    """Builds trees and appends them to ``nodes`` as (feature, threshold, child, value) tuples."""

    def __init__(self, features: np.ndarray, config: BoostingConfig) -> None:
        self.nodes: list[tuple | None] = []
        self._boosting = config
        columns = np.where(np.isnan(features), -np.inf, features).T
        self._edges = [compute_bin_edges(column) for column in columns]
        binned = [
            edges.searchsorted(column) for edges, column in zip(self._edges, columns)
        ]
        self._bins = np.array(binned, dtype=np.uint8)

    def grow(self, grad_hess: np.ndarray) -> np.ndarray:
        """Fit a tree to the per-row gradients and Hessians, and return each row's leaf value."""
        updates = np.zeros(grad_hess.shape[1])
        rows = np.arange(grad_hess.shape[1])
        stack = [(len(self.nodes), 0, rows, self._histogram(rows, grad_hess))]
        self.nodes.append(None)
        while stack:
            node, depth, rows, histogram = stack.pop()
            split = (
                self._best_split(histogram)
                if depth < self._boosting.max_depth
                else None
            )
            if split is None:
                gradient, hessian, _ = histogram[:, 0].sum(axis=1)
                value = (
                    -self._boosting.learning_rate
                    * gradient
                    / (hessian + self._boosting.l2)
                )
                updates[rows], self.nodes[node] = value, (0, np.inf, node, value)
                continue
            feature, split_bin = split
            goes_left = self._bins[feature, rows] <= split_bin
            children = rows[goes_left], rows[~goes_left]
            # Histogram subtraction: scan the smaller child and derive the larger from the parent.
            smaller_child = min(children, key=len)
            smaller_hist = self._histogram(smaller_child, grad_hess)
            self.nodes[node] = (
                feature,
                self._edges[feature][split_bin],
                len(self.nodes),
                0.0,
            )
            for child_rows in children:
                child_hist = (
                    smaller_hist
                    if child_rows is smaller_child
                    else histogram - smaller_hist
                )
                stack.append((len(self.nodes), depth + 1, child_rows, child_hist))
                self.nodes.append(None)
        return updates

    def _histogram(self, rows: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Return the gradient sum, Hessian sum and row count for each feature and bin."""
        bins = self._bins.take(rows, axis=1)
        weights = (*grad_hess.take(rows, axis=1), None)
        return np.array(
            [
                [np.bincount(column, weight, _MAX_BINS) for column in bins]
                for weight in weights
            ]
        )

    def _best_split(self, histogram: np.ndarray) -> tuple[int, int] | None:
        """Return the best split's feature and last left bin, or None if the gain is too small."""
        left = histogram.cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left

        def leaf_score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self._boosting.l2) / 2

        has_min_rows = np.minimum(left[2], right[2]) >= max(
            self._boosting.min_leaf_rows, 1
        )
        gains = np.where(
            has_min_rows,
            leaf_score(left) + leaf_score(right) - leaf_score(total),
            -np.inf,
        )
        best = divmod(int(gains.argmax()), _MAX_BINS)
        return best if gains[best] > self._boosting.min_gain else None


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
