"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np

BINS = 64
RIDGE = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel arrays indexed by node.

    A row goes to node ``child`` if its ``feature`` is at most ``threshold``, otherwise to ``child + 1``. A leaf points
    to itself and has an infinite threshold, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of a feature matrix."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    num_trees: int = 50,
    max_depth: int = 4,
    learning_rate: float = 0.25,
    min_leaf_rows: int = 2,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss. With no training rows, the model always predicts 0.5.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in features with constraint -1.
    """
    builder = _TreeBuilder(features, monotone_constraints, min_leaf_rows)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, roots = np.full(len(labels), bias), []
    for _ in range(num_trees):
        predicted = sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += learning_rate * builder.add_tree(
            predicted - labels, predicted * (1 - predicted), max_depth
        )
    feature, threshold, child, value = map(np.array, zip(*builder.nodes))
    return Forest(
        bias,
        max_depth,
        np.array(roots),
        feature,
        threshold,
        child,
        learning_rate * value,
    )


class _TreeBuilder:
    """Builds trees from gradient histograms over quantile bins."""

    def __init__(
        self, features: np.ndarray, monotone_constraints: np.ndarray, min_leaf_rows: int
    ):
        self.edges = [_bin_edges(column) for column in features.T]
        self.bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )
        self.directions = monotone_constraints
        self.min_leaf_rows = min_leaf_rows
        self.nodes: list[tuple[int, float, int, float]] = []

    def add_tree(
        self, gradient: np.ndarray, hessian: np.ndarray, max_depth: int
    ) -> np.ndarray:
        """Build a tree, append its nodes and return the leaf value for each row.

        A split on a constrained feature bounds all descendants by the midpoint of its two child values. This enforces
        monotonicity across the whole tree, not just at the split.
        """
        leaf_values = np.zeros(len(gradient))
        root = self._add_leaf(-gradient.sum() / (hessian.sum() + RIDGE))
        stack = [(root, np.arange(len(gradient)), (-np.inf, np.inf), max_depth)]
        while stack:
            node, rows, (low, high), remaining_depth = stack.pop()
            split = (
                self._best_split(rows, gradient[rows], hessian[rows], low, high)
                if remaining_depth
                else None
            )
            if split is None:
                leaf_values[rows] = self.nodes[node][-1]
                continue
            feature, split_bin, child_values = split
            left, right = map(self._add_leaf, child_values)
            self.nodes[node] = (feature, self.edges[feature][split_bin], left, 0.0)
            lower = (low, child_values.mean())
            upper = (child_values.mean(), high)
            bounds = {
                1: (lower, upper),
                -1: (upper, lower),
                0: ((low, high), (low, high)),
            }[self.directions[feature]]
            left_mask = self.bins[feature, rows] <= split_bin
            stack.append((left, rows[left_mask], bounds[0], remaining_depth - 1))
            stack.append((right, rows[~left_mask], bounds[1], remaining_depth - 1))
        return leaf_values

    def _add_leaf(self, value: float) -> int:
        self.nodes.append((0, np.inf, len(self.nodes), value))
        return len(self.nodes) - 1

    def _best_split(
        self,
        rows: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, np.ndarray] | None:
        bins = self.bins[:, rows]

        def sum_per_child(weights: np.ndarray | None) -> np.ndarray:
            left = np.cumsum(
                [np.bincount(column, weights, BINS) for column in bins], axis=1
            )
            return np.stack([left, left[:, -1:] - left])

        grad_sum = sum_per_child(gradient)
        hess_sum = sum_per_child(hessian) + RIDGE
        counts = sum_per_child(None)
        value = np.clip(-grad_sum / hess_sum, low, high)
        loss = (grad_sum * value + 0.5 * hess_sum * value**2).sum(axis=0)
        is_valid = (counts.min(axis=0) >= self.min_leaf_rows) & (
            self.directions[:, None] * (value[1] - value[0]) >= 0
        )
        # Splitting at the last bin sends every row left, so its loss is the no-split baseline.
        gain = np.where(is_valid, loss[:, -1:] - loss, 0)
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (int(feature), int(split_bin), value[:, feature, split_bin])
            if gain[feature, split_bin] > 1e-6
            else None
        )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, at quantiles and in the widest gaps (to separate rare clusters)."""
    values, counts = np.unique(column, return_counts=True)
    if len(values) < 2:
        return np.empty(0)
    gap_indices = np.argsort(np.diff(values), kind="stable")[-BINS // 8 :]
    ranks = np.linspace(0, len(column), BINS - BINS // 8, endpoint=False)[1:]
    quantile_indices = np.searchsorted(np.cumsum(counts), ranks).clip(
        max=len(values) - 2
    )
    lower_indices = np.union1d(gap_indices, quantile_indices)
    return (values[lower_indices] + values[lower_indices + 1]) / 2
