"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator.

See Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017.
"""

from typing import NamedTuple

import numpy as np

from dockpulse.llm.boosting import sigmoid


class SparseExamples(NamedTuple):
    """A sparse COO matrix of ``size`` examples: feature ``column[i]`` of example ``row[i]`` equals ``value[i]``."""

    size: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return each example's weighted feature sum plus the bias."""
        return bias + np.bincount(
            self.row, weights[self.column] * self.value, self.size
        )

    def mean_loss(self, weights: np.ndarray, bias: float) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss against the negative label, and its gradient with respect to the weights."""
        losses = sigmoid(self.margins(weights, bias))
        gradient = np.bincount(
            self.column, (losses * (1 - losses))[self.row] * self.value, len(weights)
        )
        return losses.mean(), gradient / self.size


def fit_weights(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    num_features: int,
    prior: float,
    bias: float,
    steps: int = 300,
    learning_rate: float = 0.2,
    l2_penalty: float = 5e-4,
    tolerance: float = 0.25,
) -> np.ndarray:
    """Fit non-negative weights that minimise ``prior * positive_risk + max(0, negative_risk)``.

    ``prior`` is the fraction of positives, and ``positive_risk`` is the loss on them. ``negative_risk`` cannot be
    observed, so it is estimated as the loss on the unlabelled examples minus the contribution of the positives among
    them. It is treated as zero up to the level explained by the bias alone plus two standard errors of the sample,
    because reducing it further would only train the model to misclassify unlabelled positives. If it falls below
    ``-tolerance * prior``, the model has overfitted the positives, and the step performs gradient ascent on that
    estimate instead of gradient descent on the risk.
    """
    noise_floor = (1 - prior) * sigmoid(bias) + 2 * np.sqrt(
        prior * (1 - prior) / unlabelled.size
    )
    weights = np.zeros(num_features)
    for _ in range(steps):
        soft_recall, recall_grad = positives.mean_loss(weights, bias)
        unlabelled_loss, unlabelled_grad = unlabelled.mean_loss(weights, bias)
        negative_risk = unlabelled_loss - prior * soft_recall
        negative_grad = unlabelled_grad - prior * recall_grad
        risk_grad = (negative_risk > noise_floor) * negative_grad - prior * recall_grad
        gradient = (
            risk_grad if negative_risk >= -tolerance * prior else -negative_grad
        ) + l2_penalty * weights
        gradient[(weights == 0) & (gradient > 0)] = 0
        weights = np.maximum(
            weights - learning_rate * gradient / np.abs(gradient).max(initial=1e-12), 0
        )
    return weights
