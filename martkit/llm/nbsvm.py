"""Naive Bayes SVM (NBSVM; Wang and Manning, 2012) over sets of hashed features.

Each example is a sorted array of distinct feature indices. Its vector holds each feature's class
log-count ratio and is L2-normalized, so long and short texts carry equal weight.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

FEATURES = 1 << 20
FOLDS = 3
MAX_EPOCHS = 50
TOLERANCE = 0.1


@dataclass(frozen=True)
class Classifier:
    """A linear model with Platt calibration. ``weights`` already include the log-count ratios."""

    weights: np.ndarray
    squared_ratios: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        """Return the decision value: positive for label 1, with margin boundaries at 1 and -1."""
        scale = _unit_scale(self.squared_ratios, features)
        return float(self.weights[features].sum()) * scale + self.bias

    def probability(self, features: np.ndarray) -> float:
        """Return the calibrated probability of label 1."""
        return float(_sigmoid(self.slope * self.margin(features) + self.intercept))


def fit_classifier(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> Classifier:
    """Fit a classifier on all examples and calibrate it on out-of-fold margins."""
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % FOLDS
    margins = np.zeros(len(labels))
    if len(set(labels)) == 2:
        for fold in range(FOLDS):
            train_indices = np.flatnonzero(folds != fold)
            model = fit_hinge(
                [examples[i] for i in train_indices], labels[train_indices], cost
            )
            for i in np.flatnonzero(folds == fold):
                margins[i] = model.margin(examples[i])
    slope, intercept = _fit_platt_scaling(margins, labels)
    return replace(fit_hinge(examples, labels, cost), slope=slope, intercept=intercept)


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio of label 1 to label 0.

    Counts are smoothed in proportion to their class's total, so an unseen feature has ratio 0.
    """
    counts = np.zeros((2, FEATURES))
    for features, label in zip(examples, labels):
        counts[label][features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 1 / totals.min()
    return np.log(frequencies[1] / frequencies[0])


def fit_hinge(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> Classifier:
    """Minimize hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The bias is learned as the weight of an extra feature with constant value 1.
    """
    squared_ratios = np.square(log_count_ratios(examples, labels)).astype(np.float32)
    scales = [_unit_scale(squared_ratios, features) for features in examples]
    signs = (2.0 * labels - 1).tolist()
    weights = np.zeros(FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, scale, sign = examples[i], scales[i], signs[i]
            gradient = sign * (float(weights.take(features).sum()) * scale + bias) - 1
            new_dual = min(max(duals[i] - gradient / (2 if scale else 1), 0.0), cost)
            if new_dual != duals[i]:
                step, duals[i] = (new_dual - duals[i]) * sign, new_dual
                weights[features] += step * scale * squared_ratios.take(features)
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < TOLERANCE:
            break
    return Classifier(weights, squared_ratios, bias)


def _unit_scale(squared_ratios: np.ndarray, features: np.ndarray) -> float:
    norm = math.sqrt(squared_ratios.take(features).sum())
    return 1 / norm if norm else 0.0


def _sigmoid(value: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * value)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to smoothed labels using clipped Newton steps."""
    n_pos = int(labels.sum())
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
