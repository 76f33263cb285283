"""A small classification tree, grown by Gini impurity, that tasks can apply row by row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """A test of one feature. Each branch is a further test or a decision."""

    feature: int
    threshold: float
    below: Split | bool
    above: Split | bool


Tree = Split | bool


def predict_row(tree: Tree, features: Sequence[float]) -> bool:
    """The decision for one row."""
    while not isinstance(tree, bool):
        tree = tree.above if features[tree.feature] > tree.threshold else tree.below
    return tree


def fit_tree(
    rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree to boolean labels. A tie, and so a table without rows, decides for true."""
    majority = bool(2 * labels.sum() >= len(labels))
    if not max_depth or len(labels) < 2 * min_leaf or (labels == majority).all():
        return majority
    cuts = [
        (*_find_best_split(values, labels, min_leaf), at)
        for at, values in enumerate(rows.T)
    ]
    impurity, threshold, feature = min(cuts)
    if impurity == np.inf:
        return majority
    is_above = rows[:, feature] > threshold
    below, above = (
        fit_tree(rows[side], labels[side], max_depth - 1, min_leaf)
        for side in (~is_above, is_above)
    )
    return below if below == above else Split(feature, threshold, below, above)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = values.argsort(kind="stable")
    values = values[order]
    trues = labels[order].cumsum()
    below = np.arange(1, len(values))
    true_below = trues[:-1]
    above = len(values) - below
    true_above = trues[-1] - true_below
    impurity = true_below * (1 - true_below / below) + true_above * (
        1 - true_above / above
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(below, above) < min_leaf)] = (
        np.inf
    )
    best = impurity.argmin()
    return float(impurity[best]), float(values[best : best + 2].mean())
