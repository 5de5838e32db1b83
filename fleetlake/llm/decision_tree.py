"""A binary decision tree (CART with Gini impurity) for a small table of numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node: rows whose ``feature`` is at most ``threshold`` go to ``low``. Leaves are boolean labels."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


type Tree = Split | bool


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Return the split that minimizes impurity, if any. Ties go to the first feature, then the lowest threshold."""
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    n_low = np.arange(1, len(labels))[:, None]
    low_positives = np.cumsum(labels[order], axis=0)[:-1]
    n_high = len(labels) - n_low
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / n_low) + high_positives * (
        1 - high_positives / n_high
    )
    is_valid = (values[:-1] < values[1:]) & (np.minimum(n_low, n_high) >= min_leaf)
    if not is_valid.any():
        return None
    feature, row = divmod(
        int(np.where(is_valid, impurity, np.inf).T.argmin()), len(impurity)
    )
    return feature, float(values[row : row + 2, feature].mean())


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int = 12, min_leaf: int = 2
) -> Tree:
    """Fit a tree to a feature matrix and boolean labels. Tied or empty leaves predict ``False``."""
    is_impure = labels.any() and not labels.all()
    split = (
        _find_best_split(features, labels, min_leaf)
        if is_impure and max_depth
        else None
    )
    if split is None:
        return bool(2 * labels.sum() > len(labels))
    is_low = features[:, split[0]] <= split[1]
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(*split, low, high)


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Predict the label for each row of a feature matrix."""
    if not isinstance(tree, Split) or not len(features):
        return np.full(len(features), tree is True)
    is_low = features[:, tree.feature] <= tree.threshold
    labels = np.empty(len(features), bool)
    labels[is_low], labels[~is_low] = classify(tree.low, features[is_low]), classify(
        tree.high, features[~is_low]
    )
    return labels
