"""A binary classification tree, grown greedily by Gini impurity (Breiman et al., 1984)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A node that sends rows with ``feature <= threshold`` to ``low``. Leaves are bool labels."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
    min_gain: int = 0,
) -> Tree:
    """Fit a tree to boolean ``labels``, breaking ties between splits by lowest feature index.

    A subtree is pruned unless it reduces misclassifications by at least ``min_gain`` per split.
    """
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = [
        _find_best_split(column, labels, min_samples_leaf) for column in features.T
    ]
    feature = int(np.argmin([impurity for impurity, _ in splits]))
    impurity, threshold = splits[feature]
    if np.isinf(impurity):
        return majority_label
    low_mask = features[:, feature] <= threshold
    low, high = (
        fit_tree(
            features[mask], labels[mask], max_depth - 1, min_samples_leaf, min_gain
        )
        for mask in (low_mask, ~low_mask)
    )
    tree = low if low == high else Split(feature, threshold, low, high)
    gain = np.sum(labels != majority_label) - np.sum(labels != classify(tree, features))
    return tree if gain >= min_gain * _count_splits(tree) else majority_label


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Predict the label of each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    low_mask = features[:, tree.feature] <= tree.threshold
    return np.where(
        low_mask, classify(tree.low, features), classify(tree.high, features)
    )


def _count_splits(tree: Tree) -> int:
    return (
        0
        if isinstance(tree, bool)
        else 1 + _count_splits(tree.low) + _count_splits(tree.high)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values)
    sorted_values = values[order]
    cum_positives = np.cumsum(labels[order])
    n_low = np.arange(1, len(values))
    n_high = len(values) - n_low
    positives_low = cum_positives[:-1]
    positives_high = cum_positives[-1] - cum_positives[:-1]
    impurity = positives_low * (1 - positives_low / n_low) + positives_high * (
        1 - positives_high / n_high
    )
    impurity[
        (sorted_values[:-1] == sorted_values[1:])
        | (np.minimum(n_low, n_high) < min_samples_leaf)
    ] = np.inf
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(
        sorted_values[best_idx : best_idx + 2].mean()
    )
