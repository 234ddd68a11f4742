"""A binary decision tree classifier for small datasets, with Gini impurity splits and vectorized prediction."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf that predicts ``verdict``, or an internal node that splits on ``feature`` <= ``threshold``."""

    verdict: bool
    feature: int = -1
    threshold: float = 0.0
    at_most: "Tree | None" = None
    above: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        preds = np.full(len(features), self.verdict)
        if self.at_most and len(features):
            is_left = features[:, self.feature] <= self.threshold
            preds[is_left], preds[~is_left] = self.at_most.predict(
                features[is_left]
            ), self.above.predict(features[~is_left])
        return preds


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int = 7,
    min_samples_leaf: int = 2,
) -> Tree:
    """Fit a tree by splitting recursively while the Gini impurity decreases.

    Ties between splits go to the first feature. A tied or empty leaf predicts ``True``.
    """
    n, n_pos = len(labels), labels.sum()
    majority_label = bool(2 * n_pos >= n)
    best_impurity = n_pos * (n - n_pos) / max(n, 1) - 1e-9
    split = None
    for feature, column in enumerate(features.T if max_depth and n > 1 else ()):
        order = np.argsort(column, kind="stable")
        values = column[order]
        n_left = np.arange(1, n)
        pos_left = labels[order].cumsum()[:-1]
        impurity = pos_left * (n_left - pos_left) / n_left + (n_pos - pos_left) * (
            n - n_left - n_pos + pos_left
        ) / (n - n_left)
        impurity[
            (values[1:] == values[:-1])
            | (np.minimum(n_left, n - n_left) < min_samples_leaf)
        ] = np.inf
        if impurity.min() < best_impurity:
            best_impurity = impurity.min()
            split = (feature, float(values[impurity.argmin() :][:2].mean()))
    if split is None:
        return Tree(majority_label)
    is_left = features[:, split[0]] <= split[1]
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Tree(majority_label, *split, left, right)
