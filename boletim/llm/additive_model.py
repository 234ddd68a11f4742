"""A generalised additive model with pairwise interactions for binary classification.

Follows Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(KDD 2013). The log-odds are a sum of lookup table entries, so every score decomposes into
per-term contributions.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 64
    rounds: int = 120
    pairs: int = 6
    pair_rounds: int = 40
    learning_rate: float = 0.1


@dataclass
class AdditiveModel:
    """``edges`` holds each feature's bin edges. ``tables`` maps one or two feature indices to per-bin log-odds."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects by boosting, then the pairwise interactions that best explain the residuals.

    Terms are updated round-robin in small steps, so correlated features share the contribution.
    With no training rows, every predicted probability is 0.5.
    """
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    model = AdditiveModel(
        [_compute_bin_edges(column, config.bins) for column in features.T],
        float(prior),
        {},
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), prior)

    def get_cell_indices(term: tuple[int, ...]) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(len(model.edges[feature]) + 1 for feature in term)
        return np.ravel_multi_index([bins[feature] for feature in term], shape), shape

    def build_histograms(cells: np.ndarray, shape: tuple[int, ...]) -> list[np.ndarray]:
        p = _sigmoid(log_odds)
        return [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - p, p * (1 - p))
        ]

    def boost(terms: list[tuple[int, ...]], rounds: int) -> None:
        cells_by_term = {term: get_cell_indices(term) for term in terms}
        for term in terms * rounds:
            cells, shape = cells_by_term[term]
            histograms = build_histograms(cells, shape)
            step = config.learning_rate * (
                _fit_feature_tree(*histograms, depth=2)
                if len(term) == 1
                else _fit_interaction_tree(*histograms)[1]
            )
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[cells]

    nonconstant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost([(feature,) for feature in nonconstant_features], config.rounds)
    pair_gains = {
        pair: _fit_interaction_tree(*build_histograms(*get_cell_indices(pair)))[0]
        for pair in combinations(nonconstant_features, 2)
    }
    boost(
        sorted(pair_gains, key=pair_gains.get, reverse=True)[: config.pairs],
        config.pair_rounds,
    )
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints of adjacent values at the quantiles and at the widest gaps, where classes tend to separate."""
    sorted_values = np.sort(column)
    unique_values = np.unique(sorted_values)
    if len(unique_values) < 2:
        return np.zeros(0)
    quantile_indices = np.searchsorted(
        unique_values,
        sorted_values[np.arange(1, n_bins) * len(sorted_values) // n_bins],
    )
    gap_indices = np.argsort(-np.diff(unique_values), kind="stable")[: n_bins // 8]
    left_indices = np.union1d(
        np.minimum(quantile_indices, len(unique_values) - 2), gap_indices
    )
    return (unique_values[left_indices] + unique_values[left_indices + 1]) / 2


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _L2_PENALTY)


def _fit_feature_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a shallow tree to one feature's histograms and return the Newton step for each bin."""
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    grad_left = gradient.cumsum()[:-1]
    hess_left = hessian.cumsum()[:-1]
    gains = _gain(grad_left, hess_left) + _gain(
        grad_sum - grad_left, hess_sum - hess_left
    )
    if not depth or gains.max(initial=0) <= _gain(grad_sum, hess_sum):
        return np.full(len(gradient), grad_sum / (hess_sum + _L2_PENALTY))
    children = zip(
        np.split(gradient, [gains.argmax() + 1]),
        np.split(hessian, [gains.argmax() + 1]),
    )
    return np.concatenate([_fit_feature_tree(*child, depth - 1) for child in children])


def _fit_interaction_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and Newton step of the best tree with one split on each of two features.

    The splits are chosen jointly because, in a pure interaction, neither has any gain alone.
    """

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        prefix_sums = histogram.cumsum(0).cumsum(1)
        top, left = prefix_sums[:, -1:], prefix_sums[-1:]
        return np.stack(
            [
                prefix_sums,
                top - prefix_sums,
                left - prefix_sums,
                prefix_sums[-1, -1] - top - left + prefix_sums,
            ]
        )

    grad_sums = sum_quadrants(gradient)
    hess_sums = sum_quadrants(hessian)
    gains = _gain(grad_sums, hess_sums).sum(0)
    split_row, split_column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gradient.shape)
    leaf_values = grad_sums[:, split_row, split_column] / (
        hess_sums[:, split_row, split_column] + _L2_PENALTY
    )
    return (
        float(gains.max()),
        leaf_values[2 * (rows > split_row) + (columns > split_column)],
    )
