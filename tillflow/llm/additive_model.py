"""A generalised additive model with pairwise interactions for binary classification (labels 0 and 1).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. The tables are fitted by
cyclic boosting of shallow trees, first for the main effects and then for the pairs that best explain the
residuals (Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

# The feature indices of a main effect or pairwise interaction.
Term = tuple[int, ...]

NUM_BINS = 32
LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
L2_PENALTY = 5.0
# Each tree level splits once on each feature, so both main-effect and interaction trees have up to four leaves.
TREE_DEPTH_BY_TERM_SIZE = {1: 2, 2: 1}


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. `edges[f]` holds feature f's bin edges, and each table holds its term's log-odds contribution."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _logistic(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, pairs: int = 8, num_rounds: int = 60
) -> AdditiveModel:
    """Fit a model on one row of `features` per label. With no training rows, the model always predicts 0.5."""
    if not len(labels):
        return AdditiveModel([], 0.0, {})
    edges = [_compute_bin_edges(values) for values in features.T]
    booster = _Booster(_bin_features(features, edges), labels)
    booster.boost([(feature,) for feature in range(len(edges))], num_rounds)
    booster.boost(
        booster.strongest(list(combinations(range(len(edges)), 2)))[:pairs], num_rounds
    )
    return AdditiveModel(edges, booster.intercept, booster.tables)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each moved to the midpoint of the widest nearby gap to avoid splitting clusters."""
    values = np.sort(values)
    gaps = np.diff(values)
    max_gap_idx = [
        idx[gaps[idx].argmax()]
        for idx in np.array_split(np.arange(len(gaps)), NUM_BINS - 1)
        if gaps[idx].any()
    ]
    return values[max_gap_idx] + gaps[max_gap_idx] / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bounds, values) for bounds, values in zip(edges, features.T)
    ]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class _Booster:
    """Newton boosting of the logistic loss on binned features."""

    def __init__(self, bins: list[np.ndarray], labels: np.ndarray):
        self._bins, self._labels = bins, labels
        self.intercept = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        self.tables: dict[Term, np.ndarray] = {}
        self._log_odds = np.full(len(labels), self.intercept)

    def boost(self, terms: list[Term], num_rounds: int) -> None:
        cells = {term: self._cells(term) for term in terms}
        for term in terms * num_rounds:
            update = LEARNING_RATE * _fit_tree(
                _build_histogram(self._derivatives(), cells[term], len(term)),
                TREE_DEPTH_BY_TERM_SIZE[len(term)],
            )
            self.tables[term] = self.tables.get(term, 0) + update
            self._log_odds += update.ravel()[cells[term]]

    def strongest(self, terms: list[Term]) -> list[Term]:
        """Rank terms by the best gain from one split on each of their features, highest first."""
        derivatives = self._derivatives()
        return sorted(
            terms,
            key=lambda term: -_compute_split_gains(
                _build_histogram(derivatives, self._cells(term), len(term))
            ).max(),
        )

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self._bins[feature] for feature in term], (NUM_BINS,) * len(term)
        )

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        probability = _logistic(self._log_odds)
        return self._labels - probability, probability * (1 - probability)


def _build_histogram(
    derivatives: tuple[np.ndarray, np.ndarray], cells: np.ndarray, ndim: int
) -> np.ndarray:
    """Sum the negative gradients and the Hessians per cell, stacked along the last axis."""
    sums = [
        np.bincount(cells, values, NUM_BINS**ndim).reshape((NUM_BINS,) * ndim)
        for values in derivatives
    ]
    return np.stack(sums, axis=-1)


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Greedily fit a tree up to the given depth and return the leaf value for each cell."""
    shape = histogram.shape[:-1]
    if depth == 0 or min(shape) == 1:
        neg_gradient, hessian = histogram.reshape(-1, 2).sum(axis=0)
        return np.full(shape, neg_gradient / (hessian + L2_PENALTY))
    gains = _compute_split_gains(histogram)
    leaf_values = np.empty(shape)
    split_bins = np.unravel_index(gains.argmax(), gains.shape)
    for child in product(
        *((slice(split + 1), slice(split + 1, None)) for split in split_bins)
    ):
        leaf_values[child] = _fit_tree(histogram[child], depth - 1)
    return leaf_values


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain for every combination of one split per axis, indexed by the last bin before each split."""
    regions = [histogram]
    for axis, num_bins in enumerate(histogram.shape[:-1]):
        cumsums = [
            np.split(region.cumsum(axis), [num_bins - 1], axis) for region in regions
        ]
        regions = [child for left, total in cumsums for child in (left, total - left)]
    return sum(
        region[..., 0] ** 2 / (region[..., 1] + L2_PENALTY) for region in regions
    )
