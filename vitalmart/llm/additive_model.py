"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds that a document is high quality are a sum of lookup table entries: one table per
feature, plus one for each of a few feature pairs. Boosting updates the tables round-robin with a
small step from a shallow tree, so no single feature absorbs an effect that others also explain.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from vitalmart.llm.labelled import LabelledExamples

# Added to each leaf's Hessian to shrink the updates of leaves with few examples.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters: table sizes, number of boosting rounds and learning rate."""

    bins: int = 256
    pair_bins: int = 16
    pairs: int = 4
    cycles: int = 80
    pair_cycles: int = 40
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """A lookup table over one or two features (``signals``), with axes binned at ``edges``."""

    signals: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return the flat table index for each feature row."""
        bins = [
            np.searchsorted(edges, features[:, i])
            for i, edges in zip(self.signals, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and lookup tables over the features listed in ``names``."""

    names: tuple[str, ...]
    intercept: float
    terms: tuple[Term, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability that each feature row belongs to a high-quality document."""
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(features))
        return _sigmoid(log_odds)


def fit_additive_model(
    examples: LabelledExamples, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    If either class is missing, the model predicts the positive rate, with add-one smoothing, for
    every document.
    """
    names, features, labels = examples
    intercept = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    if labels.all() or not labels.any():
        return AdditiveModel(tuple(names), intercept, ())
    log_odds = np.full(len(labels), intercept)

    def boost(terms: list[Term], cycles: int) -> None:
        cells_by_term = [term.cells(features) for term in terms]
        for _ in range(cycles):
            for term, cells in zip(terms, cells_by_term):
                _, tree = _fit_shallow_tree(
                    *_gradient_histograms(term, cells, log_odds, labels)
                )
                term.table[...] += params.learning_rate * tree
                log_odds[...] += params.learning_rate * tree.take(cells)

    def compute_gain(term: Term) -> float:
        gain, _ = _fit_shallow_tree(
            *_gradient_histograms(term, term.cells(features), log_odds, labels)
        )
        return gain

    non_constant = [i for i in range(len(names)) if np.ptp(features[:, i]) > 0]
    main_effects = [_init_term(features, (i,), params.bins) for i in non_constant]
    boost(main_effects, params.cycles)
    pairs = [
        _init_term(features, pair, params.pair_bins)
        for pair in combinations(non_constant, 2)
    ]
    pairs = sorted(pairs, key=compute_gain, reverse=True)[: params.pairs]
    boost(pairs, params.pair_cycles)
    return AdditiveModel(tuple(names), intercept, (*main_effects, *pairs))


def _init_term(
    features: np.ndarray, feature_indices: tuple[int, ...], num_bins: int
) -> Term:
    edges = tuple(_bin_edges(features[:, i], num_bins) for i in feature_indices)
    return Term(feature_indices, edges, np.zeros([len(axis) + 1 for axis in edges]))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges, each midway between two distinct values."""
    uniques, counts = np.unique(values, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts), len(values) * np.arange(1, num_bins) / num_bins
    )
    lower_idx = np.unique(np.minimum(quantiles, len(uniques) - 2))
    return (uniques[lower_idx] + uniques[lower_idx + 1]) / 2


def _gradient_histograms(
    term: Term, cells: np.ndarray, log_odds: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negative Hessian of the log-likelihood for each table cell."""
    probs = _sigmoid(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _fit_shallow_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree and return its gain and the update for each cell."""
    sums = np.stack([gradient, hessian])
    leaves = _split_intervals(sums) if gradient.ndim == 1 else _split_quadrants(sums)
    leaf_sums = np.stack(
        [np.bincount(leaves.ravel(), histogram.ravel()) for histogram in sums]
    )
    leaf_values = leaf_sums[0] / (leaf_sums[1] + _L2_REGULARIZATION)
    return (
        _leaf_score(leaf_sums).sum() - _leaf_score(leaf_sums.sum(axis=1)),
        leaf_values[leaves],
    )


def _split_intervals(sums: np.ndarray) -> np.ndarray:
    """Assign each bin to a leaf using the best root split, then the best split on each side."""

    def find_best_split(start: int, end: int) -> int:
        left_sums = np.cumsum(sums[:, start:end], axis=1)
        scores = _leaf_score(left_sums[:, :-1]) + _leaf_score(
            left_sums[:, -1:] - left_sums[:, :-1]
        )
        return start + 1 + int(scores.argmax()) if len(scores) else end

    num_bins = sums.shape[1]
    root_split = find_best_split(0, num_bins)
    splits = [
        find_best_split(0, root_split),
        root_split,
        find_best_split(root_split, num_bins),
    ]
    return np.searchsorted(splits, np.arange(num_bins), side="right")


def _split_quadrants(sums: np.ndarray) -> np.ndarray:
    """Assign each cell to a leaf using the best pair of splits, one per axis."""
    corner = sums.cumsum(axis=1).cumsum(axis=2)
    top = corner[:, :, -1:]
    left = corner[:, -1:, :]
    total = corner[:, -1:, -1:]
    scores = sum(
        map(
            _leaf_score,
            (corner, top - corner, left - corner, total - top - left + corner),
        )
    )
    split_row, split_column = np.unravel_index(scores.argmax(), scores.shape)
    row, column = np.indices(scores.shape)
    return 2 * (row > split_row) + (column > split_column)


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))
