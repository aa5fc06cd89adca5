"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

A row's log-odds are the sum of an intercept, one lookup table entry per feature, and one per
selected feature pair. Boosting updates the tables round-robin, adding a shallow tree scaled by the
learning rate to each, so the tables remain interpretable regardless of the number of trees.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from brocante.llm.fitting import sigmoid

# Number of bins per table axis, keyed by the number of features in the term.
BINS = {1: 256, 2: 32}
LEARNING_RATE = 0.1
TREE_DEPTH = 2
# L2 regularization added to a leaf's Hessian, which shrinks leaves with little data towards zero.
LEAF_PENALTY = 5.0
# Hold out one in every VALIDATION_STEP rows; stop early after PATIENCE cycles without improvement on them.
VALIDATION_STEP, PATIENCE = 6, 10

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with per-feature bin ``edges`` and log-odds ``tables`` keyed by feature indices."""

    edges: np.ndarray
    intercept: float
    tables: Mapping[Term, np.ndarray]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log-odds, with shape (terms, rows)."""
        bins = _bin_features(self.edges, features)
        return np.array(
            [
                table.ravel()[_get_cell_indices(bins, term)]
                for term, table in self.tables.items()
            ]
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, num_pairs: int, max_cycles: int
) -> AdditiveModel:
    """Fit the main effects, then the ``num_pairs`` interactions that best explain the residuals."""
    quantiles = np.arange(1, BINS[1]) / BINS[1]
    binning_data = features if len(features) else np.zeros((1, features.shape[1]))
    edges = np.quantile(binning_data, quantiles, axis=0).T
    bins = _bin_features(edges, features)
    columns = range(features.shape[1])
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), intercept)
    main_effects, logits = _boost(
        bins, labels, logits, [(column,) for column in columns], max_cycles
    )
    derivatives = _compute_loss_derivatives(labels, logits)

    def compute_pair_gain(pair: Term) -> float:
        return _fit_pair_split(
            *_build_histograms(_get_cell_indices(bins, pair), pair, derivatives)
        )[1]

    top_pairs = sorted(combinations(columns, 2), key=compute_pair_gain, reverse=True)[
        :num_pairs
    ]
    interactions, _ = _boost(bins, labels, logits, top_pairs, max_cycles)
    return AdditiveModel(edges, intercept, main_effects | interactions)


def _boost(
    bins: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    terms: Sequence[Term],
    max_cycles: int,
) -> tuple[dict[Term, np.ndarray], np.ndarray]:
    """Run cyclic boosting and return the tables and logits with the lowest validation loss."""
    is_holdout = np.arange(len(labels)) % VALIDATION_STEP == VALIDATION_STEP - 1
    cells = {term: _get_cell_indices(bins, term) for term in terms}
    tables = {term: np.zeros(_get_term_shape(term)) for term in terms}

    def compute_validation_loss() -> float:
        return (
            np.logaddexp(0, logits[is_holdout])
            - labels[is_holdout] * logits[is_holdout]
        ).sum()

    best_loss = compute_validation_loss()
    best_cycle = 0
    best_state = (dict(tables), logits)
    for cycle in range(max_cycles):
        for term in terms:
            histograms = _build_histograms(
                cells[term],
                term,
                _compute_loss_derivatives(labels, logits) * ~is_holdout,
            )
            tree = (
                _fit_tree(*histograms, TREE_DEPTH)
                if len(term) == 1
                else _fit_pair_split(*histograms)[0]
            )
            tables[term] = tables[term] + LEARNING_RATE * tree
            logits = logits + LEARNING_RATE * tree.ravel()[cells[term]]
        if compute_validation_loss() <= best_loss:
            best_loss = compute_validation_loss()
            best_cycle = cycle
            best_state = (dict(tables), logits)
        elif cycle - best_cycle >= PATIENCE:
            break
    return best_state


def _fit_tree(residual: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature's histograms and return the leaf value for each bin."""
    leaf_value = residual.sum() / (hessian.sum() + LEAF_PENALTY)
    if depth and len(residual) > 1:
        sums = _compute_split_sums(residual, 0)
        weights = _compute_split_sums(hessian, 0) + LEAF_PENALTY
        gains = (sums**2 / weights).sum(axis=0)
        if gains.max() > leaf_value * residual.sum():
            split_index = gains.argmax() + 1
            children = zip(
                np.split(residual, [split_index]), np.split(hessian, [split_index])
            )
            return np.concatenate([_fit_tree(*child, depth - 1) for child in children])
    return np.full(len(residual), leaf_value)


def _fit_pair_split(
    residual: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, float]:
    """Find the best joint split of a feature pair and return the per-cell leaf values and the gain."""
    sums = _compute_split_sums(_compute_split_sums(residual, 1), 1)
    leaf_values = sums / (
        _compute_split_sums(_compute_split_sums(hessian, 1), 1) + LEAF_PENALTY
    )
    gains = (sums * leaf_values).sum(axis=(0, 1))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(residual.shape)
    return (
        leaf_values[(rows > row) * 1, (columns > column) * 1, row, column],
        gains.max(),
    )


def _compute_split_sums(histogram: np.ndarray, axis: int) -> np.ndarray:
    """Return the left and right sums for every split point on ``axis``, stacked along a new first axis."""
    left_sums = np.delete(histogram.cumsum(axis), -1, axis)
    return np.stack([left_sums, histogram.sum(axis, keepdims=True) - left_sums])


def _compute_loss_derivatives(labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return each row's residual (negative gradient) and Hessian for the logistic loss."""
    probabilities = sigmoid(logits)
    return np.stack([labels - probabilities, probabilities * (1 - probabilities)])


def _build_histograms(
    cells: np.ndarray, term: Term, derivatives: np.ndarray
) -> list[np.ndarray]:
    shape = _get_term_shape(term)
    return [
        np.bincount(cells, derivative, np.prod(shape)).reshape(shape)
        for derivative in derivatives
    ]


def _bin_features(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.array(
        [
            feature_edges.searchsorted(values)
            for feature_edges, values in zip(edges, features.T)
        ]
    )


def _get_cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    return np.ravel_multi_index(
        bins[list(term)] * BINS[len(term)] // BINS[1], _get_term_shape(term)
    )


def _get_term_shape(term: Term) -> tuple[int, ...]:
    return (BINS[len(term)],) * len(term)
