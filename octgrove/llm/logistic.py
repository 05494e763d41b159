"""Sparse logistic regression by coordinate descent, fitting all cross-validation folds at once."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 30
# Zero-weight features are revisited only once every this many sweeps.
_FULL_SWEEP_INTERVAL = 6
_L1_PENALTY = 0.5
_L2_PENALTY = 0.02


class SparseFeature(NamedTuple):
    """The row indices and values of a feature's non-zero entries."""

    rows: np.ndarray
    values: np.ndarray


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_logistic(
    features: Sequence[SparseFeature],
    target: np.ndarray,
    fold_ids: np.ndarray,
    n_folds: int,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the bias and weights fitted on all examples, and the out-of-fold probabilities.

    Weights are constrained to be non-negative, so that benign words cannot cancel out a positive
    feature, however long the text. With no examples, the bias keeps its negative initial value.
    """
    all_rows = np.arange(len(target))
    features = [SparseFeature(all_rows, np.ones(len(target))), *features]
    # Model m holds out fold m; the last model is trained on all examples.
    train_mask = fold_ids[:, None] != np.arange(n_folds + 1)
    weights = np.zeros((len(features), n_folds + 1))
    prior_log_odds = np.log(
        (target @ train_mask + 0.01) / ((1 - target) @ train_mask + 1)
    )
    margins = np.tile(prior_log_odds, (len(target), 1))
    for sweep in range(_MAX_SWEEPS):
        active = weights.any(axis=1) | (sweep % _FULL_SWEEP_INTERVAL == 0)
        active[0] = True
        for feature_index in np.flatnonzero(active):
            (rows, values), old_weights = (
                features[feature_index],
                weights[feature_index],
            )
            probs = sigmoid(margins[rows])
            row_mask = train_mask[rows]
            l1_penalty, lower_bound = (
                (_L1_PENALTY, 0.0) if feature_index else (0.0, -np.inf)
            )
            gradient = (
                values @ (row_mask * (probs - target[rows, None]))
                + l1_penalty
                + _L2_PENALTY * old_weights
            )
            hessian = values**2 @ (row_mask * probs * (1 - probs)) + _L2_PENALTY
            new_weights = np.maximum(
                old_weights - np.clip(gradient / hessian, -1, 1), lower_bound
            )
            margins[rows] += np.outer(values, new_weights - old_weights)
            weights[feature_index] = new_weights
    return (
        float(prior_log_odds[-1] + weights[0, -1]),
        weights[1:, -1],
        sigmoid(margins[all_rows, fold_ids]),
    )
