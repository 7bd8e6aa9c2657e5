"""Cumulative-link ordinal regression (McCullagh, "Regression models for ordinal data", 1980) on sparse features.

A single weight vector gives each row a score, and P(grade >= g) = sigmoid(score - threshold g), with the thresholds in
ascending order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from lotwise.llm.arrays import counts_to_offsets

# Number of held-out scores sufficient to calibrate the thresholds, and minimum rows needed to train or calibrate.
_CALIBRATION_ROWS = 2_000
_MIN_ROWS = 40
_CALIBRATION_PENALTY = 5e-4


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix. Row ``i`` has ``counts[i]`` (feature index, value) entries, and must have at least one."""

    counts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.add.reduceat(
            weights.take(self.features) * self.values,
            counts_to_offsets(self.counts)[:-1],
        )

    def feature_sums(self, row_weights: np.ndarray, size: int) -> np.ndarray:
        """Return the sum of each feature's values, weighted by ``row_weights``."""
        return np.bincount(
            self.features, np.repeat(row_weights, self.counts) * self.values, size
        )


Blocks = Sequence[tuple[SparseRows, np.ndarray]]


def fit_calibrated(
    folds: Sequence[Blocks], size: int, grades: int, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit as in :func:`fit_ordinal`, but calibrate the thresholds and the weight scale on held-out rows.

    A model separates its training rows far better than unseen ones, so in-sample thresholds are too permissive for
    borderline rows. Folds are held out in turn until there are enough out-of-fold scores, and the resulting models are
    averaged. Falls back to a single uncalibrated fit on all folds if there are too few rows or the held-out scores do
    not increase with the grades.
    """
    fit = partial(fit_ordinal, size=size, grades=grades, penalty=penalty, steps=steps)
    fold_models, held_out = [], []
    for validation_fold in folds:
        train_blocks = [
            block for fold in folds if fold is not validation_fold for block in fold
        ]
        if (
            _count_rows(train_blocks) < _MIN_ROWS
            or _count_rows(held_out) >= _CALIBRATION_ROWS
        ):
            continue
        weights, thresholds = fit(train_blocks)
        fold_models.append((weights, thresholds[-1]))
        for block, labels in validation_fold:
            margins = block.times(weights) - thresholds[-1]
            held_out.append(
                (
                    SparseRows(np.ones_like(labels), np.zeros_like(labels), margins),
                    labels,
                )
            )
    if _count_rows(held_out) >= _MIN_ROWS:
        (slope,), thresholds = fit(held_out, size=1, penalty=_CALIBRATION_PENALTY)
        if slope > 0:
            weights, offset = (np.mean(values, axis=0) for values in zip(*fold_models))
            return slope * weights, thresholds + slope * offset
    return fit([block for fold in folds for block in fold])


def fit_ordinal(
    blocks: Blocks, size: int, grades: int, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood of blocks of rows and their grades.

    Features whose frequency differs more between grades are regularised less (Wang and Manning, "Baselines and
    bigrams", 2012), which helps separate a few informative words from thousands of noisy ones in a small sample.
    """
    is_observed = (
        sum(np.bincount(block.features, minlength=size) for block, _ in blocks) > 0
    )
    compact_index = np.cumsum(is_observed, dtype=np.int32) - 1
    reindexed_blocks = [
        (block._replace(features=compact_index[block.features]), labels)
        for block, labels in blocks
    ]
    weights = np.zeros(size)
    weights[is_observed], thresholds = _fit_observed_grades(
        reindexed_blocks, int(is_observed.sum()), grades, penalty, steps
    )
    return weights, thresholds


def _fit_observed_grades(
    blocks: Blocks, size: int, grades: int, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    num_rows = _count_rows(blocks)
    feature_scale = _compute_feature_contrast(blocks, size, grades)
    # Precondition each weight by its approximate curvature so that rare and common features converge at a similar rate.
    sum_squares = sum(
        np.bincount(block.features, np.square(block.values), size)
        for block, _ in blocks
    )
    preconditioner = np.sqrt(
        num_rows / (0.05 * sum_squares * feature_scale**2 + penalty)
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unscaled weights and the thresholds.

        Thresholds are parameterised as the first threshold followed by the logs of the gaps, which keeps them ordered.
        """
        return params[:size] * preconditioner, np.cumsum(
            np.append(params[size], np.exp(params[size + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights, thresholds = unpack_params(params)
        weights = raw_weights * feature_scale
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        loss = penalty / 2 * raw_weights @ raw_weights
        weight_grad = np.zeros(size)
        edge_grad = np.zeros(grades + 1)
        for block, labels in blocks:
            # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)) is numerically stable in the tails.
            score = block.times(weights)
            gap = np.diff(edges)[labels]
            lower_margin = score - edges[labels]
            upper_margin = edges[labels + 1] - score
            gap_factor = -np.expm1(-gap)
            loss += (
                np.logaddexp(0, -lower_margin)
                + np.logaddexp(0, -upper_margin)
                - np.log(gap_factor)
            ).sum()
            lower_term = _sigmoid(-lower_margin)
            upper_term = _sigmoid(-upper_margin)
            gap_term = np.exp(-gap) / gap_factor
            weight_grad += block.feature_sums(upper_term - lower_term, size)
            edge_grad += np.bincount(
                labels, lower_term + gap_term, grades + 1
            ) - np.bincount(labels + 1, upper_term + gap_term, grades + 1)
        threshold_param_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return (
            loss / num_rows,
            np.append(
                (weight_grad * feature_scale + penalty * raw_weights) * preconditioner,
                threshold_param_grad,
            )
            / num_rows,
        )

    raw_weights, thresholds = unpack_params(
        _minimise_lbfgs(objective, np.zeros(size + grades - 1), steps)
    )
    return raw_weights * feature_scale, thresholds


def _count_rows(blocks: Blocks) -> int:
    return sum(len(labels) for _, labels in blocks)


def _compute_feature_contrast(blocks: Blocks, size: int, grades: int) -> np.ndarray:
    """Score each feature by its imbalance across grades plus its over-representation below the top grade.

    Both terms are squared, smoothed log ratios. The second subtracts one occurrence, so a word that appears in only
    one low-grade document gets no boost from it.
    """
    observed = np.zeros((grades, size))
    for block, labels in blocks:
        np.add.at(observed, (np.repeat(labels, block.counts), block.features), 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    imbalance = np.abs(np.log((observed + 2) / (expected + 2))).max(axis=0)
    grade_share = np.maximum(observed.sum(axis=1, keepdims=True), 1) / observed.sum()
    lower_rates = np.maximum(observed[:-1] - 1, 0) / grade_share[:-1]
    top_rate = observed[-1] / grade_share[-1]
    return (
        0.1
        + imbalance**2
        + np.log((lower_rates + 4) / (top_rate + 4)).max(axis=0, initial=0) ** 2
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``objective`` from the initial ``params`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(steps):
        update, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ update / (param_delta @ grad_delta))
            update -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            update *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            update += (
                alpha - grad_delta @ update / (param_delta @ grad_delta)
            ) * param_delta
        update /= max(1.0, np.abs(update).max())

        while -gradient @ update > 1e-9:
            new_loss, new_gradient = objective(params + update)
            if new_loss <= loss + 1e-4 * gradient @ update:
                break
            update /= 2
        else:
            return params
        if update @ (new_gradient - gradient) > 0:
            history.append((update, new_gradient - gradient))
        params = params + update
        loss = new_loss
        gradient = new_gradient
    return params
