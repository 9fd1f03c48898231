"""Least absolute deviations regression using iteratively reweighted least squares (IRLS).

Weighting each example by the inverse of its current absolute error reduces the problem to least
squares (Schlossmacher, 1973). Plain IRLS converges slowly, so each pass also runs a line search
over several step sizes and keeps the best for each forecast day. This gets within a fraction of a
percent of the minimum error in a few passes.
"""

import logging
from functools import partial

import numpy as np

from shelfcast.models.epochs import EpochResult
from shelfcast.models.linear import Moments, solve_normal_equations, with_intercept
from shelfcast.models.training_set import (
    Block,
    Sums,
    TrainingSet,
    error_sums,
    pooled_errors,
)

logger = logging.getLogger(__name__)

_STEP_LENGTHS = np.array([1.0, 2.0, 4.0])
# Residuals are clamped to a floor when computing weights. The floor starts high, so examples with
# near-zero early residuals do not dominate the fit, and decays with every pass.
_FIRST_FLOOR = 0.02
_FLOOR_DECAY = 0.3
_LAST_FLOOR = 1e-8
# The fit has converged when no forecast day's error improves by more than these tolerances.
_RELATIVE_TOLERANCE = 5e-4
_ABSOLUTE_TOLERANCE = 1e-8


def fit_least_absolute(
    data: TrainingSet, max_passes: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted coefficients and unclamped training MAE for each forecast day.

    If the fit does not converge within ``max_passes``, log a warning and return the best result.
    """
    candidates = Moments(data).ridge(0.0)[None]
    best_coefs = candidates[0]
    best_mae = np.full(data.horizon, np.inf)
    for iteration in range(1, max_passes + 1):
        coefficients, sums, candidates = _run_irls_step(data, candidates, iteration)
        mae = sums["unclamped"] / max(data.n_train, 1)
        gain = best_mae - mae
        best_coefs = np.where(gain > 0, coefficients, best_coefs)
        best_mae = np.minimum(best_mae, mae)
        tolerance = _RELATIVE_TOLERANCE * best_mae + _ABSOLUTE_TOLERANCE
        # The floor can inflate the error by up to half its value, so it must also be small.
        if np.all(gain <= tolerance) and np.all(
            _residual_floor(iteration - 1) <= 20 * tolerance
        ):
            break
    else:
        logger.warning(
            "The least-absolute fit had not settled after %d passes", max_passes
        )
    return best_coefs, best_mae


def run_least_absolute_epoch(
    data: TrainingSet, candidates: np.ndarray, epoch: int
) -> EpochResult:
    """Run one IRLS epoch and evaluate on the validation split. Epoch 0 is ordinary least squares."""
    if epoch == 0:
        return EpochResult(candidates, None, {}, Moments(data).ridge(0.0)[None])
    coefficients, sums, proposal = _run_irls_step(data, candidates, epoch)
    metrics = {
        **pooled_errors(sums["train"].T, data.n_train, "train"),
        **pooled_errors(sums["val"].T, data.n_val, "val"),
    }
    return EpochResult(
        coefficients,
        metrics["val_mae" if data.n_val else "train_mae"],
        metrics,
        proposal,
    )


def _residual_floor(iteration: int) -> float:
    return max(_FIRST_FLOOR * _FLOOR_DECAY ** (iteration - 1), _LAST_FLOOR)


def _run_irls_step(
    data: TrainingSet, candidates: np.ndarray, iteration: int
) -> tuple[np.ndarray, Sums, np.ndarray]:
    """Return each forecast day's best coefficients, their sums, and the next candidates."""
    totals = data.total(
        partial(_compute_normal_equations, candidates, _residual_floor(iteration))
    )
    days = np.arange(data.horizon)
    best_idx = totals["unclamped"].argmin(axis=0)
    sums = {name: values[best_idx, days] for name, values in totals.items()}
    current = candidates[best_idx, :, days].T
    solution = np.transpose(
        list(map(solve_normal_equations, sums["products"], sums["right_side"]))
    )
    return current, sums, current + _STEP_LENGTHS[:, None, None] * (solution - current)


def _compute_normal_equations(
    candidates: np.ndarray, floor: float, train: Block, val: Block
) -> Sums:
    """Compute error sums and weighted normal equations, indexed by candidate and forecast day."""
    n_candidates, n_coefs, horizon = candidates.shape
    coefficients = candidates.transpose(0, 2, 1).reshape(-1, n_coefs)

    def transpose_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
        return with_intercept(block.inputs).T.copy(), np.tile(
            block.targets.T, (n_candidates, 1)
        )

    (inputs, targets), (val_inputs, val_targets) = transpose_block(
        train
    ), transpose_block(val)
    predictions = coefficients @ inputs
    abs_errors = np.abs(predictions - targets)
    weights = 1 / np.maximum(abs_errors, floor)
    products = np.empty((len(coefficients), n_coefs, n_coefs))
    for i in range(n_coefs):
        products[:, i, i:] = products[:, i:, i] = weights @ (inputs[i:] * inputs[i]).T
    sums = {
        "unclamped": abs_errors.sum(axis=1),
        "train": error_sums(np.maximum(predictions, 0).T, targets.T).T,
        "val": error_sums(np.maximum(coefficients @ val_inputs, 0).T, val_targets.T).T,
        "products": products,
        "right_side": (weights * targets) @ inputs.T,
    }
    return {
        name: x.reshape(n_candidates, horizon, *x.shape[1:]) for name, x in sums.items()
    }
