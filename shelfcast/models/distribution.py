"""Conditional distribution of sales over the forecast horizon, fitted in two passes.

This is a distributional index model (Henzi, Kleger and Ziegel, 2021). A ridge regression on all
conditioning features predicts each day's expected sales. Days are bucketed into cells by expected
sales and historical volatility, and each cell stores a histogram of actual sales. This preserves
what a normal distribution would lose: zero inflation, skew and the lower bound. A Gaussian copula,
using the correlations of the regression residuals, models dependence between the days of a week.

Cell and bin boundaries are derived from the training sales, so sales may be on any scale.
"""

from collections.abc import Sequence
from functools import cached_property, partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.functions.arrays import condition_vector
from shelfcast.models.linear import Moments, linear_network, sums_of_products
from shelfcast.models.network import DenseNetwork
from shelfcast.models.scoring import apply_model
from shelfcast.models.training_set import Block, Sums, TrainingSet
from shelfcast.operators.evaluation import FORECAST_QUANTILES
from shelfcast.settings import PRODUCT_DATE_KEYS

_RIDGE_PENALTY = 1e-3
# Number of buckets for expected sales and for volatility.
_N_LEVELS, _N_VOLATILITIES = 24, 8
# Bin edges are 0, this many quantiles of the positive sales, and as many evenly spaced values.
_N_EDGES = 100
# The first pass builds a sales histogram on this log-spaced grid, with 32 points per doubling.
_LOG_GRID = np.exp2(np.arange(-64 * 32, 64 * 32) / 32)
# Smooth sparse cells with this many pseudo-counts from their neighbours, weighted by proximity.
_BORROWED, _NEIGHBOUR_WEIGHT = 50, 0.1
# Round fitted values to this many decimals to mask floating-point noise from summation order.
_DECIMALS = 9

_Z_GRID = np.linspace(-6, 6, 2401)
_NORMAL_CDF = np.array([NormalDist().cdf(z) for z in _Z_GRID])
_CDF_SLOPES = np.append(np.diff(_NORMAL_CDF) / np.diff(_Z_GRID), 0)
# Slots per cell in the inverse CDF lookup table. A power of two keeps slot boundaries exact.
_N_SLOTS = 1024


class SalesDistribution:
    """Predicts daily quantiles, and samples full weeks when called as ``model(noise, conditions)``."""

    def __init__(self, document: dict) -> None:
        self._level = DenseNetwork(**document["level"])
        self._history_window = document["history_window"]
        self._scale = document["scale"]
        self._values = np.array(document["bin_values"])
        self._mixing = np.linalg.cholesky(document["correlation"]).T
        self.noise_dim = self.horizon = len(self._mixing)
        # Offset the CDF of cell c by c, so a single binary search covers all cells.
        cumulative = _smooth_counts(np.array(document["counts"], dtype=float)).cumsum(
            axis=1
        )
        offsets = np.arange(len(cumulative))[:, None]
        self._steps = (cumulative / cumulative[:, -1:] + offsets).ravel()

    def __call__(self, noise: np.ndarray, conditions: np.ndarray) -> np.ndarray:
        return self.quantile(conditions, _normal_cdf(noise @ self._mixing))

    def quantile(self, conditions: np.ndarray, level: float | np.ndarray) -> np.ndarray:
        """Return each day's sales quantile at ``level``, which must be strictly between 0 and 1.

        If expected sales exceed the training maximum, the quantile is scaled up proportionally.
        """
        expected = self._level(conditions) / self._scale
        cells = _assign_cells(
            expected, conditions[:, : self._history_window] / self._scale
        )
        return self._value_at(cells + level) * np.maximum(expected, 1)

    def _value_at(self, offset_probs: np.ndarray) -> np.ndarray:
        """Evaluate the inverse CDF by table lookup, falling back to binary search where needed."""
        values = self._slot_values.take(
            (offset_probs * _N_SLOTS).astype(int), mode="clip"
        )
        misses = np.flatnonzero(np.isnan(values))
        bins = np.searchsorted(self._steps, offset_probs.take(misses)) % len(
            self._values
        )
        values.put(misses, self._values[bins])
        return values

    @cached_property
    def _slot_values(self) -> np.ndarray:
        """Lookup table of the bin value for each slot, with NaN where a slot spans several bins."""
        bins = np.searchsorted(
            self._steps, np.arange(self._steps[-1] * _N_SLOTS + 2) / _N_SLOTS
        )
        return np.where(
            bins[:-1] == bins[1:], self._values[bins[:-1] % len(self._values)], np.nan
        )


def fit_distribution(data: TrainingSet) -> dict:
    """Fit a ``SalesDistribution`` and return its document. Inputs must start with sales history."""
    stats = data.total(_compute_moments_and_size_counts)
    history_window = data.spec.history_window
    moments = Moments(data, stats)
    edges = _compute_bin_edges(stats["sizes"])
    scale = float(edges[-1])
    coefficients = moments.ridge(_RIDGE_PENALTY * scale**2).round(_DECIMALS)
    level = linear_network(coefficients)
    covariance = moments.residual_covariance(coefficients) / scale**2 + 1e-6 * np.eye(
        data.horizon
    )
    std_devs = np.sqrt(np.diag(covariance))
    sums = data.total(partial(_compute_histograms, level, history_window, edges))
    bin_values = sums["bin_totals"] / np.maximum(sums["counts"].sum(axis=0), 1)
    return {
        "level": level.to_document(),
        "history_window": history_window,
        "scale": scale,
        "correlation": (covariance / np.outer(std_devs, std_devs))
        .round(_DECIMALS)
        .tolist(),
        "counts": sums["counts"].tolist(),
        "bin_values": bin_values.round(_DECIMALS).tolist(),
    }


def forecast_quantiles(
    examples: DataFrame,
    distribution: SalesDistribution,
    quantiles: Sequence[float] = FORECAST_QUANTILES,
) -> DataFrame:
    """Return one row per example and ``step``, with ``target`` and quantiles (``q10`` for 0.1)."""
    if not all(0 < level < 1 for level in quantiles):
        raise ValueError(
            f"quantiles must lie strictly between 0 and 1, got {quantiles}"
        )
    horizon = distribution.horizon

    def predict_quantiles(conditions: np.ndarray) -> np.ndarray:
        return np.hstack(
            [distribution.quantile(conditions, level) for level in quantiles]
        )

    quantiles_col = apply_model(
        predict_quantiles, [condition_vector()], horizon * len(quantiles)
    )
    return (
        examples.withColumn("levels", quantiles_col)
        .selectExpr(
            *PRODUCT_DATE_KEYS, "levels", "posexplode(target_sales) AS (pos, target)"
        )
        .selectExpr(
            *PRODUCT_DATE_KEYS,
            "pos + 1 AS step",
            "target",
            *(
                f"levels[pos + {i * horizon}] AS `q{100 * q:g}`"
                for i, q in enumerate(quantiles)
            ),
        )
    )


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Linearly interpolate the standard normal CDF. The uniform grid avoids a binary search."""
    low, high = _Z_GRID[0], _Z_GRID[-1]
    z = np.clip(z, low, high)
    idx = ((z - low) * ((len(_Z_GRID) - 1) / (high - low))).astype(int)
    return _CDF_SLOPES.take(idx) * (z - _Z_GRID.take(idx)) + _NORMAL_CDF.take(idx)


def _compute_moments_and_size_counts(train: Block, val: Block) -> Sums:
    bins = np.searchsorted(_LOG_GRID[:-1], train.targets[train.targets > 0])
    return {
        **sums_of_products(train, val),
        "sizes": np.bincount(bins, minlength=len(_LOG_GRID)),
    }


def _compute_bin_edges(size_counts: np.ndarray) -> np.ndarray:
    """Return upper bin edges up to the maximum sales value.

    Quantile edges add resolution where sales are dense; evenly spaced edges cap the bin width.
    """
    if not size_counts.any():
        return np.array([0.0, 1.0])
    fractions = np.linspace(0, 1, _N_EDGES + 1)
    quantiles = _LOG_GRID[
        np.searchsorted(size_counts.cumsum(), fractions[1:] * size_counts.sum())
    ]
    return np.union1d(quantiles, fractions * quantiles[-1])


def _assign_cells(expected: np.ndarray, histories: np.ndarray) -> np.ndarray:
    """Return the cell index for each row and day, given inputs normalised by the maximum sales.

    Cells are narrowest near 0, where most observations fall.
    """

    def bucketize(values: np.ndarray, n_buckets: int) -> np.ndarray:
        return np.minimum(np.sqrt(values) * n_buckets, n_buckets - 1).astype(int)

    volatility = 2 * histories.std(axis=1, keepdims=True)
    return bucketize(expected, _N_LEVELS) * _N_VOLATILITIES + bucketize(
        volatility, _N_VOLATILITIES
    )


def _compute_histograms(
    level: DenseNetwork,
    history_window: int,
    edges: np.ndarray,
    train: Block,
    val: Block,
) -> Sums:
    sales = np.maximum(train.targets, 0).ravel()
    n_bins = len(edges)
    scale = edges[-1]
    bins = np.searchsorted(edges[:-1], sales)
    cells = _assign_cells(
        level(train.inputs) / scale, train.inputs[:, :history_window] / scale
    ).ravel()
    counts = np.bincount(
        cells * n_bins + bins, minlength=_N_LEVELS * _N_VOLATILITIES * n_bins
    )
    return {
        "counts": counts.reshape(-1, n_bins),
        "bin_totals": np.bincount(bins, sales, n_bins),
    }


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    level, volatility = np.divmod(np.arange(len(counts)), _N_VOLATILITIES)
    distance = np.abs(level - level[:, None]) + np.abs(volatility - volatility[:, None])
    prior = (
        _NEIGHBOUR_WEIGHT**distance @ counts if counts.any() else np.ones_like(counts)
    )
    return counts + _BORROWED * prior / prior.sum(axis=1, keepdims=True)
