"""Linear regression from a Gram matrix, computed in one pass and reusable across models."""

from collections.abc import Sequence

import numpy as np

from shelfcast.models.network import DenseNetwork
from shelfcast.models.training_set import Block, Sums, TrainingSet


def with_intercept(inputs: np.ndarray) -> np.ndarray:
    """Append an intercept column of ones to the inputs."""
    return np.hstack([inputs, np.ones((len(inputs), 1))])


def linear_network(coefficients: np.ndarray) -> DenseNetwork:
    """Build a linear model with non-negative output.

    ``coefficients`` has one column per forecast day, with the intercepts in the last row.
    """
    n_rows, horizon = coefficients.shape
    return DenseNetwork((n_rows - 1, horizon), coefficients)


def solve_normal_equations(products: np.ndarray, right_side: np.ndarray) -> np.ndarray:
    """Solve the system, returning the minimum-norm solution if inputs are constant or collinear."""
    return np.linalg.lstsq(products, right_side, rcond=1e-13)[0]


class Moments:
    """Means and covariances of the inputs and targets over all training examples.

    Pass ``sums`` to avoid another scan if ``sums_of_products`` has already been aggregated.
    """

    def __init__(self, data: TrainingSet, sums: Sums | None = None) -> None:
        products = (sums or data.total(sums_of_products))["products"] / max(
            data.n_train, 1
        )
        self._n_inputs = data.n_inputs
        self._means = products[-1, :-1]
        self._covariances = products[:-1, :-1] - np.outer(self._means, self._means)

    def ridge(
        self, penalty: float, input_indices: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return coefficients that minimise MSE plus ``penalty`` times the sum of squared weights.

        If ``input_indices`` is given, all other inputs get zero weight. Inputs are not
        standardised, and the intercepts, which form the last row, are not penalised.
        """
        n = self._n_inputs
        idx = (
            np.arange(n)
            if input_indices is None
            else np.array(input_indices, dtype=int)
        )
        penalised_cov = self._covariances[np.ix_(idx, idx)] + penalty * np.eye(len(idx))
        weights = np.zeros((n, len(self._means) - n))
        weights[idx] = solve_normal_equations(penalised_cov, self._covariances[idx, n:])
        return np.vstack([weights, self._means[n:] - self._means[:n] @ weights])

    def residual_covariance(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the covariance matrix of a linear model's residuals across forecast days."""
        residual_transform = np.vstack(
            [-coefficients[:-1], np.eye(coefficients.shape[1])]
        )
        return residual_transform.T @ self._covariances @ residual_transform


def sums_of_products(train: Block, val: Block) -> Sums:
    """Compute one training block's Gram matrix, the partial aggregate for ``Moments``."""
    matrix = with_intercept(np.hstack(train))
    return {"products": matrix.T @ matrix}
