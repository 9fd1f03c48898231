"""Forecast error metrics as aggregate expressions, usable with any ``groupBy``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.arrays import sum_over
from shelfcast.settings import FORECAST_HORIZON

# Added to denominators to avoid division by zero when sales are zero.
EPSILON = 1e-8
METRIC_NAMES = ("mae", "mse", "rmse", "smape", "mape", "wape")

# SQL templates, where {p} is the prediction and {y} is the target.
ABSOLUTE_ERROR = "abs({p} - {y})"
SQUARED_ERROR = "({p} - {y}) * ({p} - {y})"
VOLUME = "abs({y})"


@dataclass(frozen=True)
class ErrorMetrics:
    """Error metrics pooled over all rows and all elements of the prediction and target arrays.

    Elements are summed within each row before aggregation, which avoids exploding the arrays. With
    ``horizon=None``, both columns hold scalars instead of arrays.
    """

    prediction: str = "prediction"
    target: str = "target_sales"
    horizon: int | None = FORECAST_HORIZON
    epsilon: float = EPSILON

    def named(self, *names: str, prefix: str = "") -> list[Column]:
        """Return the requested metrics (all six by default), each aliased as ``prefix + name``."""
        return [
            getattr(self, name)().alias(prefix + name) for name in names or METRIC_NAMES
        ]

    def mae(self) -> Column:
        """Return the mean absolute error."""
        return F.expr(self._mean(ABSOLUTE_ERROR))

    def mse(self) -> Column:
        """Return the mean squared error."""
        return F.expr(self._mean(SQUARED_ERROR))

    def rmse(self) -> Column:
        """Return the square root of the pooled mean squared error."""
        return F.sqrt(self.mse())

    def smape(self) -> Column:
        """Return the symmetric MAPE (0 to 200). Predicting 0 for a target of 0 has zero error."""
        return F.expr(
            "100 * " + self._mean("abs({p} - {y}) / ((abs({p}) + abs({y})) / 2 + {e})")
        )

    def mape(self) -> Column:
        """Return the mean absolute percentage error.

        Zero targets are included, so the result can be very large for sparse series.
        """
        return F.expr("100 * " + self._mean("abs(({y} - {p}) / ({y} + {e}))"))

    def wape(self) -> Column:
        """Return the total absolute error as a percentage of total volume."""
        error = self._total(ABSOLUTE_ERROR)
        volume = self._total(VOLUME)
        return F.expr(f"100 * sum({error}) / (sum({volume}) + {self.epsilon!r}D)")

    def pinball_loss(self, quantile: float = 0.5) -> Column:
        """Return the pinball loss at ``quantile``, which equals half the MAE at 0.5."""
        if not 0 <= quantile <= 1:
            raise ValueError(f"quantile must lie between 0 and 1, got {quantile}")
        q = f"{float(quantile)!r}D"
        residual = "({y} - {p})"
        return F.expr(self._mean(f"greatest({q} * {residual}, ({q} - 1) * {residual})"))

    def row_total(self, formula: str) -> Column:
        """Sum ``formula`` over the array elements of each row. This is not an aggregate."""
        return F.expr(self._total(formula))

    def _total(self, formula: str) -> str:
        subscript = "" if self.horizon is None else "[{i}]"
        term = formula.format(
            p=f"double({self.prediction}{subscript})",
            y=f"double({self.target}{subscript})",
            e=f"{self.epsilon!r}D",
        )
        return sum_over(term, self.horizon or 1)

    def _mean(self, formula: str) -> str:
        return f"avg({self._total(formula)}) / {self.horizon or 1}"
