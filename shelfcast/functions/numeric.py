"""Scalar expressions for numeric columns that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(name: str) -> Column:
    """Check that the value is not null, NaN or infinite. Never returns null."""
    return F.expr(f"(abs({name}) < double('inf')) IS TRUE")


def finite_or_default(name: str, otherwise: float | None = None) -> Column:
    """Return the value if it is finite, else ``otherwise``."""
    fallback = "NULL" if otherwise is None else repr(otherwise)
    return F.expr(f"IF(abs({name}) < double('inf'), {name}, {fallback})")


def without_nan(name: str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.expr(f"IF(isnan({name}), NULL, {name})")


def percent_improvement(baseline: str, challenger: str) -> Column:
    """Return the percentage reduction in error from the baseline, or null if the baseline is 0."""
    return F.expr(f"try_divide(100 * ({baseline} - {challenger}), {baseline})")
