"""Aggregate expressions that are well defined for constant or partly missing input.

Merging partial moments introduces floating-point error even when all values are equal, so constant
columns are detected by comparing the minimum and maximum instead of checking the variance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest(col_name: str, order_col: str) -> Column:
    """Return the value from the row with the highest ``order_col``, ignoring nulls and NaN."""
    return F.expr(
        f"max_by({col_name}, IF({col_name} IS NULL OR isnan({col_name}), NULL, {order_col}))"
    )


def sample_std(col_name: str) -> Column:
    """Return the sample standard deviation: exactly 0 if constant, null for under two values."""
    return F.expr(f"stddev_samp({col_name}) * int({_is_non_constant_sql(col_name)})")


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    The two columns must be null on the same rows.
    """
    corr_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(
        f"IF({_is_non_constant_sql(x)} AND {_is_non_constant_sql(y)}, {corr_sql}, NULL)"
    )


def slope(x: str, y: str) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    slope_sql = f"try_divide(covar_pop({x}, {y}), var_pop({x}))"
    return F.expr(
        f"IF({_is_non_constant_sql(x)}, IF({_is_non_constant_sql(y)}, {slope_sql}, 0), NULL)"
    )


def _is_non_constant_sql(col_name: str) -> str:
    return f"min({col_name}) < max({col_name})"
