"""Expressions that normalize series to a common scale. Null scaling parameters yield null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RATING = 5


def minmax_scale(value_col: str, min_col: str, max_col: str) -> Column:
    """Map ``min_col`` to 0 and ``max_col`` to 1 without clipping; return 0 if they are equal."""
    return F.expr(
        f"IF({max_col} = {min_col}, 0, (double({value_col}) - {min_col}) / (double({max_col}) - {min_col}))"
    )


def minmax_unscale(scaled_col: str, min_col: str, max_col: str) -> Column:
    """Convert a min-max scaled value back to its original units."""
    return F.expr(f"{min_col} + {scaled_col} * (double({max_col}) - {min_col})")


def rating_scale(rating_col: str) -> Column:
    """Normalize a star rating by the maximum rating."""
    return F.expr(f"{rating_col} / {MAX_RATING}")


def log_count_scale(count_col: str, max_col: str) -> Column:
    """Return ``ln(1 + count_col) / ln(1 + max_col)``, or 0 if ``max_col`` is 0."""
    return F.expr(f"IF({max_col} = 0, 0, log1p({count_col}) / log1p({max_col}))")
