"""Column expressions for short, fixed-length arrays.

Spark evaluates higher-order functions row by row in interpreted mode. Unrolling over the array
indices keeps these expressions eligible for code generation, which is many times faster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.settings import CONDITION_ARRAY_COLS

# The JVM does not JIT-compile very large methods, so a loop is faster for longer arrays.
_MAX_UNROLLED_TERMS = 32


def sum_over(template: str, length: int) -> str:
    """Build SQL that sums ``template``, replacing ``{i}`` with each index in ``range(length)``."""

    def sum_range(start: int, stop: int) -> str:
        if stop - start == 1:
            return f"({template.format(i=start)})"
        middle = (start + stop) // 2
        return f"({sum_range(start, middle)} + {sum_range(middle, stop)})"

    return sum_range(0, length) if length > 0 else "0"


def array_over(template: str, length: int) -> Column:
    """Build an array from ``template``, replacing ``{i}`` with each index in ``range(length)``."""
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(length))})")


def array_mean(col_name: str, length: int) -> Column:
    """Return the mean of an array's elements."""
    if length > _MAX_UNROLLED_TERMS:
        return F.expr(f"aggregate({col_name}, 0D, (total, x) -> total + x) / {length}")
    return F.expr(f"{sum_over(col_name + '[{i}]', length)} / {length}")


def array_std(col_name: str, mean_col: str, length: int) -> Column:
    """Return an array's sample standard deviation given its mean in ``mean_col``; 0 if constant."""
    sum_of_squares = sum_over(
        f"({col_name}[{{i}}] - {mean_col}) * ({col_name}[{{i}}] - {mean_col})", length
    )
    return F.expr(
        f"IF(array_min({col_name}) = array_max({col_name}), 0, sqrt({sum_of_squares} / {length - 1}))"
    )


def is_complete(col_name: str, length: int) -> Column:
    """Check that the array has exactly ``length`` elements, all finite. Never returns null."""
    # NaN sorts above infinity, and array_contains returns null if there is a null and no match.
    return F.expr(
        f"(size({col_name}) = {length} AND array_max({col_name}) < float('inf')"
        f" AND NOT array_contains({col_name}, float('-inf'))) IS TRUE"
    )


def clamp_nonnegative(col_name: str, length: int) -> Column:
    """Clamp negative array elements to 0, preserving null elements."""
    return array_over(f"IF({col_name}[{{i}}] < 0, 0, {col_name}[{{i}}])", length)


def condition_vector() -> Column:
    """Concatenate an example's sales history, temporal features and review features."""
    return F.concat(*CONDITION_ARRAY_COLS)
