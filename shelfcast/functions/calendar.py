"""Calendar features derived from a date column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
FRIDAY = 4
SATURDAY = 5


def is_weekend(date_col: str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return F.expr(f"int(weekday({date_col}) >= {SATURDAY})")


def is_holiday(date_col: str) -> Column:
    """Return 1 for New Year's Day, Black Friday and Christmas Day, otherwise 0.

    Any Friday in November on or after the 23rd counts as Black Friday, so some years have two.
    """
    new_year = f"month({date_col}) = 1 AND day({date_col}) = 1"
    black_friday = f"month({date_col}) = 11 AND day({date_col}) >= 23 AND weekday({date_col}) = {FRIDAY}"
    christmas = f"month({date_col}) = 12 AND day({date_col}) = 25"
    return F.expr(f"int({new_year} OR {black_friday} OR {christmas})")


def calendar_features(date_col: str) -> dict[str, Column]:
    """Return the panel's five calendar columns, keyed by name. Monday is day 0."""
    return {
        "day_of_week": F.weekday(date_col),
        "is_weekend": is_weekend(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "is_holiday": is_holiday(date_col),
    }


def temporal_vector(date_col: str) -> Column:
    """Return an array of the one-hot encoded weekday (Monday first) followed by a weekend flag."""
    predicates = [f"= {day}" for day in range(DAYS_PER_WEEK)] + [f">= {SATURDAY}"]
    flags = ", ".join(
        f"double(weekday({date_col}) {predicate})" for predicate in predicates
    )
    return F.expr(f"array({flags})")
