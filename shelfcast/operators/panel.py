"""Build the gap-filled, scaled panel from daily totals.

``daily`` always has at most one row per series and day, and a missing day means no sales. The
length of a series is therefore bounded by its date range regardless of sales volume, which keeps
window partitions small. All statistics are computed before gap filling: the filled rows, often
twenty times as many, are produced last and never shuffled.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_features
from shelfcast.functions.numeric import finite_or_default
from shelfcast.functions.scaling import log_count_scale, minmax_scale, rating_scale
from shelfcast.runtime import repartition_by_keys
from shelfcast.settings import NUM_BEST_SELLERS, MIN_HISTORY_DAYS, PRODUCT_COL
from shelfcast.sources.schemas import MEASURE_COLUMNS, PANEL_FEATURE_COLUMNS


def series_spans(
    df: DataFrame, key: str = PRODUCT_COL, totals: Sequence[str] = ()
) -> DataFrame:
    """Return each series' first and last date and ``days_active``, the inclusive day count.

    ``df`` may contain duplicate dates. ``totals`` are extra SQL aggregates to compute per series.
    """
    agg_exprs = (
        "min(date) AS first_date",
        "max(date) AS last_date",
        *totals,
        "datediff(max(date), min(date)) + 1 AS days_active",
    )
    return df.groupBy(key).agg(*map(F.expr, agg_exprs))


def is_eligible(min_history_days: int = MIN_HISTORY_DAYS) -> Column:
    """Return true where a span is long enough to model, regardless of how many days had sales."""
    return F.expr(f"days_active >= {int(min_history_days)}")


def eligible_spans(
    df: DataFrame,
    key: str = PRODUCT_COL,
    min_history_days: int = MIN_HISTORY_DAYS,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return the spans of eligible series, which summarize the panel without building it."""
    return series_spans(df, key, totals).filter(is_eligible(min_history_days))


def filter_eligible(
    daily: DataFrame, key: str = PRODUCT_COL, min_history_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Keep the rows of eligible series. Shuffles once; later per-series steps reuse the partitioning."""
    over = _series_window_sql(key)
    days_active = F.expr(f"datediff(max(date) {over}, min(date) {over}) + 1")
    with_days_active = repartition_by_keys(daily, key).withColumn(
        "days_active", days_active
    )
    return with_days_active.filter(is_eligible(min_history_days)).drop("days_active")


def fill_invalid_measures(daily: DataFrame) -> DataFrame:
    """Set null or non-finite measures and negative review counts to 0."""
    filled_measures = {
        name: finite_or_default(name, otherwise=0) for name in MEASURE_COLUMNS
    }
    return daily.withColumns(
        {**filled_measures, "review_count": F.expr("greatest(review_count, 0)")}
    )


def fill_gaps(daily: DataFrame, key: str = PRODUCT_COL) -> DataFrame:
    """Add rows with zero measures for the missing dates within each series.

    Each row is exploded into the days before the next row, forward-filling its other columns.
    """
    next_date = f"lead(date) OVER (PARTITION BY {key} ORDER BY date)"
    fill_exprs = {
        "date": "date_add(date, _idle)",
        **{m: f"IF(_idle = 0, {m}, 0)" for m in MEASURE_COLUMNS},
    }
    return (
        daily.selectExpr("*", f"coalesce(datediff({next_date}, date), 1) AS _days")
        .selectExpr("*", "explode(sequence(0, _days - 1, 1)) AS _idle")
        .selectExpr(
            *(f"{fill_exprs.get(name, name)} AS {name}" for name in daily.columns)
        )
    )


def spans_with_scale_stats(
    daily: DataFrame, key: str = PRODUCT_COL, min_history_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Return each eligible series' span and scaling statistics.

    These are the only values through which a panel row depends on the other days of its series.
    """
    return eligible_spans(daily, key, min_history_days, _scale_stats_sql())


def scale_stats(
    daily: DataFrame, key: str = PRODUCT_COL, min_history_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Return each eligible series' scaling statistics, counting missing days as zero sales."""
    spans = spans_with_scale_stats(daily, key, min_history_days)
    return spans.select(key, "sales_min", "sales_max", "review_max")


def with_scale_stats(
    daily: DataFrame, key: str = PRODUCT_COL, fit_until: dt.date | None = None
) -> DataFrame:
    """Add each series' ``sales_min``, ``sales_max`` and ``review_max`` to its rows.

    If ``fit_until`` is set, they are fitted on dates up to and including it, and are null for a
    series that starts later.
    """
    return daily.selectExpr("*", *_scale_stats_sql(_series_window_sql(key), fit_until))


def scale_features(df: DataFrame) -> DataFrame:
    """Add the scaled feature columns; ``df`` must already contain the scaling statistics."""
    return df.withColumns(
        {
            "daily_sales_norm": minmax_scale("daily_sales", "sales_min", "sales_max"),
            "avg_rating_norm": rating_scale("avg_rating"),
            "review_count_log": F.log1p("review_count"),
            "review_count_norm": log_count_scale("review_count", "review_max"),
        }
    )


def complete_panel(
    daily: DataFrame,
    key: str = PRODUCT_COL,
    fit_until: dt.date | None = None,
    only: str = "true",
) -> DataFrame:
    """Fill the gaps in every series and add calendar and scaled features, returning 15 columns.

    ``only`` is a SQL predicate that filters the output rows and may use the scaling statistics.
    """
    dense = fill_gaps(with_scale_stats(daily, key, fit_until), key).filter(only)
    with_features = scale_features(dense).withColumns(calendar_features("date"))
    return with_features.selectExpr(
        key, "date", *MEASURE_COLUMNS, *PANEL_FEATURE_COLUMNS
    )


def build_panel(
    daily: DataFrame,
    key: str = PRODUCT_COL,
    min_history_days: int = MIN_HISTORY_DAYS,
    fit_until: dt.date | None = None,
) -> DataFrame:
    """Build the standard panel from all series that span at least ``min_history_days``.

    By default scaling is fitted on the whole series, so a late peak leaks into earlier values.
    Pass the last train date as ``fit_until`` to prevent this leakage.
    """
    return complete_panel(filter_eligible(daily, key, min_history_days), key, fit_until)


def best_sellers(
    volumes: DataFrame, n: int = NUM_BEST_SELLERS, key: str = PRODUCT_COL
) -> DataFrame:
    """Return the ``n`` rows with the highest ``volume``, breaking ties by ascending key."""
    return volumes.orderBy(F.desc("volume"), key).limit(n)


def top_series(
    panel: DataFrame, n: int = NUM_BEST_SELLERS, key: str = PRODUCT_COL
) -> DataFrame:
    """Return all rows of the top ``n`` series by units sold."""
    volumes = panel.groupBy(key).agg(F.expr("sum(daily_sales) AS volume"))
    return panel.join(best_sellers(volumes, n, key), key, "left_semi")


def _series_window_sql(key: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"OVER (PARTITION BY {key} ORDER BY date {frame})"


def _scale_stats_sql(over: str = "", fit_until: dt.date | None = None) -> list[str]:
    """Return SQL for the scaling statistics: aggregates, or window functions if ``over`` is set."""

    def mask_after_cutoff(name: str) -> str:
        return f"IF(date <= DATE'{fit_until}', {name}, NULL)" if fit_until else name

    capped_date = f"least(date, DATE'{fit_until}')" if fit_until else "date"
    n_days = f"datediff(max({capped_date}) {over}, min(date) {over}) + 1"
    zero_if_gaps = f"IF(count({mask_after_cutoff('date')}) {over} < {n_days}, 0, NULL)"
    return [
        f"least(min({mask_after_cutoff('daily_sales')}) {over}, {zero_if_gaps}) AS sales_min",
        f"greatest(max({mask_after_cutoff('daily_sales')}) {over}, {zero_if_gaps}) AS sales_max",
        f"max({mask_after_cutoff('review_count')}) {over} AS review_max",
    ]
