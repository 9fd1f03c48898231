"""Build sliding-window examples (history, conditioning features and target) from a panel.

Each series is packed into one row, whose size is bounded by its date range, and examples are
slices of its daily arrays. Examples are many times larger than the panel, so they are produced
last, within Spark's generated code, and are never shuffled.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean
from shelfcast.functions.calendar import temporal_vector
from shelfcast.functions.scaling import minmax_scale
from shelfcast.operators.panel import (
    fill_gaps,
    filter_eligible,
    scale_features,
    series_spans,
    with_scale_stats,
)
from shelfcast.operators.sales import drop_null_keys
from shelfcast.operators.splits import Timeline, select_split
from shelfcast.runtime import materialize, repartition_by_keys, with_large_expressions
from shelfcast.settings import (
    DEFAULT_WINDOW,
    HISTORY_WINDOW,
    MIN_HISTORY_DAYS,
    PRODUCT_COL,
    WindowSpec,
)

_SIGNAL_COLUMNS = {
    "sales": "daily_sales_norm",
    "ratings": "avg_rating_norm",
    "reviews": "review_count_norm",
}
# Examples per chunk. Series are chunked first so that no query plan copies a full series per day.
_CHUNK_SIZE = 64


class ExampleSet:
    """The examples of a panel, accessible by split. No example crosses a split boundary."""

    def __init__(self, series: DataFrame, timeline: Timeline) -> None:
        self._series = series
        self.timeline = timeline
        self.spec = timeline.spec
        self.spark = series.sparkSession

    @classmethod
    def from_panel(
        cls, panel: DataFrame, spec: WindowSpec = DEFAULT_WINDOW, key: str = PRODUCT_COL
    ) -> "ExampleSet":
        """Build from a scaled panel, reading it once and materializing the packed series for reuse."""
        series = materialize(pack_series(panel, key), "series")
        spans = series.select(key, "first_date", "last_date")
        return cls(repartition_by_keys(series, key), Timeline(spans, spec, key))

    @classmethod
    def from_sales(
        cls,
        daily: DataFrame,
        spec: WindowSpec = DEFAULT_WINDOW,
        key: str = PRODUCT_COL,
        min_history_days: int = MIN_HISTORY_DAYS,
    ) -> "ExampleSet":
        """Build from non-negative daily totals without creating rows for days with no sales."""
        eligible = filter_eligible(daily, key, min_history_days)
        return cls.from_panel(
            scale_features(with_scale_stats(eligible, key)), spec, key
        )

    def table(self, *splits: str) -> DataFrame:
        """Return the examples of the given splits (default: all); ``date`` is the first target day."""
        return select_split(self._examples, *splits)

    @cached_property
    def _examples(self) -> DataFrame:
        key = self.timeline.key
        history_window = self.spec.history_window
        windows = (
            self._pieces()
            .selectExpr("*", "explode(sequence(1, n_examples)) AS first")
            .selectExpr(
                key,
                f"date_add(start, first + {history_window - 1}) AS date",
                "split",
                *(
                    f"slice({name}, first, {history_window}) AS {name}"
                    for name in _SIGNAL_COLUMNS
                ),
                f"slice(sales, first + {history_window}, {self.spec.forecast_horizon}) AS target_sales",
            )
        )
        means = {
            name: array_mean(name, history_window) for name in ("ratings", "reviews")
        }
        return with_large_expressions(windows, means).select(
            key,
            "date",
            "split",
            F.expr("sales AS sales_history"),
            temporal_vector("date").alias("temporal_features"),
            F.expr("array(ratings, reviews) AS review_features"),
            "target_sales",
        )

    def _pieces(self) -> DataFrame:
        """Return chunks of ``n_examples`` consecutive examples, with signals sliced from ``start``."""
        key = self.timeline.key
        slice_args = f"datediff(start, first_date) + skipped + 1, {_CHUNK_SIZE + self.spec.days - 1}"
        return (
            self.timeline.stretches(_densify_series(self._series, key))
            .filter("n_examples > 0")
            .selectExpr(
                "*", f"explode(sequence(0, n_examples - 1, {_CHUNK_SIZE})) AS skipped"
            )
            .selectExpr(
                key,
                "split",
                "date_add(start, skipped) AS start",
                f"least(n_examples - skipped, {_CHUNK_SIZE}) AS n_examples",
                *(f"slice({name}, {slice_args}) AS {name}" for name in _SIGNAL_COLUMNS),
            )
        )


def pack_series(panel: DataFrame, key: str = PRODUCT_COL) -> DataFrame:
    """Pack each series into one row with its date range and a sparse ``events`` array.

    ``events`` holds the days with any non-zero scaled value. Every other day in the range is
    treated as zero, whether it is zero, null or missing, so a gap never shifts a window. Rows with
    a null key or date are dropped.
    """
    is_event = " OR ".join(f"{column} != 0" for column in _SIGNAL_COLUMNS.values())
    signal_fields = ", ".join(
        f"coalesce({column}, 0D) AS {name}" for name, column in _SIGNAL_COLUMNS.items()
    )
    events_agg = (
        f"collect_list(IF({is_event}, struct(date, {signal_fields}), NULL)) AS events"
    )
    return series_spans(drop_null_keys(panel, key), key, [events_agg]).drop(
        "days_active"
    )


def latest_history(
    daily: DataFrame,
    history_window: int = HISTORY_WINDOW,
    min_history_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Return each eligible product's latest scaled sales, oldest first.

    The result also includes ``last_date`` and the scaling statistics for sales.
    """
    eligible = filter_eligible(
        daily, PRODUCT_COL, max(min_history_days, history_window)
    )
    last_date = F.expr(f"max(date) OVER (PARTITION BY {PRODUCT_COL})")
    dense = fill_gaps(with_scale_stats(eligible).withColumn("last_date", last_date))
    return (
        dense.filter(f"datediff(last_date, date) < {history_window}")
        .withColumn("scaled", minmax_scale("daily_sales", "sales_min", "sales_max"))
        .groupBy(PRODUCT_COL, "last_date", "sales_min", "sales_max")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(date, scaled))).scaled AS sales_history"
            )
        )
    )


def first_examples(examples: DataFrame, n: int, key: str = PRODUCT_COL) -> DataFrame:
    """Return the first ``n`` examples ordered by key and date, with a 1-based ``position``."""
    position = F.expr(f"bigint(row_number() OVER (ORDER BY {key}, date))")
    return examples.orderBy(key, "date").limit(n).withColumn("position", position)


def _densify_series(series: DataFrame, key: str) -> DataFrame:
    """Expand each signal into a dense array with one value per day; duplicate dates fail the job."""
    span_cols = (key, "first_date", "last_date")
    has_unique_dates = "size(days) = datediff(last_date, first_date) + 1"
    duplicate_error = f"raise_error(concat('the panel repeats a day of ', {key}))"
    return (
        series.selectExpr(
            "*", "array_except(sequence(first_date, last_date), events.date) AS date"
        )
        .selectExpr(
            "*",
            *(f"array_repeat(0D, size(date)) AS {name}" for name in _SIGNAL_COLUMNS),
        )
        .selectExpr(
            *span_cols,
            f"concat(events, arrays_zip(date, {', '.join(_SIGNAL_COLUMNS)})) AS days",
        )
        .selectExpr(
            *span_cols,
            f"IF({has_unique_dates}, sort_array(days), {duplicate_error}) AS days",
        )
        .selectExpr(*span_cols, *(f"days.{name} AS {name}" for name in _SIGNAL_COLUMNS))
    )
