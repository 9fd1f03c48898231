"""Rolling-origin backtesting over the holdout period, using point-in-time data only.

The panel's scaling is computed from each product's full history, which would leak future data.
Instead, each forecast origin scales and refits on the preceding days only, and is evaluated in sales
units. Each product's sales are collected into one row up front, so the only shuffle per origin is
the aggregation needed to fit its model.
"""

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_over
from shelfcast.functions.calendar import DAYS_PER_WEEK
from shelfcast.functions.metrics import ErrorMetrics
from shelfcast.functions.scaling import minmax_unscale
from shelfcast.jobs.layout import OutputLayout
from shelfcast.models.forecaster import Forecaster, ForecasterSettings, fit_forecaster
from shelfcast.operators.panel import series_spans
from shelfcast.operators.sales import drop_null_keys
from shelfcast.operators.splits import Timeline
from shelfcast.runtime import (
    map_concurrently,
    materialize,
    repartition_by_keys,
    create_summary_df,
)
from shelfcast.settings import DEFAULT_WINDOW, PRODUCT_COL, WindowSpec
from shelfcast.sources import files
from shelfcast.sources.parquet import write_parquet
from shelfcast.sources.schemas import BACKTEST_FORECASTS

logger = logging.getLogger(__name__)

# The model is refit at every origin, so default to ridge regression, which fits in a single pass.
BACKTEST_FORECASTER = ForecasterSettings(method="ridge")


@dataclass(frozen=True)
class BacktestResult:
    """Saved ``forecasts`` per origin and product, and ``errors`` per origin in sales units."""

    forecasts: DataFrame
    errors: DataFrame


def backtest_forecaster(
    panel_df: DataFrame,
    output_dir: str,
    spec: WindowSpec = DEFAULT_WINDOW,
    settings: ForecasterSettings = BACKTEST_FORECASTER,
    every_days: int = DAYS_PER_WEEK,
) -> BacktestResult:
    """Retrain and forecast every ``every_days`` days, starting on the first validation day.

    A product is forecast only if its series covers both the history window and the horizon. Origins
    with no training examples are skipped. Errors are reported alongside a seasonal naive baseline
    that repeats the last week. Each origin's model is saved, so an interrupted backtest resumes by
    fitting only the missing models.
    """
    if every_days < 1:
        raise ValueError(f"every_days must be at least 1, got {every_days}")
    spark = panel_df.sparkSession
    layout = OutputLayout(output_dir)
    sparse_series_df = materialize(_collect_sales_series(panel_df), "series")
    series_df = _with_daily_units(
        repartition_by_keys(sparse_series_df, PRODUCT_COL)
    ).persist()

    def backtest_origin(origin: dt.date) -> DataFrame:
        history_df = _with_history_as_of(series_df, origin)
        origin_dir = files.join(output_dir, "origins", str(origin))
        forecaster, run = fit_forecaster(
            _build_training_examples(history_df, spec), origin_dir, spec, settings
        )
        forecasts_df = _build_forecasts(history_df, forecaster).filter(
            F.lit(run.n_train > 0)
        )
        metadata_cols = {"date": F.lit(origin), "n_train": F.lit(run.n_train)}
        return BACKTEST_FORECASTS.conform(forecasts_df.withColumns(metadata_cols))

    try:
        origin_dfs = map_concurrently(
            spark,
            backtest_origin,
            _get_forecast_origins(Timeline(sparse_series_df, spec), every_days),
        )
        combined_df = reduce(
            DataFrame.union,
            origin_dfs,
            create_summary_df(spark, [], BACKTEST_FORECASTS.ddl),
        )
        forecasts_df = write_parquet(
            combined_df, layout.table(BACKTEST_FORECASTS.name), "date"
        )
    finally:
        series_df.unpersist()
    errors_df = write_parquet(
        _compute_error_metrics(forecasts_df, spec), layout.table("backtest_errors")
    )
    for row in errors_df.orderBy("date").collect():
        logger.info("Backtested %s", row.asDict())
    return BacktestResult(forecasts_df, errors_df)


def _collect_sales_series(panel_df: DataFrame) -> DataFrame:
    sales_expr = "collect_list(IF(daily_sales != 0, struct(date, daily_sales AS units), NULL)) AS sales"
    return series_spans(drop_null_keys(panel_df), totals=[sales_expr]).drop(
        "days_active"
    )


def _with_daily_units(sparse_series_df: DataFrame) -> DataFrame:
    """Build each product's zero-filled daily ``units`` array from ``first_date`` to ``last_date``."""
    return (
        sparse_series_df.selectExpr(
            "*", "array_except(sequence(first_date, last_date), sales.date) AS date"
        )
        .selectExpr("*", "array_repeat(0L, size(date)) AS units")
        .withColumn(
            "units", F.expr("sort_array(concat(sales, arrays_zip(date, units))).units")
        )
        .select(PRODUCT_COL, "first_date", "units")
    )


def _get_forecast_origins(timeline: Timeline, every_days: int) -> list[dt.date]:
    """Return the forecast origins whose horizon ends within the panel's date range."""
    val = timeline.periods["val"]
    test = timeline.periods["test"]
    if not val.n_days:
        return []
    n_days = ((test.last_date or val.last_date) - val.first_date).days + 1
    offsets = range(0, n_days - timeline.spec.forecast_horizon + 1, every_days)
    return [val.first_date + dt.timedelta(offset) for offset in offsets]


def _with_history_as_of(series_df: DataFrame, origin: dt.date) -> DataFrame:
    """Add the ``n_known`` days of history before ``origin``, min-max scaled over those days only."""
    scale_expr = "try_divide(double(x) - sales_min, double(sales_max) - sales_min)"
    return (
        series_df.withColumn("n_known", F.datediff(F.lit(origin), "first_date"))
        .filter("n_known > 0")
        .selectExpr("*", "slice(units, 1, greatest(n_known, 0)) AS known")
        .selectExpr(
            "*", "array_min(known) AS sales_min", "array_max(known) AS sales_max"
        )
        .selectExpr("*", f"transform(known, x -> coalesce({scale_expr}, 0D)) AS scaled")
    )


def _build_training_examples(history_df: DataFrame, spec: WindowSpec) -> DataFrame:
    """Build all sliding-window examples that fall entirely before the forecast origin."""
    history_days = spec.history_window
    return (
        history_df.filter(f"size(known) >= {spec.days}")
        .selectExpr(
            "*", f"explode(sequence(1, size(known) - {spec.days - 1})) AS first"
        )
        .selectExpr(
            PRODUCT_COL,
            f"date_add(first_date, first + {history_days - 1}) AS date",
            "'train' AS split",
            f"slice(scaled, first, {history_days}) AS sales_history",
            f"slice(scaled, first + {history_days}, {spec.forecast_horizon}) AS target_sales",
        )
    )


def _build_forecasts(history_df: DataFrame, forecaster: Forecaster) -> DataFrame:
    history_days = forecaster.spec.history_window
    horizon = forecaster.spec.forecast_horizon
    season_length = min(DAYS_PER_WEEK, history_days)
    eligible_df = history_df.filter(
        f"n_known BETWEEN {history_days} AND size(units) - {horizon}"
    )
    predictions_df = forecaster.predict(
        eligible_df.selectExpr(
            "*", f"slice(scaled, -{history_days}, {history_days}) AS sales_history"
        )
    )
    unscaled_cols = [
        minmax_unscale(f"prediction[{i}]", "sales_min", "sales_max")
        for i in range(horizon)
    ]
    return predictions_df.withColumns(
        {
            "actual_units": F.expr(f"slice(units, n_known + 1, {horizon})"),
            "naive_units": array_over(
                f"units[n_known - {season_length} + {{i}} % {season_length}]", horizon
            ),
            "prediction_units": F.array(unscaled_cols),
        }
    )


def _compute_error_metrics(forecasts_df: DataFrame, spec: WindowSpec) -> DataFrame:
    model_metrics, naive_metrics = (
        ErrorMetrics(col_name, "actual_units", spec.forecast_horizon)
        for col_name in ("prediction_units", "naive_units")
    )
    return forecasts_df.groupBy("date", "n_train").agg(
        F.count("*").alias("n_products"),
        *model_metrics.named("mae", "rmse"),
        *naive_metrics.named("mae", "rmse", prefix="naive_"),
    )
