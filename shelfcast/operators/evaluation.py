"""Evaluate predictions against their targets.

A ``scored`` DataFrame has the array columns ``prediction`` and ``target_sales``, each with one
finite value per forecast day. Use ``filter_valid_outputs`` to get one from stored model outputs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sample_std
from shelfcast.functions.arrays import array_mean, array_over, is_complete
from shelfcast.functions.calendar import DAYS_PER_WEEK
from shelfcast.functions.metrics import (
    ABSOLUTE_ERROR,
    METRIC_NAMES,
    SQUARED_ERROR,
    ErrorMetrics,
)
from shelfcast.functions.numeric import is_finite, percent_improvement
from shelfcast.operators.batches import batch_id
from shelfcast.operators.joins import lookup
from shelfcast.operators.ranking import with_position
from shelfcast.settings import (
    AUGMENTED,
    BATCH_SIZE,
    PRODUCT_DATE_KEYS,
    DEFAULT_WINDOW,
    FORECAST_HORIZON,
    PRODUCT_COL,
    REAL_ONLY,
    WindowSpec,
)

RUN_SPLIT_KEYS = ("run_id", "split")
# The metrics that stay meaningful when most targets are zero.
HEADLINE_METRICS = ("mae", "rmse", "wape")
FORECAST_QUANTILES = (0.1, 0.5, 0.9)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def is_valid_output(horizon: int = FORECAST_HORIZON) -> Column:
    """Return true where prediction and target each contain exactly ``horizon`` finite values."""
    return is_complete("prediction", horizon) & is_complete("target_sales", horizon)


def filter_valid_outputs(
    outputs: DataFrame, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Keep the stored outputs that can be scored."""
    return outputs.filter(is_valid_output(horizon))


def error_metrics(
    scored: DataFrame,
    group_cols: Sequence[str] = RUN_SPLIT_KEYS,
    metrics: Sequence[str] = METRIC_NAMES,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Compute ``n_examples`` and the requested metrics per group."""
    return scored.groupBy(*group_cols).agg(
        _n_examples(), *ErrorMetrics(horizon=horizon).named(*metrics)
    )


def compare_predictions(
    scored: DataFrame,
    prediction_cols: Sequence[str],
    label_col: str,
    group_cols: Sequence[str] = ("split",),
    metrics: Sequence[str] = METRIC_NAMES,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Score several prediction columns in one pass, writing their names to ``label_col``."""
    metric_structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *ErrorMetrics(name, horizon=horizon).named(*metrics),
        )
        for name in prediction_cols
    ]
    aggregated = scored.groupBy(*group_cols).agg(
        _n_examples(), F.array(*metric_structs).alias("contenders")
    )
    return aggregated.select("*", F.inline("contenders")).select(
        label_col, *group_cols, "n_examples", *metrics
    )


def last_week_forecast(spec: WindowSpec = DEFAULT_WINDOW) -> Column:
    """Return a seasonal naive forecast that repeats the last week of the history."""
    period = min(DAYS_PER_WEEK, spec.history_window)
    same_weekday = f"sales_history[{spec.history_window - period} + {{i}} % {period}]"
    return array_over(same_weekday, spec.forecast_horizon)


def naive_baselines(
    examples: DataFrame, spec: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Compute errors per split for three naive baselines: zero, last week and the history mean."""
    horizon = spec.forecast_horizon
    forecasts = {
        "zero": array_over("0D", horizon),
        "last_week": last_week_forecast(spec),
        "history_mean": array_over("level", horizon),
    }
    history_mean = array_mean("sales_history", spec.history_window)
    scored = examples.withColumn("level", history_mean).withColumns(forecasts)
    return compare_predictions(
        scored, list(forecasts), "method", metrics=HEADLINE_METRICS, horizon=horizon
    )


def pinball_loss(
    scored: DataFrame,
    quantiles: Sequence[float] = FORECAST_QUANTILES,
    group_cols: Sequence[str] = RUN_SPLIT_KEYS,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Compute pinball loss per group and quantile, treating predictions as that quantile's forecast."""
    errors = ErrorMetrics(horizon=horizon)
    losses = [
        F.struct(
            F.lit(float(q)).alias("quantile"),
            errors.pinball_loss(q).alias("pinball_loss"),
        )
        for q in quantiles
    ]
    return (
        scored.groupBy(*group_cols)
        .agg(_n_examples(), F.array(*losses).alias("losses"))
        .select("*", F.inline("losses"))
        .select(*group_cols, "quantile", "n_examples", "pinball_loss")
    )


def error_by_horizon_step(
    scored: DataFrame, group_cols: Sequence[str] = RUN_SPLIT_KEYS
) -> DataFrame:
    """Compute the headline metrics per group and 1-based forecast ``step``."""
    metric_cols = ErrorMetrics("predicted", "actual", horizon=None).named(
        *HEADLINE_METRICS
    )
    return (
        _days(scored, group_cols)
        .groupBy(*group_cols, "step")
        .agg(_n_examples(), *metric_cols)
    )


def approx_error_quantiles(
    scored: DataFrame, group_cols: Sequence[str] = RUN_SPLIT_KEYS
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of absolute error per group."""
    return (
        _days(scored, group_cols)
        .withColumn("error", F.expr("abs(predicted - actual)"))
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(
                f"percentile_approx(error, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q"
            ),
            F.expr("max(error) AS max_error"),
        )
        .selectExpr(
            *group_cols,
            "n_values",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_error",
        )
    )


def batch_mean_metrics(
    scored: DataFrame,
    batch_size: int = BATCH_SIZE,
    group_cols: Sequence[str] = RUN_SPLIT_KEYS,
    order_cols: Sequence[str] = (*PRODUCT_DATE_KEYS, "output_id"),
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Compute batch-averaged MAE and RMSE, as reported in training logs, and the pooled RMSE.

    The mean of per-batch RMSEs never exceeds the pooled RMSE, so logged RMSE understates error.
    """
    errors = ErrorMetrics(horizon=horizon)
    row_errors = scored.select(
        *group_cols,
        *order_cols,
        errors.row_total(ABSOLUTE_ERROR).alias("absolute"),
        errors.row_total(SQUARED_ERROR).alias("squared"),
    )
    batch_metrics = (
        with_position(row_errors, group_cols, order_cols)
        .groupBy(*group_cols, batch_id(batch_size))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"avg(absolute) / {horizon} AS mae"),
            F.expr(f"avg(squared) / {horizon} AS mse"),
        )
    )
    pooled_rmse = "sqrt(sum(n * mse) / sum(n))"
    return batch_metrics.groupBy(*group_cols).agg(
        F.expr("sum(n) AS n_examples"),
        F.expr("count(*) AS n_batches"),
        F.expr("sum(n * mae) / sum(n) AS batch_mae"),
        F.expr(f"least(sum(n * sqrt(mse)) / sum(n), {pooled_rmse}) AS batch_rmse"),
        F.expr(f"{pooled_rmse} AS pooled_rmse"),
    )


def gain_by_product(
    scored: DataFrame, runs: DataFrame, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Compare test MAE with and without augmentation per experiment and product, pooling reruns."""

    def build_variant_aggs(data_type: str, variant: str) -> list[Column]:
        weight = f"IF(data_type = '{data_type}', n_examples, NULL)"
        return [
            F.expr(f"sum({weight}) AS n_{variant}"),
            F.expr(f"sum({weight} * mae) / sum({weight}) AS {variant}_mae"),
        ]

    keys = ("experiment_id", PRODUCT_COL)
    return (
        _test_mae_by_product(scored, horizon)
        .join(runs.select("run_id", "experiment_id", "data_type"), "run_id")
        .groupBy(*keys)
        .agg(
            *build_variant_aggs(REAL_ONLY, "baseline"),
            *build_variant_aggs(AUGMENTED, "augmented"),
        )
        .filter("n_baseline > 0 AND n_augmented > 0")
        .select(*keys, "n_baseline", "n_augmented", "baseline_mae", "augmented_mae")
        .withColumn(
            "mae_improvement", percent_improvement("baseline_mae", "augmented_mae")
        )
    )


def error_by_volume_tier(
    scored: DataFrame, volumes: DataFrame, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Summarize per-product test MAE by run and volume tier (top 25%, middle 50%, bottom 25%).

    ``volumes`` has one ``volume`` per product; a missing volume is treated as 0. Quartiles are as
    equal in size as possible, with any remainder going to the higher-volume ones.
    """
    product_errors = lookup(
        _test_mae_by_product(scored, horizon), volumes, PRODUCT_COL, "left"
    )
    ranked = with_position(
        product_errors.selectExpr(
            "run_id", PRODUCT_COL, "mae", "-coalesce(volume, 0) AS falling_volume"
        ),
        ["run_id"],
        ["falling_volume", PRODUCT_COL],
    )
    tier = F.expr("""CASE WHEN position <= (group_size + 3) div 4 THEN 'high'
                WHEN position <= group_size - group_size div 4 THEN 'medium'
                ELSE 'low' END AS tier""")
    return ranked.groupBy("run_id", tier).agg(
        F.expr("count(*) AS n_products"),
        F.expr("avg(mae) AS mean_mae"),
        sample_std("mae").alias("std_mae"),
    )


def critic_report(
    scored: DataFrame,
    group_cols: Sequence[str] = RUN_SPLIT_KEYS,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Compute mean critic scores of real and generated weeks, GAN losses and MAE per group."""
    return (
        scored.filter(is_finite("real_score") & is_finite("fake_score"))
        .groupBy(*group_cols)
        .agg(
            _n_examples(),
            F.expr("avg(real_score) AS mean_real_score"),
            F.expr("avg(fake_score) AS mean_fake_score"),
            F.expr("avg(real_score) - avg(fake_score) AS score_gap"),
            F.expr("avg(fake_score) - avg(real_score) AS d_loss"),
            F.expr("0 - avg(fake_score) AS g_loss"),
            ErrorMetrics(horizon=horizon).mae().alias("mae"),
        )
    )


def sample_moments(
    scored: DataFrame, group_cols: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Compute the mean and standard deviation of real and generated values per group."""
    return (
        _days(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("avg(actual) AS real_mean"),
            sample_std("actual").alias("real_std"),
            F.expr("avg(predicted) AS fake_mean"),
            sample_std("predicted").alias("fake_std"),
        )
    )


def _n_examples() -> Column:
    return F.expr("count(*) AS n_examples")


def _test_mae_by_product(scored: DataFrame, horizon: int) -> DataFrame:
    test_rows = scored.filter(f"split = 'test' AND {PRODUCT_COL} IS NOT NULL")
    return error_metrics(test_rows, ("run_id", PRODUCT_COL), ["mae"], horizon)


def _days(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored.selectExpr(
        *group_cols, "prediction", "posexplode(target_sales)"
    ).selectExpr(
        *group_cols,
        "pos + 1 AS step",
        "double(prediction[pos]) AS predicted",
        "double(col) AS actual",
    )
