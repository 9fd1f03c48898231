"""Measure how closely synthetic weeks resemble real ones.

``examples`` is a DataFrame with an ``origin`` of 'real' or 'synthetic', as produced by
``augmentation.union_with_origin``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import correlation, sample_std, slope
from shelfcast.functions.arrays import array_mean, array_over, array_std, sum_over
from shelfcast.functions.calendar import is_holiday
from shelfcast.operators.sales import drop_null_keys, join_products
from shelfcast.settings import (
    CATEGORY_COL,
    PRODUCT_DATE_KEYS,
    DEFAULT_WINDOW,
    FORECAST_HORIZON,
    WindowSpec,
)


def sample_quality(examples: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Compute mean, standard deviation, range, zero fraction and lag-1 autocorrelation per origin."""
    daily_values = (
        examples.withColumn("week_mean", array_mean("target_sales", horizon))
        .withColumn("week_std", array_std("target_sales", "week_mean", horizon))
        .selectExpr("*", "posexplode(target_sales) AS (pos, value)")
        .withColumn("before", F.expr("get(target_sales, pos - 1)"))
        .withColumn("after", F.expr("IF(pos > 0, value, NULL)"))
    )
    return daily_values.groupBy("origin").agg(
        F.expr("count_if(pos = 0) AS n_sequences"),
        F.expr("avg(value) AS mean_value"),
        sample_std("value").alias("std_value"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("count_if(value = 0) / count(*) AS zero_share"),
        F.expr("avg(week_std) AS mean_sequence_std"),
        correlation("before", "after").alias("lag1_autocorrelation"),
    )


def paired_samples(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Join synthetic weeks to real weeks on product and date, returning one row per sample and day."""
    # Force a sort-merge join: Spark estimates the examples' size from their source panel and
    # might otherwise broadcast them.
    real_weeks = real.selectExpr(*PRODUCT_DATE_KEYS, "target_sales AS real_week").hint(
        "merge"
    )
    return (
        synthetic.join(real_weeks, list(PRODUCT_DATE_KEYS))
        .selectExpr(
            "sample_id", *PRODUCT_DATE_KEYS, "real_week", "posexplode(target_sales)"
        )
        .selectExpr(
            "sample_id",
            "pos + 1 AS step",
            *PRODUCT_DATE_KEYS,
            "date_add(date, pos) AS target_date",
            "real_week[pos] AS real_value",
            "col AS synthetic_value",
        )
    )


def draw_diversity(
    synthetic: DataFrame, products: DataFrame, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Measure variation among draws of one example, by category; identical draws mean mode collapse."""
    step_stds = (
        sample_std(f"target_sales[{i}]").alias(f"spread_{i}") for i in range(horizon)
    )
    n_varying = sum_over(
        "int(min(target_sales[{i}]) < max(target_sales[{i}]))", horizon
    )
    draw_stats = (
        drop_null_keys(synthetic)
        .groupBy(*PRODUCT_DATE_KEYS)
        .agg(
            F.expr("count(*) AS n_draws"),
            F.expr(f"{n_varying} = 0 AS collapsed"),
            *step_stds,
        )
        .filter("n_draws >= 2")
        .withColumn("spread", F.expr(f"{sum_over('spread_{i}', horizon)} / {horizon}"))
    )
    return (
        join_products(draw_stats, products)
        .groupBy(CATEGORY_COL)
        .agg(
            F.expr("count(*) AS n_groups"),
            F.expr("sum(n_draws) AS n_draws"),
            F.expr("count_if(collapsed) AS n_collapsed"),
            F.expr("avg(spread) AS mean_spread"),
        )
    )


def conditioning_fidelity(
    examples: DataFrame, spec: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the correlation and slope of the target mean against each conditioning feature.

    The features are the history mean, rating and review count; results are per origin.
    """
    conditioning_features = {
        "history": array_mean("sales_history", spec.history_window),
        "rating": F.expr("review_features[0]"),
        "review_count": F.expr("review_features[1]"),
    }
    regression_stats = [
        F.struct(
            F.lit(name).alias("condition_name"),
            F.expr("count(*) AS n_sequences"),
            correlation(name, "level").alias("correlation"),
            slope(name, "level").alias("slope"),
        )
        for name in conditioning_features
    ]
    target_mean = array_mean("target_sales", spec.forecast_horizon)
    return (
        examples.withColumns({**conditioning_features, "level": target_mean})
        .groupBy("origin")
        .agg(F.array(*regression_stats).alias("fits"))
        .select("origin", F.inline("fits"))
    )


def calendar_effects(examples: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Compute the mean value and lift over the origin's mean per origin, weekday and holiday flag."""
    step_totals = array_over("sum(target_sales[{i}])", horizon)
    calendar_cols = (
        F.weekday("day").alias("day_of_week"),
        is_holiday("day").alias("is_holiday"),
    )
    calendar_totals = (
        examples.filter("date IS NOT NULL")
        .groupBy("origin", "date")
        .agg(F.expr("count(*) AS n_weeks"), step_totals.alias("totals"))
        .selectExpr("*", "posexplode(totals) AS (pos, total)")
        .withColumn("day", F.expr("date_add(date, pos)"))
        .groupBy("origin", *calendar_cols)
        .agg(F.expr("sum(n_weeks) AS n_values"), F.expr("sum(total) AS total"))
    )
    origin_mean = "sum(total) OVER (PARTITION BY origin) / sum(n_values) OVER (PARTITION BY origin)"
    return calendar_totals.selectExpr(
        "* EXCEPT (total)",
        "total / n_values AS mean_value",
        f"try_divide(total / n_values, {origin_mean}) AS lift",
    )
