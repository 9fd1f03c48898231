"""Realism scoring with a classifier that distinguishes real weeks from synthetic ones.

This is a classifier two-sample test (Lopez-Paz and Oquab, 2017): the better the scores separate
the two classes, the further the generated distribution is from real sales.
"""

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, sum_over
from shelfcast.functions.noise import keyed_uniform
from shelfcast.runtime import map_concurrently, materialize, with_large_expressions
from shelfcast.settings import (
    PRODUCT_DATE_KEYS,
    DEFAULT_WINDOW,
    PRODUCT_COL,
    SEED,
    WindowSpec,
)

logger = logging.getLogger(__name__)

_KEY_COLUMNS = ("origin", "sample_id", *PRODUCT_DATE_KEYS)
_FOLDS = (0, 1)
_SHAPE_FEATURES = ("level", "spread", "peak", "zeros")
_TOLERANCE, _PENALTY = 1e-3, 1e-3


def realism_score(
    weeks: DataFrame,
    spec: WindowSpec = DEFAULT_WINDOW,
    seed: int = SEED,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each week's keys, ``fold`` and ``score`` (log odds of being real, with equal priors).

    Products are split into two equal folds, and each fold is scored by a model fitted on the
    other to prevent leakage between overlapping weeks of the same product. A model that has not
    converged after ``max_iterations`` is still used, and a warning is logged.
    """
    fold_key = keyed_uniform([PRODUCT_COL], seed, "fold").alias("lot")
    df = materialize(
        _with_features(weeks, spec).select(*_KEY_COLUMNS, fold_key, "features"),
        "realism",
    )
    median = df.select("lot").distinct().agg(F.percentile_approx("lot", 0.5)).first()[0]
    df = df.withColumn("fold", (F.col("lot") > (median or 0.0)).cast("int"))
    count_rows = df.groupBy("fold", "origin").count().collect()
    counts = {(fold, origin): count for fold, origin, count in count_rows}

    def fit_fold(fold: int) -> Column:
        n_real, n_synthetic = (
            counts.get((fold, origin)) for origin in ("real", "synthetic")
        )
        if not (n_real and n_synthetic):
            return F.lit(0.0)
        margin = _fit_log_odds(df.filter(f"fold = {fold}"), max_iterations)
        return margin - math.log(n_real / n_synthetic)

    fold0_log_odds, fold1_log_odds = map_concurrently(
        weeks.sparkSession, fit_fold, _FOLDS
    )
    score = F.when(F.col("fold") == 0, fold1_log_odds).otherwise(fold0_log_odds)
    return df.select(*_KEY_COLUMNS, "fold", score.alias("score"))


def _with_features(weeks: DataFrame, spec: WindowSpec) -> DataFrame:
    """Add shape features for each week and its history; raw values would only reveal a shift."""
    array_cols = ("target_sales", "sales_history")
    for name in array_cols:
        weeks = with_large_expressions(weeks, _shape_features(name, spec.widths[name]))
    total_variation = sum_over(
        "abs(target_sales[{i} + 1] - target_sales[{i}])", spec.forecast_horizon - 1
    )
    exprs = [
        *(f"{name}_{stat}" for name in array_cols for stat in _SHAPE_FEATURES),
        *(
            f"abs(target_sales_{stat} - sales_history_{stat})"
            for stat in _SHAPE_FEATURES
        ),
        f"{total_variation} / {spec.forecast_horizon}",
        f"size(array_distinct(target_sales)) / {spec.forecast_horizon}",
        "element_at(temporal_features, -1) * (target_sales[0] - target_sales_level)",
        "review_features[0]",
        "review_features[1]",
    ]
    # Apply tanh so that a single synthetic outlier cannot dominate a feature's scale.
    return weeks.withColumn(
        "features", F.expr(f"array({', '.join(f'tanh({e})' for e in exprs)})")
    )


def _shape_features(col_name: str, length: int) -> dict[str, Column]:
    sum_of_squares = sum_over(f"pow({col_name}[{{i}}] - {col_name}_level, 2)", length)
    return {
        f"{col_name}_level": array_mean(col_name, length),
        f"{col_name}_spread": F.expr(f"sqrt({sum_of_squares} / {length})"),
        f"{col_name}_peak": F.array_max(col_name),
        f"{col_name}_zeros": F.expr(
            f"1 - size(array_remove({col_name}, 0D)) / {length}"
        ),
    }


def _fit_log_odds(df: DataFrame, max_iterations: int) -> Column:
    labeled_df = df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.expr("double(origin = 'real') AS label"),
    )
    estimator = LogisticRegression(
        maxIter=max_iterations, tol=_TOLERANCE, regParam=_PENALTY
    )
    model = estimator.fit(labeled_df)
    if model.summary.totalIterations >= max_iterations:
        logger.warning(
            "The realism fit had not converged after %d iterations", max_iterations
        )
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights))
    return F.expr(" + ".join(terms)) + model.intercept
