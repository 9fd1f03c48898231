"""Batch inference with trained models.

A model is any picklable callable that takes NumPy matrices with one row per example: a
``DenseNetwork``, a fitted generator, or a wrapper around a network from another framework.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_over, condition_vector
from shelfcast.functions.noise import keyed_hash, normal_vector
from shelfcast.functions.scaling import minmax_unscale
from shelfcast.models.matrices import to_list_array, to_matrix
from shelfcast.settings import (
    CONDITION_ARRAY_COLS,
    PRODUCT_DATE_KEYS,
    FORECAST_HORIZON,
    PRODUCT_COL,
    SEED,
)

Model = Callable[..., np.ndarray]


def apply_model(
    model: Model, input_cols: Sequence[Column | str], n_outputs: int
) -> Column:
    """Return the model's output as an array column, passing each input column as a matrix.

    The job fails unless the model returns exactly ``n_outputs`` values per row.
    """

    def predict_batch(*columns: pa.Array) -> pa.Array:
        outputs = np.asarray(model(*map(to_matrix, columns)), dtype=float)
        expected_shape = (len(columns[0]), n_outputs)
        if outputs.shape != expected_shape:
            raise ValueError(
                f"the model returned shape {outputs.shape}, expected {expected_shape}"
            )
        return to_list_array(outputs)

    return F.arrow_udf(predict_batch, "array<double>")(*input_cols)


def score_with_model(
    examples: DataFrame,
    model: Model,
    horizon: int = FORECAST_HORIZON,
    output: str = "prediction",
) -> DataFrame:
    """Add the forecast ``model(sales_history)`` to every example."""
    return examples.withColumn(output, apply_model(model, ["sales_history"], horizon))


def sample_with_model(
    examples: DataFrame,
    model: Model,
    noise_dim: int,
    horizon: int = FORECAST_HORIZON,
    seed: int = SEED,
    keys: Sequence[str] = PRODUCT_DATE_KEYS,
) -> DataFrame:
    """Add ``conditions``, standard normal ``noise`` and ``generated = model(noise, conditions)``.

    The noise depends only on the seed and the row's ``keys``, so task retries are deterministic.
    """
    return (
        examples.withColumn("_stream", keyed_hash(keys, seed, "noise"))
        .withColumn("conditions", condition_vector())
        .withColumn("noise", normal_vector("_stream", noise_dim))
        .withColumn("generated", apply_model(model, ["noise", "conditions"], horizon))
        .drop("_stream")
    )


def explode_draws(
    examples: DataFrame, weeks: Column, n_draws: int, horizon: int
) -> DataFrame:
    """Explode examples by 1-based ``draw``, with that slice of ``weeks`` as ``generated``."""
    return (
        examples.withColumn("_weeks", weeks)
        .selectExpr("*", f"explode(sequence(1, {int(n_draws)})) AS draw")
        .selectExpr(
            "*", f"slice(_weeks, (draw - 1) * {horizon} + 1, {horizon}) AS generated"
        )
        .drop("_weeks")
    )


def to_sample_rows(draws_df: DataFrame) -> DataFrame:
    """Project exploded draws to the sample file schema."""
    return draws_df.selectExpr(
        *PRODUCT_DATE_KEYS,
        "draw",
        *CONDITION_ARRAY_COLS,
        "generated AS synthetic_sales",
    )


def to_packed_sample_rows(
    examples: DataFrame, weeks: Column, n_draws: int, horizon: int
) -> DataFrame:
    """Project to the packed sample file schema: one row per example with all its ``weeks``."""
    return examples.withColumn("_weeks", weeks).select(
        *PRODUCT_DATE_KEYS,
        *CONDITION_ARRAY_COLS,
        F.lit(int(n_draws)).alias("n_draws"),
        array_over(f"slice(_weeks, {{i}} * {horizon} + 1, {horizon})", n_draws).alias(
            "synthetic_weeks"
        ),
    )


def score_with_critic(weeks: DataFrame, critic: Model) -> DataFrame:
    """Add a scalar ``score = critic(target_sales, conditions)`` to each row."""
    scores = apply_model(critic, ["target_sales", condition_vector()], 1)
    return weeks.withColumn("score", scores[0])


def forecast_next_week(
    latest_df: DataFrame, model: Model, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Forecast from each product's ``latest_history``: one row per day, normalized and in units."""
    return explode_forecast_days(score_with_model(latest_df, model, horizon))


def explode_forecast_days(scored_df: DataFrame) -> DataFrame:
    """Explode each latest history's ``prediction`` to one row per day, normalized and in units."""
    return scored_df.selectExpr(
        "*", "posexplode(prediction) AS (pos, prediction_norm)"
    ).select(
        PRODUCT_COL,
        F.expr("pos + 1 AS step"),
        F.expr("date_add(last_date, pos + 1) AS date"),
        "prediction_norm",
        minmax_unscale("prediction_norm", "sales_min", "sales_max").alias(
            "prediction_units"
        ),
    )
