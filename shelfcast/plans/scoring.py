"""Queries that score examples with stored networks and naive baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions import arrays
from shelfcast.models import scoring
from shelfcast.models.network import DenseNetwork
from shelfcast.models.store import network_from_table
from shelfcast.operators import evaluation
from shelfcast.operators.examples import latest_history
from shelfcast.plans.inputs import Inputs
from shelfcast.settings import (
    CATEGORY_COL,
    PRODUCT_DATE_KEYS,
    DEFAULT_WINDOW,
    FORECAST_HORIZON,
    HISTORY_WINDOW,
)
from shelfcast.sources import schemas

_FORECASTERS = ("linear_forecaster", "dense_forecaster")
_SAMPLER_NOISE_DIM = 128


def forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every custom panel example with the stored linear forecaster."""
    inputs = Inputs(spark, sf_dir)
    model = _load_network(inputs, "linear_forecaster")
    scored_df = scoring.score_with_model(inputs.custom_examples().table(), model)
    return scored_df.select(*PRODUCT_DATE_KEYS, "split", "prediction")


def clamp_nonnegative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the linear forecast before and after clamping negative values to 0."""
    inputs = Inputs(spark, sf_dir)
    model = _load_network(inputs, "linear_forecaster", clamp_output=False)
    scored_df = scoring.score_with_model(
        inputs.custom_examples().table(), model, output="unclamped"
    )
    clamped_col = arrays.clamp_nonnegative("unclamped", FORECAST_HORIZON)
    return scored_df.select(
        *PRODUCT_DATE_KEYS, "unclamped", clamped_col.alias("prediction")
    )


def forecast_next_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the seven days after each product's last observed date, both scaled and in units."""
    inputs = Inputs(spark, sf_dir)
    model = _load_network(inputs, "linear_forecaster")
    return scoring.forecast_next_week(latest_history(inputs.custom_days()), model)


def score_with_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every shop panel example with the stored dense forecaster."""
    inputs = Inputs(spark, sf_dir)
    model = _load_network(inputs, "dense_forecaster")
    scored_df = scoring.score_with_model(inputs.shop_examples().table(), model)
    return scored_df.select(*PRODUCT_DATE_KEYS, "split", "prediction")


def sample_with_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one week per test example from the stored generator and return it with its inputs."""
    inputs = Inputs(spark, sf_dir)
    n_inputs = _SAMPLER_NOISE_DIM + DEFAULT_WINDOW.condition_width
    model = _load_network(inputs, "dense_sampler", n_inputs)
    test_df = inputs.custom_examples().table("test")
    samples_df = scoring.sample_with_model(test_df, model, _SAMPLER_NOISE_DIM)
    return samples_df.select(*PRODUCT_DATE_KEYS, "conditions", "noise", "generated")


def score_with_critic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every real training example and valid synthetic sample with the stored critic."""
    inputs = Inputs(spark, sf_dir)
    n_inputs = FORECAST_HORIZON + DEFAULT_WINDOW.condition_width
    critic = _load_network(inputs, "dense_critic", n_inputs, clamp_output=False)
    scored_df = scoring.score_with_critic(inputs.weeks(), critic)
    return scored_df.select("origin", "sample_id", *PRODUCT_DATE_KEYS, "score")


def evaluate_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all six error metrics for both stored forecasters on the validation and test splits."""
    inputs = Inputs(spark, sf_dir)
    scored_df = inputs.custom_examples().table("val", "test")
    for name in _FORECASTERS:
        scored_df = scoring.score_with_model(
            scored_df, _load_network(inputs, name), output=name
        )
    return evaluation.compare_predictions(scored_df, _FORECASTERS, "model_name")


def naive_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute naive baseline errors on the shop panel as a benchmark for trained forecasters."""
    return evaluation.naive_baselines(Inputs(spark, sf_dir).shop_examples().table())


def last_week_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the seasonal naive (same as last week) forecast per category on the test split."""
    test_df = Inputs(spark, sf_dir).shop_examples(CATEGORY_COL).table("test")
    scored_df = test_df.withColumn("prediction", evaluation.last_week_forecast())
    return evaluation.error_metrics(
        scored_df, [CATEGORY_COL], evaluation.HEADLINE_METRICS
    )


def _load_network(
    inputs: Inputs, name: str, n_inputs: int = HISTORY_WINDOW, clamp_output: bool = True
) -> DenseNetwork:
    return network_from_table(
        inputs.read(schemas.MODEL_WEIGHTS), name, n_inputs, clamp_output
    )
