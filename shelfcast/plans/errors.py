"""Queries that evaluate the stored predictions of completed runs. Invalid rows are excluded."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import evaluation, panel
from shelfcast.operators.run_logs import filter_generator_runs
from shelfcast.plans.inputs import Inputs
from shelfcast.settings import PRODUCT_COL
from shelfcast.sources import schemas


def all_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE, sMAPE, MAPE and WAPE per run and split."""
    return evaluation.error_metrics(Inputs(spark, sf_dir).scored())


def mae(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean absolute error per run and split."""
    return _compute_metric(spark, sf_dir, "mae")


def mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean squared error per run and split."""
    return _compute_metric(spark, sf_dir, "mse")


def rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the root mean squared error per run and split."""
    return _compute_metric(spark, sf_dir, "rmse")


def smape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the symmetric mean absolute percentage error per run and split."""
    return _compute_metric(spark, sf_dir, "smape")


def mape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean absolute percentage error per run and split."""
    return _compute_metric(spark, sf_dir, "mape")


def wape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the volume-weighted absolute percentage error per run and split."""
    return _compute_metric(spark, sf_dir, "wape")


def pinball_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's pinball loss at the low, median and high quantiles."""
    return evaluation.pinball_loss(Inputs(spark, sf_dir).scored())


def batch_mean_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the batch-averaged errors reported in training logs, along with the pooled RMSE."""
    return evaluation.batch_mean_metrics(Inputs(spark, sf_dir).scored())


def error_by_horizon_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's error for every day of the forecast horizon."""
    return evaluation.error_by_horizon_step(Inputs(spark, sf_dir).scored())


def approx_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate error quantiles per run, exposing tail errors that the mean hides."""
    return evaluation.approx_error_quantiles(Inputs(spark, sf_dir).scored())


def gain_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare baseline and augmented MAE per experiment and product."""
    inputs = Inputs(spark, sf_dir)
    return evaluation.gain_by_product(
        inputs.scored(), inputs.read(schemas.TRAINING_RUNS)
    )


def error_by_volume_tier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's error on its high-, medium- and low-volume products."""
    inputs = Inputs(spark, sf_dir)
    spans = panel.eligible_spans(
        inputs.custom_days(), totals=["sum(daily_sales) AS volume"]
    )
    return evaluation.error_by_volume_tier(
        inputs.scored(), spans.select(PRODUCT_COL, "volume")
    )


def critic_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run's critic scores for real and generated samples."""
    return evaluation.critic_report(Inputs(spark, sf_dir).scored())


def sample_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the mean and stddev of generated and real validation sales per generator run."""
    inputs = Inputs(spark, sf_dir)
    moments = evaluation.sample_moments(inputs.scored().filter("split = 'val'"))
    generator_runs = filter_generator_runs(inputs.read(schemas.TRAINING_RUNS))
    return moments.join(generator_runs.select("run_id"), "run_id")


def _compute_metric(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return evaluation.error_metrics(Inputs(spark, sf_dir).scored(), metrics=[name])
