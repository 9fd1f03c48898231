"""Queries over the metric logs and result records of all training runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import reports
from shelfcast.operators import results, run_logs
from shelfcast.operators.profiles import panel_profile
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import create_temp_dir
from shelfcast.sources import files, schemas


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each run's log size, final losses and best validation error."""
    log_path = Inputs(spark, sf_dir).path(schemas.METRIC_LOG)
    return reports.summarize_runs(spark, log_path, create_temp_dir(spark, "summary"))


def epoch_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last logged value of each metric per run and epoch."""
    return run_logs.epoch_summary(Inputs(spark, sf_dir).read(schemas.METRIC_LOG))


def validation_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tabulate each run's first five real scores, fake scores and Wasserstein distances."""
    return run_logs.validation_table(Inputs(spark, sf_dir).read(schemas.METRIC_LOG))


def best_epochs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's three best epochs by monitored loss, for checkpoint retention."""
    return run_logs.best_epochs(*_read_log_and_runs(spark, sf_dir))


def run_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag GAN epochs with inverted critic scores or losses outside their normal range."""
    return run_logs.run_health(*_read_log_and_runs(spark, sf_dir))


def failure_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each GAN run by its loss trend."""
    return run_logs.failure_patterns(*_read_log_and_runs(spark, sf_dir))


def hyperparameter_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize final Wasserstein distance by gradient penalty weight, critic steps and hidden size."""
    return run_logs.hyperparameter_sensitivity(*_read_log_and_runs(spark, sf_dir))


def training_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute training throughput by model and batch size."""
    return run_logs.training_throughput(*_read_log_and_runs(spark, sf_dir))


def compare_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each experiment's error reduction from augmentation and whether it met the goal."""
    return results.compare_runs(Inputs(spark, sf_dir).read(schemas.RUN_RESULTS))


def results_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest result per experiment and data type into a CSV table and read it back."""
    results_df = Inputs(spark, sf_dir).read(schemas.RUN_RESULTS)
    stored_df = reports.upsert_results(
        results_df, files.join(create_temp_dir(spark, "results"), "results")
    )
    return stored_df.select(
        "experiment_id",
        "data_type",
        "run_id",
        "model",
        "split",
        "test_mae",
        "test_rmse",
        "val_mae",
    )


def summary_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export one JSON report per experiment, then read each back and flatten it into a row."""
    inputs = Inputs(spark, sf_dir)
    log_df, results_df = (
        inputs.read(table) if inputs.has(table) else None
        for table in (schemas.METRIC_LOG, schemas.RUN_RESULTS)
    )
    has_sales = inputs.has(schemas.ORDERS, schemas.ITEMS)
    reports_df = reports.export_reports(
        inputs.read(schemas.TRAINING_RUNS),
        create_temp_dir(spark, "reports"),
        log_df,
        results_df,
        panel_profile(inputs.shop_spans()) if has_sales else None,
    )
    return reports_df.selectExpr(
        "experiment_id",
        *(
            f"validation_metrics.{curve}.value AS {curve}"
            for curve in schemas.VALIDATION_CURVES
        ),
        "baseline_comparison.*",
        "dataset_stats.*",
    )


def _read_log_and_runs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, sf_dir)
    return inputs.read(schemas.METRIC_LOG), inputs.read(schemas.TRAINING_RUNS)
