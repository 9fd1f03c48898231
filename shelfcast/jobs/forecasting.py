"""Train and evaluate a forecaster and record the result."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_over
from shelfcast.functions.metrics import ErrorMetrics
from shelfcast.jobs.layout import OutputLayout, Stored
from shelfcast.jobs.records import Experiment
from shelfcast.models.checkpoints import Checkpoint
from shelfcast.models.epochs import EarlyStopping
from shelfcast.models.forecaster import Forecaster, ForecasterSettings, fit_forecaster
from shelfcast.models.least_absolute import fit_least_absolute
from shelfcast.models.linear import linear_network
from shelfcast.models.scoring import explode_forecast_days
from shelfcast.models.store import network_to_table
from shelfcast.models.training_set import TrainingSet
from shelfcast.operators.augmentation import augment
from shelfcast.operators.evaluation import last_week_forecast
from shelfcast.operators.examples import ExampleSet, latest_history
from shelfcast.settings import AUGMENTED, REAL_ONLY, SYNTHETIC_RATIO
from shelfcast.sources.headed_csv import write_single_record
from shelfcast.sources.panels import read_panel
from shelfcast.sources.parquet import write_parquet
from shelfcast.sources.schemas import MODEL_WEIGHTS
from shelfcast.sources.synthetic import read_synthetic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecasterResult:
    """A saved forecaster, its lazily evaluated test predictions, and its summary metrics."""

    forecaster: Forecaster
    predictions: DataFrame
    report: dict[str, object]


def train_forecaster(
    examples: ExampleSet,
    output_dir: str,
    samples_path: str | None = None,
    ratio: float = SYNTHETIC_RATIO,
    settings: ForecasterSettings = ForecasterSettings(),
    stopping: EarlyStopping | None = None,
) -> ForecasterResult:
    """Fit, save and evaluate a forecaster, record the run and overwrite its single-row result CSV.

    If ``samples_path`` is given, the train split is augmented with ``ratio`` synthetic examples per
    real example, and outputs are written separately from those of the real-only forecaster. The
    validation and test splits are never augmented.
    """
    spark = examples.spark
    layout = OutputLayout(output_dir)
    data_type = REAL_ONLY if samples_path is None else AUGMENTED
    train_val_df = examples.table("train", "val")
    n_real = None
    if samples_path is not None:
        synthetic = read_synthetic(spark, samples_path, examples.spec).examples()
        n_real = examples.timeline.count("train")
        train_val_df = augment(train_val_df, synthetic, ratio, settings.seed, n_real)
    model_dir = layout.forecaster(data_type)
    experiment = Experiment(spark, output_dir)
    fit_args = (settings, stopping, experiment.label(data_type))
    forecaster, run = fit_forecaster(train_val_df, model_dir, examples.spec, *fit_args)
    experiment.record_run(run, model=settings.method, data_type=data_type)

    predictions = forecaster.predict(examples.table("test"))
    test_metrics = _compute_test_metrics(predictions, forecaster)
    errors = {name: test_metrics[name] for name in ("test_mae", "test_rmse")}
    run.log(errors, epoch=run.best_epochs[0])
    record = {
        "model": settings.method,
        "data_type": data_type,
        "split": "test",
        **errors,
    }
    write_single_record(spark, layout.result(data_type), record)
    experiment.record_result(run, **record, zero_rmse=test_metrics["zero_rmse"])

    n_real = run.n_train if n_real is None else n_real
    counts = {
        "n_real": n_real,
        "n_synthetic": run.n_train - n_real,
        "n_train": run.n_train,
    }
    report = {"data_type": data_type, **counts, **test_metrics}
    logger.info("Tested %s: %s", model_dir, report)
    return ForecasterResult(forecaster, predictions, report)


def write_next_week_forecast(
    spark: SparkSession, model: str | Checkpoint, panel_path: str, output_dir: str
) -> Stored:
    """Write a saved or user-supplied model's forecast for the days after each product's last date."""
    forecaster = (
        model if isinstance(model, Checkpoint) else Forecaster.load(spark, model)
    )
    spec = forecaster.spec
    history = latest_history(
        read_panel(spark, panel_path), spec.history_window, min_history_days=1
    )
    daily_forecast = explode_forecast_days(forecaster.predict(history))
    path = OutputLayout(output_dir).table("next_week")
    stored = write_parquet(daily_forecast, path)
    return Stored(path, stored, {"n_products": stored.count() // spec.forecast_horizon})


def write_lad_coefficients(
    examples: ExampleSet, output_dir: str, model_name: str = "linear_forecaster"
) -> DataFrame:
    """Fit a least absolute deviations (LAD) linear forecaster and write its weights table.

    Returns one row per forecast day with its coefficients and their unclamped ``train_mae``. The
    result is empty if there are no training examples.
    """
    with TrainingSet(
        examples.table("train"), ["sales_history"], examples.spec
    ) as training_set:
        coefficients, errors = fit_least_absolute(training_set)
    weights = network_to_table(examples.spark, linear_network(coefficients), model_name)
    path = OutputLayout(output_dir).table(MODEL_WEIGHTS.name)
    stored = write_parquet(weights.filter(F.lit(training_set.n_train > 0)), path)
    return stored.select(
        F.col("unit_no").alias("step"),
        F.lit(training_set.n_train).cast("bigint").alias("n_train"),
        "bias",
        "weights",
        F.element_at(F.lit(errors.tolist()), F.col("unit_no")).alias("train_mae"),
    )


def _compute_test_metrics(
    predictions: DataFrame, forecaster: Forecaster
) -> dict[str, object]:
    """Compute test errors for the forecaster and for the naive (last week) and zero baselines."""
    horizon = forecaster.spec.forecast_horizon
    baselines = {
        "naive": last_week_forecast(forecaster.spec),
        "zero": array_over("0D", horizon),
    }
    metrics = predictions.withColumns(baselines).agg(
        F.expr("count(*) AS n_test"),
        *ErrorMetrics("zero", horizon=horizon).named("rmse", prefix="zero_"),
        *ErrorMetrics("naive", horizon=horizon).named("mae", "rmse", prefix="naive_"),
        *ErrorMetrics(horizon=horizon).named("mae", "rmse", prefix="test_"),
    )
    return metrics.first().asDict()
