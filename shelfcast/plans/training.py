"""Queries that fit generators and forecasters, using the user's panel unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs import (
    backtest,
    comparisons,
    forecasting,
    reports,
    study,
    synthesis,
    tuning,
)
from shelfcast.jobs.layout import OutputLayout
from shelfcast.models import forecaster, generator, regression, selection
from shelfcast.models.adversarial import AdversarialSettings
from shelfcast.models.bootstrap import BootstrapSettings
from shelfcast.models.distribution import (
    SalesDistribution,
    fit_distribution,
    forecast_quantiles,
)
from shelfcast.models.epochs import EarlyStopping
from shelfcast.models.least_absolute import fit_least_absolute
from shelfcast.models.linear import linear_network
from shelfcast.models.scoring import score_with_model
from shelfcast.models.store import network_to_table
from shelfcast.models.training_set import TrainingSet
from shelfcast.operators.evaluation import sample_moments
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import create_temp_dir
from shelfcast.settings import CONDITION_ARRAY_COLS, PRODUCT_DATE_KEYS, REAL_ONLY
from shelfcast.sources import schemas


def fit_generator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a generator and compare the mean and spread of generated and real sales per split."""
    train_val_df = Inputs(spark, sf_dir).packed_custom_examples().table("train", "val")
    model, _ = generator.fit_generator(
        train_val_df, create_temp_dir(spark, "generator")
    )
    return sample_moments(
        model.draw(train_val_df).withColumnRenamed("generated", "prediction"), ["split"]
    )


def train_generator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload a generator, then generate one week per validation example."""
    examples = Inputs(spark, sf_dir).stored_custom_examples()
    layout = OutputLayout(create_temp_dir(spark, "generator"))
    synthesis.train_generator(examples, layout.root)
    generated_df = generator.Generator.load(spark, layout.generator).draw(
        examples.table("val")
    )
    return generated_df.select(*PRODUCT_DATE_KEYS, "target_sales", "generated")


def generate_synthetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate and write five synthetic weeks per training example using a saved generator."""
    examples = Inputs(spark, sf_dir).stored_custom_examples()
    layout = OutputLayout(create_temp_dir(spark, "generator"))
    synthesis.train_generator(examples, layout.root)
    return synthesis.generate_synthetic(examples, layout.generator, layout.samples).rows


def fit_residual_pools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a bootstrap generator; return each stratum's mean week and residual pool."""
    train_val_df = Inputs(spark, sf_dir).packed_custom_examples().table("train", "val")
    fitted_generator, _ = generator.fit_bootstrap(
        train_val_df, create_temp_dir(spark, "generator")
    )
    return fitted_generator.model.weeks


def bootstrap_synthetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample and write five weeks per training example by joining to saved residual pools."""
    examples = Inputs(spark, sf_dir).stored_custom_examples()
    layout = OutputLayout(create_temp_dir(spark, "generator"))
    synthesis.train_generator(examples, layout.root, bootstrap=BootstrapSettings())
    return synthesis.generate_synthetic(examples, layout.generator, layout.samples).rows


def adversarial_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a generator against a critic with gradient penalty and return per-epoch metrics."""
    examples = Inputs(spark, sf_dir).packed_custom_examples()
    output_dir = create_temp_dir(spark, "adversarial")
    _, run = synthesis.train_generator(
        examples, output_dir, adversarial=AdversarialSettings()
    )
    return run.epoch_table()


def generator_variant_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare generator variants by stability, distance to real sales and downstream error."""
    examples = Inputs(spark, sf_dir).packed_custom_examples()
    return comparisons.compare_generators(examples, create_temp_dir(spark, "variants"))


def fit_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the default forecaster and return its weights as a table for stored-model scoring."""
    train_val_df = Inputs(spark, sf_dir).custom_examples().table("train", "val")
    model, _ = forecaster.fit_forecaster(
        train_val_df, create_temp_dir(spark, "forecaster")
    )
    return network_to_table(spark, model.network, "linear_forecaster")


def train_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a forecaster on real examples, record its result and return its test predictions."""
    examples = Inputs(spark, sf_dir).stored_custom_examples()
    result = forecasting.train_forecaster(
        examples, create_temp_dir(spark, "forecaster")
    )
    return result.predictions.select(*PRODUCT_DATE_KEYS, "target_sales", "prediction")


def train_augmented_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a forecaster with one stored synthetic example per real example.

    Returns the test predictions along with the real and synthetic training counts.
    """
    inputs = Inputs(spark, sf_dir)
    result = forecasting.train_forecaster(
        inputs.stored_custom_examples(),
        create_temp_dir(spark, "forecaster"),
        inputs.path(schemas.SYNTHETIC_SAMPLES),
    )
    count_exprs = (
        f"{result.report[name]}L AS {name}" for name in ("n_real", "n_synthetic")
    )
    return result.predictions.selectExpr(
        *PRODUCT_DATE_KEYS, "target_sales", "prediction", *count_exprs
    )


def forecast_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the boosted-tree features and sales label for each example and forecast day."""
    return regression.build_forecast_features(
        Inputs(spark, sf_dir).custom_examples().table()
    )


def train_nonlinear_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all examples with saved and reloaded boosted trees and the best linear baseline."""
    examples = Inputs(spark, sf_dir).stored_custom_examples()
    layout = OutputLayout(create_temp_dir(spark, "trees"))
    tree_settings = forecaster.ForecasterSettings("trees")
    forecasting.train_forecaster(examples, layout.root, settings=tree_settings)
    with TrainingSet(
        examples.table("train"), ["sales_history"], examples.spec
    ) as training_set:
        linear_model = linear_network(fit_least_absolute(training_set)[0])
    reloaded_model = forecaster.Forecaster.load(spark, layout.forecaster(REAL_ONLY))
    scored_df = score_with_model(
        examples.table(), linear_model, output="linear_prediction"
    )
    columns = (
        *PRODUCT_DATE_KEYS,
        "split",
        "target_sales",
        "prediction",
        "linear_prediction",
    )
    return reloaded_model.predict(scored_df).select(*columns)


def tune_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a grid search over two linear and four tree models.

    Returns validation forecasts for every model and test forecasts for the best one.
    """
    examples = Inputs(spark, sf_dir).packed_custom_examples()
    output_dir = create_temp_dir(spark, "tuning")
    return tuning.tune_forecaster(
        examples, output_dir, tuning.default_grids()
    ).detailed()


def backtest_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast unit sales for each held-out week, refitting the model on earlier data only."""
    panel = Inputs(spark, sf_dir).custom_panel()
    return backtest.backtest_forecaster(
        panel, create_temp_dir(spark, "backtest")
    ).forecasts


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a forecaster's validation predictions before and after a save/load round trip."""
    examples = Inputs(spark, sf_dir).packed_custom_examples()
    model_dir = create_temp_dir(spark, "forecaster")
    fitted_model, _ = forecaster.fit_forecaster(
        examples.table("train", "val"), model_dir
    )
    reloaded_model = forecaster.Forecaster.load(spark, model_dir)
    scored_df = fitted_model.predict(examples.table("val"), "prediction_before")
    return reloaded_model.predict(scored_df, "prediction_after").select(
        *PRODUCT_DATE_KEYS,
        "target_sales",
        "prediction_before",
        "prediction_after",
        F.lit(reloaded_model.spec.history_window).alias("history_window"),
        F.lit(reloaded_model.spec.forecast_horizon).alias("forecast_horizon"),
    )


def fit_least_absolute_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and write human-readable least absolute deviation coefficients per forecast day."""
    examples = Inputs(spark, sf_dir).custom_examples()
    return forecasting.write_lad_coefficients(
        examples, create_temp_dir(spark, "weights")
    )


def fit_with_early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a forecaster with early stopping on validation error and return per-epoch metrics."""
    train_val_df = Inputs(spark, sf_dir).packed_custom_examples().table("train", "val")
    _, run = forecaster.fit_forecaster(
        train_val_df, create_temp_dir(spark, "epochs"), stopping=EarlyStopping()
    )
    columns = (
        "epoch",
        "n_train",
        "n_val",
        "train_mae",
        "val_mae",
        "val_rmse",
        "is_best",
    )
    return run.epoch_table().select(*columns)


def quantile_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast lower, median and upper sales quantiles for each day of every test example."""
    examples = Inputs(spark, sf_dir).packed_custom_examples()
    with TrainingSet(
        examples.table("train"), CONDITION_ARRAY_COLS, examples.spec
    ) as training_set:
        distribution = SalesDistribution(fit_distribution(training_set))
    return forecast_quantiles(examples.table("test"), distribution)


def parameter_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute validation errors for three history lengths and three ridge penalties."""
    return selection.parameter_sweep(
        Inputs(spark, sf_dir).custom_examples().table("train", "val")
    )


def condition_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure whether weekday and review features improve on sales history alone."""
    train_val_df = Inputs(spark, sf_dir).custom_examples().table("train", "val")
    return selection.condition_ablation(train_val_df)


def synthetic_ratio_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute validation errors using zero to five stored synthetic examples per real example."""
    inputs = Inputs(spark, sf_dir)
    examples = inputs.packed_custom_examples()
    synthetic_df = inputs.samples().examples()
    return comparisons.synthetic_ratio_sweep(
        examples, synthetic_df, create_temp_dir(spark, "ratios")
    )


def augmentation_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare test errors of forecasters trained with and without newly generated examples."""
    examples = Inputs(spark, sf_dir).packed_custom_examples()
    return study.run_augmentation_experiment(
        examples, create_temp_dir(spark, "experiment")
    )


def nonlinear_augmentation_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare test errors of boosted trees trained with and without bootstrapped examples."""
    examples = Inputs(spark, sf_dir).packed_custom_examples()
    tree_settings = forecaster.ForecasterSettings("trees")
    settings = study.StudySettings(
        forecaster=tree_settings, bootstrap=BootstrapSettings()
    )
    return study.run_augmentation_experiment(
        examples, create_temp_dir(spark, "experiment"), settings
    )


def end_to_end_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage from the shop's raw exports to test whether augmentation helps forecasts."""
    return study.run_study(spark, sf_dir, create_temp_dir(spark, "study"))


def study_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end study and report progress, errors and gains from its three stored runs."""
    output_dir = create_temp_dir(spark, "study")
    study.run_study(spark, sf_dir, output_dir)
    return reports.report_studies(spark, output_dir)


def best_seller_trial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a trial of the end-to-end study on the shop's 50 best-selling products."""
    return study.run_best_seller_trial(spark, sf_dir, create_temp_dir(spark, "trial"))
