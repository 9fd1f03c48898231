"""Boosted trees beat linear forecasts, reload from disk, and are tuned on validation data only."""

import csv
import json
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    FMRegressor,
    RandomForestRegressor,
)
from pyspark.sql import functions as F

from shelfcast.jobs import evaluation, forecasting, panels, tuning
from shelfcast.jobs.layout import OutputLayout
from shelfcast.models.forecaster import (
    Forecaster,
    ForecasterSettings,
    build_gbt_regressor,
    fit_forecaster,
)
from shelfcast.models.grid import ForecasterGrid
from shelfcast.models.regression import DayRows
from shelfcast.operators.examples import ExampleSet
from shelfcast.plans import training
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import map_concurrently
from shelfcast.settings import PRODUCT_DATE_KEYS, SEED, WindowSpec
from shelfcast.sources import schemas
from shelfcast.sources.metric_logs import read_metric_log
from tests.compare import assert_rows_equal, column_to_matrix
from tests.frames import day, make_df, session_settings, collect_sorted_tuples

SMALL_ENSEMBLE_SETTINGS = ForecasterSettings("trees", n_trees=3, max_depth=3)


def mae(table, column):
    return np.abs(
        column_to_matrix(table, column) - column_to_matrix(table, "target_sales")
    ).mean()


def filter_by_split(table, split):
    return table.filter(np.array(table["split"]) == split)


def make_quadratic_examples(spark, n_rows):
    """Build examples with a one-day history whose target is the square of that value."""
    return spark.range(n_rows, numPartitions=1).selectExpr(
        "IF(id % 4 = 0, 'val', 'train') AS split",
        f"array(id / {n_rows}) AS sales_history",
        f"array(pow(id / {n_rows}, 2)) AS target_sales",
    )


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    queries = (
        training.train_nonlinear_forecaster,
        training.tune_forecaster,
        training.nonlinear_augmentation_experiment,
    )
    return dict(
        zip(queries, map_concurrently(spark, lambda q: q(spark, medium_dir), queries))
    )


def test_trees_beat_best_linear_forecast_and_naive_baseline(results, examples):
    scored_df = results[training.train_nonlinear_forecaster]
    table = scored_df.join(
        examples.table().select(*PRODUCT_DATE_KEYS, "sales_history"),
        [*PRODUCT_DATE_KEYS],
    ).toArrow()
    assert table.num_rows == examples.table().count()
    for subset in (filter_by_split(table, "train"), filter_by_split(table, "test")):
        assert mae(subset, "prediction") < 0.96 * mae(subset, "linear_prediction")
        errors, naive_errors = (
            forecast - column_to_matrix(subset, "target_sales")
            for forecast in (
                column_to_matrix(subset, "prediction"),
                column_to_matrix(subset, "sales_history")[:, -7:],
            )
        )
        assert all(
            np.mean(abs(errors) ** p) < np.mean(abs(naive_errors) ** p) for p in (1, 2)
        )
    inputs = np.column_stack(
        [column_to_matrix(table, "sales_history"), np.ones(table.num_rows)]
    )
    for forecast in column_to_matrix(table, "prediction").T:
        assert forecast.min() >= 0
        _, (residual_ss,), *_ = np.linalg.lstsq(
            inputs[forecast > 0], forecast[forecast > 0]
        )
        assert residual_ss / np.sum(forecast > 0) > 0.05 * forecast[forecast > 0].var()


def test_trees_beat_linear_model_on_logistic_map_series(spark, tmp_path):
    values = [np.random.default_rng(0).uniform(0.1, 0.9, 4000)]
    while len(values) < 5:
        values.append(4 * values[-1] * (1 - values[-1]))
    splits = ["train", "train", "val", "test"]
    df = make_df(
        spark,
        "date date, split string, sales_history array<double>, target_sales array<double>",
        (
            (day(n), splits[n % 4], series[:3], series[3:])
            for n, series in enumerate(np.transpose(values))
        ),
    )
    errors = {}
    for method in ("linear", "trees"):
        settings = ForecasterSettings(method, n_trees=5, max_depth=7)
        model, _ = fit_forecaster(
            df, str(tmp_path / method), WindowSpec(3, 2), settings
        )
        errors[method] = mae(
            model.predict(df.filter("split = 'test'")).toArrow(), "prediction"
        )
    assert errors["trees"] < errors["linear"] / 4


def test_tree_fit_is_independent_of_row_order_spark_config_and_test_split(
    spark, examples, tmp_path
):
    corrupted_targets = F.expr("IF(split = 'test', array_repeat(9D, 7), target_sales)")
    perturbed_df = (
        examples.table().withColumn("target_sales", corrupted_targets).repartition(7)
    )
    baseline_model, _ = fit_forecaster(
        examples.table(), str(tmp_path / "a"), settings=SMALL_ENSEMBLE_SETTINGS
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 5}):
        perturbed_model, _ = fit_forecaster(
            perturbed_df, str(tmp_path / "b"), settings=SMALL_ENSEMBLE_SETTINGS
        )
    predictions_df = perturbed_model.predict(
        baseline_model.predict(examples.table("val")), "again"
    )
    assert predictions_df.filter("prediction != again").isEmpty()
    plan = predictions_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_saved_tree_model_is_self_contained(spark, odd_dir, tmp_path, monkeypatch):
    layout = OutputLayout(str(tmp_path / "out"))
    copy_dir = tmp_path / "moved [1]"
    source = Inputs(spark, odd_dir).path(schemas.CUSTOM_PANEL)
    panel = panels.import_custom_panel(spark, source, layout.root)
    examples = panels.load_examples(spark, layout.panel)
    trained = forecasting.train_forecaster(
        examples, layout.root, settings=SMALL_ENSEMBLE_SETTINGS
    )
    shutil.copytree(layout.forecaster("real_only"), copy_dir)

    (checkpoint,), (part,) = copy_dir.glob(
        "runs/*/checkpoints/best-0.json"
    ), copy_dir.glob("parts/*")
    for path in (copy_dir, checkpoint):
        reloaded = Forecaster.load(spark, str(path))
        assert_rows_equal(reloaded.predict(examples.table("test")), trained.predictions)
    assert ForecasterSettings(**reloaded.settings) == SMALL_ENSEMBLE_SETTINGS
    (metrics,) = evaluation.evaluate_saved_model(
        spark, str(copy_dir), layout.panel
    ).metrics.collect()
    assert metrics.mae == pytest.approx(trained.report["test_mae"])
    next_week = forecasting.write_next_week_forecast(
        spark, str(copy_dir), layout.panel, layout.root
    )
    assert next_week.report["n_products"] == panel.report["num_products"]
    assert (
        read_metric_log(spark, str(copy_dir)).filter("val_rmse > val_mae").count() == 1
    )

    pipeline_model = PipelineModel.load(
        f"{layout.forecaster('real_only')}/parts/{part.name}"
    )
    third_day_df = pipeline_model.transform(
        trained.predictions.withColumn("step", F.lit(3))
    )
    assert third_day_df.filter("forecast != prediction[2]").isEmpty()
    monkeypatch.setattr(DayRows, "fit", None)
    resumed = forecasting.train_forecaster(
        examples, layout.root, settings=SMALL_ENSEMBLE_SETTINGS
    )
    assert resumed.report == pytest.approx(trained.report)


def test_experiment_trains_trees_on_real_only_and_augmented_data(results):
    comparison_df = results[training.nonlinear_augmentation_experiment].orderBy(
        "data_type"
    )
    augmented, real_only = comparison_df.collect()
    assert augmented.n_train == 2 * real_only.n_train > 0
    assert augmented.test_mae != real_only.test_mae
    assert max(augmented.test_mae, real_only.test_mae) < real_only.naive_mae


def test_tuning_selects_lowest_validation_mae_and_tests_only_best_model(
    results, examples
):
    table = results[training.tune_forecaster].toArrow()
    best, *candidates = (
        table.filter(np.array(table["candidate"]) == n) for n in range(7)
    )
    errors = [mae(candidate, "prediction") for candidate in candidates]
    assert [
        candidate["val_mae"][0].as_py() for candidate in candidates
    ] == pytest.approx(errors)
    assert len(set(errors)) == len(table["settings"].unique()) == 6
    assert table["best_candidate"].unique().to_pylist() == [np.argmin(errors) + 1]
    kinds = [candidate["model_kind"][0].as_py() for candidate in (best, *candidates)]
    assert kinds == ["best", *2 * ["linear"], *4 * ["nonlinear"]]
    assert filter_by_split(table, "val").num_rows == 6 * examples.timeline.count("val")
    assert (
        filter_by_split(best, "test").num_rows
        == best.num_rows
        == examples.timeline.count("test")
    )
    assert best["settings"][0] == candidates[np.argmin(errors)]["settings"][0]


def test_grid_search_matches_standalone_fits_without_test_leakage(
    spark, medium_dir, tmp_path
):
    panel_df = Inputs(spark, medium_dir).custom_panel()
    clean_examples = ExampleSet.from_panel(panel_df)
    is_test_period = F.col("date") >= clean_examples.timeline.periods["test"].first_date
    corrupted_sales = F.when(is_test_period, 5.0).otherwise(F.col("daily_sales_norm"))
    forest = RandomForestRegressor(numTrees=3, maxDepth=2, seed=1)
    grids = [
        ForecasterGrid("ridge", ForecasterSettings("ridge"), {"penalty": [0.1, 10.0]}),
        ForecasterGrid(
            "boosted",
            build_gbt_regressor(SMALL_ENSEMBLE_SETTINGS),
            {"maxDepth": [1, 4]},
        ),
        ForecasterGrid("forest", forest),
    ]
    examples = ExampleSet.from_panel(
        panel_df.withColumn("daily_sales_norm", corrupted_sales)
    )
    tuned = tuning.tune_forecaster(examples, str(tmp_path), grids)

    standalone_settings = {
        2: ForecasterSettings("ridge", 10.0),
        4: replace(SMALL_ENSEMBLE_SETTINGS, max_depth=4),
    }
    for candidate_no, settings in standalone_settings.items():
        model, _ = fit_forecaster(
            clean_examples.table(), str(tmp_path / "alone"), settings=settings
        )
        expected_df = model.predict(clean_examples.table("val")).select(
            *PRODUCT_DATE_KEYS, "prediction"
        )
        actual_df = tuned.predictions.filter(F.col("candidate") == candidate_no)
        assert_rows_equal(actual_df.select(expected_df.columns), expected_df)
    stored_df = spark.read.parquet(OutputLayout(str(tmp_path)).table("candidates"))
    assert collect_sorted_tuples(stored_df, "candidate", "best_candidate") == [
        (n, 4) for n in range(1, 6)
    ]
    assert json.loads(tuned.report["settings"]) == tuned.winner.settings
    with open(OutputLayout(str(tmp_path)).result("best")) as result_file:
        (record,) = csv.DictReader(result_file)
    assert float(record["test_mae"]) == tuned.report["test_mae"] > 4


def test_tuning_saves_best_linear_model_and_breaks_ties_by_candidate_order(
    examples, tmp_path
):
    grids = [
        ForecasterGrid("ridge", ForecasterSettings("ridge"), {"penalty": [1e30, 1e30]})
    ]
    tuned = tuning.tune_forecaster(examples, str(tmp_path), grids)
    assert tuned.report["candidate"] == 1 and tuned.winner.settings["penalty"] == 1e30


def test_interrupted_grid_search_resumes_only_missing_fits(
    spark, tmp_path, monkeypatch
):
    depths = []
    failing_depths = {3}
    original_fit = DecisionTreeRegressor._fit

    def spy_fit(self, dataset):
        depths.append(self.getMaxDepth())
        if self.getMaxDepth() in failing_depths:
            raise InterruptedError
        return original_fit(self, dataset)

    def fit_grid(examples_df, **params):
        depths.clear()
        grid = ForecasterGrid(
            "tree", DecisionTreeRegressor(**params), {"maxDepth": [1, 3]}
        )
        return [
            candidate.forecaster
            for candidate in grid.fit(examples_df, str(tmp_path), WindowSpec(1, 1))
        ]

    monkeypatch.setattr(DecisionTreeRegressor, "_fit", spy_fit)
    df = make_quadratic_examples(spark, 200)
    with pytest.raises(InterruptedError):
        fit_grid(df)
    failing_depths.clear()
    models = fit_grid(df)
    assert depths == [3]
    assert [
        model.predict(df).select("prediction").distinct().count() for model in models
    ] == [2, 8]
    assert {model.pipeline.stages[-2].getSeed() for model in models} == {SEED}
    for examples_df, params in (
        (make_quadratic_examples(spark, 201), {}),
        (df, {"maxBins": 4}),
    ):
        fit_grid(examples_df, **params)
        assert sorted(depths) == [1, 3]


def test_tuning_never_selects_diverged_fit(examples, tmp_path):
    diverging_regressor = FMRegressor(solver="gd", stepSize=1e100, maxIter=4)
    grids = [
        ForecasterGrid("runaway", diverging_regressor),
        ForecasterGrid("ridge", ForecasterSettings("ridge")),
    ]
    tuned = tuning.tune_forecaster(examples, str(tmp_path), grids)
    assert collect_sorted_tuples(
        tuned.candidates.filter("isnan(val_mae)"), "candidate"
    ) == [(1,)]
    assert tuned.report["candidate"] == 2


def test_unknown_settings_are_rejected(spark):
    for estimator in (ForecasterSettings(), RandomForestRegressor()):
        with pytest.raises(ValueError, match=r"no settings \['width'\]"):
            ForecasterGrid("any", estimator, {"width": [1]})
    with pytest.raises(ValueError, match="tree_loss"):
        ForecasterSettings("trees", tree_loss="pinball")
