"""Forecasters and generators: accuracy on held-out examples, checkpoints and restarts."""

import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.models.epochs import EarlyStopping
from shelfcast.models.forecaster import fit_forecaster
from shelfcast.models.generator import Generator, fit_generator
from shelfcast.models.scoring import score_with_critic
from shelfcast.plans import training
from shelfcast.runtime import map_concurrently
from shelfcast.settings import CONDITION_ARRAY_COLS, PRODUCT_DATE_KEYS
from shelfcast.sources.metric_logs import read_metric_log
from tests.compare import assert_rows_equal, column_to_matrix


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    """Return the result of each training query, running them concurrently to save time."""
    queries = (
        training.fit_with_early_stopping,
        training.synthetic_ratio_sweep,
        training.train_forecaster,
        training.train_augmented_forecaster,
        training.model_roundtrip,
        training.train_generator,
        training.generate_synthetic,
        training.fit_generator,
    )
    return dict(
        zip(queries, map_concurrently(spark, lambda q: q(spark, medium_dir), queries))
    )


def assert_beats_naive_baseline(predictions_df, real_df, column="prediction"):
    arrow_table = predictions_df.join(
        real_df, [*PRODUCT_DATE_KEYS, "target_sales"]
    ).toArrow()
    assert arrow_table.num_rows == real_df.count()
    predicted = column_to_matrix(arrow_table, column)
    target = column_to_matrix(arrow_table, "target_sales")
    naive = column_to_matrix(arrow_table, "sales_history")[:, -7:]
    assert predicted.min() >= 0
    for power in (1, 2):
        assert np.mean(abs(predicted - target) ** power) < np.mean(
            abs(naive - target) ** power
        )


def assert_similar_to_real(arrow_table, column):
    generated = column_to_matrix(arrow_table, column)
    real = column_to_matrix(arrow_table, "target_sales")
    assert generated.min() >= 0
    assert (generated.mean(), generated.std()) == pytest.approx(
        (real.mean(), real.std()), rel=0.15
    )
    correlations = np.corrcoef(
        [
            column_to_matrix(arrow_table, "sales_history").mean(1),
            generated.mean(1),
            real.mean(1),
        ]
    )
    assert correlations[0, 1] > 0.7 * correlations[0, 2]


@pytest.mark.parametrize(
    ("losses", "is_due"),
    [
        ([], False),
        ([3, 3], False),
        ([3, 3, 3], True),
        ([3, 4, 2, 2], False),
        ([5, 4, 3, 2, 1], True),
    ],
)
def test_early_stopping_counts_only_strictly_lower_loss_as_improvement(losses, is_due):
    assert EarlyStopping(max_epochs=5, patience=2).is_due(losses) == is_due


def test_real_only_forecaster_beats_naive_baseline(fitted, examples):
    assert_beats_naive_baseline(
        fitted[training.train_forecaster], examples.table("test")
    )


def test_augmented_forecaster_beats_naive_baseline(fitted, examples):
    predictions_df = fitted[training.train_augmented_forecaster]
    assert_beats_naive_baseline(predictions_df, examples.table("test"))
    n_real = examples.timeline.count("train")
    assert tuple(predictions_df.select("n_real", "n_synthetic").first()) == (
        n_real,
        n_real,
    )


def test_reloaded_forecaster_gives_identical_predictions(fitted, examples):
    roundtrip_df = fitted[training.model_roundtrip]
    is_unchanged = "prediction_before = prediction_after AND history_window = 30"
    assert_beats_naive_baseline(
        roundtrip_df.where(is_unchanged), examples.table("val"), "prediction_after"
    )


def test_test_split_does_not_leak_into_training(examples, tmp_path):
    df = examples.table()
    corrupted_target = F.expr("IF(split = 'test', array_repeat(9D, 7), target_sales)")
    baseline_model, _ = fit_forecaster(df, str(tmp_path / "a"))
    refit_model, _ = fit_forecaster(
        df.withColumn("target_sales", corrupted_target), str(tmp_path / "b")
    )
    assert baseline_model.network.parameters == pytest.approx(
        refit_model.network.parameters, abs=1e-9
    )


def test_early_stopping_ends_ten_epochs_after_best_epoch(fitted, examples):
    epochs = fitted[training.fit_with_early_stopping].toPandas()
    best_epoch = epochs["val_mae"].idxmin()
    assert list(epochs["epoch"]) == list(range(min(best_epoch + 11, 50)))
    assert list(epochs.index[epochs["is_best"]]) == [best_epoch]
    val_table = examples.table("val").toArrow()
    naive_errors = column_to_matrix(val_table, "sales_history")[
        :, -7:
    ] - column_to_matrix(val_table, "target_sales")
    assert epochs["val_mae"][best_epoch] < 0.9 * np.abs(naive_errors).mean()


def test_changed_data_starts_new_run_in_same_folder(examples, tmp_path):
    _, first_run = fit_forecaster(
        examples.table(), str(tmp_path), stopping=EarlyStopping(1)
    )
    _, second_run = fit_forecaster(
        examples.table("train"), str(tmp_path), stopping=EarlyStopping(1)
    )
    assert first_run.run_id != second_run.run_id
    assert second_run.history[0]["val_mae"] is None


def test_generated_validation_samples_match_real_distribution(fitted, examples):
    generated_df = fitted[training.train_generator]
    real_df = examples.table("val")
    arrow_table = generated_df.join(
        real_df, [*PRODUCT_DATE_KEYS, "target_sales"]
    ).toArrow()
    assert arrow_table.num_rows == real_df.count()
    assert_similar_to_real(arrow_table, "generated")


def test_each_train_example_gets_five_diverse_samples(fitted, examples):
    samples_df = fitted[training.generate_synthetic]
    real_df = examples.table("train")
    arrow_table = (
        samples_df.join(real_df, [*PRODUCT_DATE_KEYS, *CONDITION_ARRAY_COLS])
        .orderBy(*PRODUCT_DATE_KEYS, "draw")
        .toArrow()
    )
    assert arrow_table["draw"].to_pylist() == [1, 2, 3, 4, 5] * real_df.count()
    assert arrow_table.num_rows == samples_df.count()
    assert_similar_to_real(arrow_table, "synthetic_sales")
    synthetic_sales = column_to_matrix(arrow_table, "synthetic_sales")
    assert np.ptp(synthetic_sales.reshape(-1, 5, 7), axis=1).any(axis=1).mean() > 0.8
    real_zero_fraction = np.mean(column_to_matrix(arrow_table, "target_sales") == 0)
    assert np.mean(synthetic_sales == 0) == pytest.approx(real_zero_fraction, abs=0.02)


def test_generator_matches_mean_and_std_of_each_split(fitted):
    rows = fitted[training.fit_generator].collect()
    assert {row.split for row in rows} == {"train", "val"}
    for row in rows:
        assert row.fake_mean == pytest.approx(row.real_mean, rel=0.1)
        assert row.fake_std == pytest.approx(row.real_std, rel=0.1)


def test_samples_are_independent_of_row_order_and_held_out_targets(examples, tmp_path):
    masked_target = F.expr("IF(split = 'train', target_sales, array_repeat(0D, 7))")
    sample_dfs = []
    real_df = examples.table()
    for df in (
        real_df,
        real_df.repartition(7).withColumn("target_sales", masked_target),
    ):
        generator, _ = fit_generator(df, str(tmp_path))
        sample_dfs.append(generator.synthesize(df.where("split = 'val'"), 2))
    assert_rows_equal(*sample_dfs)


def test_samples_cover_real_range_at_any_scale(examples, tmp_path):
    def scale_examples(factor):
        array_cols = ("sales_history", "target_sales")
        scaled_cols = {
            name: F.transform(name, lambda x: x * factor) for name in array_cols
        }
        return examples.table().withColumns(scaled_cols)

    generator, _ = fit_generator(scale_examples(10), str(tmp_path))
    generated_df = generator.draw(scale_examples(10), draws=2)
    assert_similar_to_real(generated_df.toArrow(), "generated")
    assert column_to_matrix(generated_df.toArrow(), "generated").max() >= 9.9
    assert (
        column_to_matrix(
            generator.draw(scale_examples(100)).toArrow(), "generated"
        ).max()
        > 20
    )
    plan = generated_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Generate explode.*\[draw#", plan).start() < plan.index(
        "ArrowEvalPython"
    )


def test_ratio_sweep_reports_sample_counts_and_metrics(fitted, examples):
    rows = fitted[training.synthetic_ratio_sweep].orderBy("ratio").collect()
    n_real = examples.timeline.count("train")
    assert [row.n_synthetic for row in rows[:3]] == [0, n_real // 2, n_real]
    assert n_real < rows[3].n_synthetic < 5 * n_real
    for row in rows:
        assert row.val_mae < row.naive_mae and row.val_rmse < row.naive_rmse
        assert row.mae_improvement == pytest.approx(
            100 * (1 - row.val_mae / rows[0].val_mae)
        )
