"""Test queries with no SQL equivalent on small tables with nulls, duplicates and invalid values."""

import numpy as np
import pytest

from shelfcast.plans import examples, inputs_sql, scoring, synthetic, training
from shelfcast.runtime import map_concurrently
from tests.compare import run_sql

KEYS = ["product_id", "date"]

# Maps each query to the split it covers and its expected number of rows per example.
PER_EXAMPLE_QUERIES = {
    training.train_forecaster: ("test", 1),
    training.train_augmented_forecaster: ("test", 1),
    training.train_generator: ("val", 1),
    training.generate_synthetic: ("train", 5),
    training.model_roundtrip: ("val", 1),
    training.quantile_forecaster: ("test", 7),
    scoring.sample_with_model: ("test", 1),
    examples.keyed_noise: ("train", 5),
    examples.shuffle_batches: ("train", 3),
}
# Queries that return one row per epoch or setting, each with a validation error metric.
PER_SETTING_QUERIES = (
    training.fit_with_early_stopping,
    training.synthetic_ratio_sweep,
    training.parameter_sweep,
    training.condition_ablation,
)
OTHER_QUERIES = (
    training.generator_variant_comparison,
    training.end_to_end_study,
    training.adversarial_training,
    synthetic.realism_score,
    synthetic.sample_synthetic,
)


def by_name(value):
    return getattr(value, "__name__", None)


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    queries = (*OTHER_QUERIES, *PER_SETTING_QUERIES, *PER_EXAMPLE_QUERIES)
    tables = map_concurrently(
        spark, lambda query: query(spark, odd_dir).toArrow(), queries
    )
    return {query: table.to_pandas() for query, table in zip(queries, tables)}


@pytest.fixture(scope="module")
def real(odd_dir):
    examples_pdf = (
        run_sql(odd_dir, inputs_sql.CUSTOM_EXAMPLES).to_pandas().sort_values(KEYS)
    )
    return dict(list(examples_pdf.groupby("split")))


def compute_last_week_errors(pdf):
    return np.stack(pdf["sales_history"])[:, -7:] - np.stack(pdf["target_sales"])


@pytest.mark.parametrize("query", PER_EXAMPLE_QUERIES, ids=by_name)
def test_each_example_has_expected_row_count_and_finite_values(results, real, query):
    pdf, (split, n_rows) = results[query], PER_EXAMPLE_QUERIES[query]
    expected = dict.fromkeys(real[split][KEYS].itertuples(False, None), n_rows)
    assert pdf.groupby(KEYS).size().to_dict() == expected
    assert all(
        np.isfinite(np.stack(pdf[name])).all() for name in pdf.columns.drop(KEYS)
    )


@pytest.mark.parametrize(
    "query",
    [training.train_forecaster, training.train_augmented_forecaster],
    ids=by_name,
)
def test_forecasts_have_lower_mse_than_seasonal_naive_baseline(results, real, query):
    predicted = np.stack(results[query].sort_values(KEYS)["prediction"])
    errors = predicted - np.stack(real["test"]["target_sales"])
    assert predicted.min() >= 0
    assert np.mean(errors**2) < np.mean(compute_last_week_errors(real["test"]) ** 2)


@pytest.mark.parametrize("query", PER_SETTING_QUERIES, ids=by_name)
def test_best_setting_beats_seasonal_naive_baseline_on_full_validation_set(
    results, real, query
):
    pdf = results[query]
    assert set(pdf["n_val"]) == {len(real["val"])}
    assert pdf["val_rmse"].min() ** 2 < np.mean(
        compute_last_week_errors(real["val"]) ** 2
    )


def test_adversarial_training_improves_on_first_epoch(results):
    epochs = results[training.adversarial_training]
    assert list(epochs["epoch"]) == list(range(10))
    assert epochs[epochs["is_best"]]["val_crps"].item() < epochs["val_crps"][0]


def test_each_generator_variant_has_metrics(results):
    variants = results[training.generator_variant_comparison]
    assert variants["variant"].nunique() == len(variants) == 7
    assert (variants[["distance", "val_mae", "val_rmse"]] > 0).all(axis=None)


def test_study_row_counts_match_reference_sql(results, odd_dir):
    pdf = results[training.end_to_end_study].set_index("data_type")
    counts = (
        run_sql(odd_dir, inputs_sql.SHOP_EXAMPLES).to_pandas()["split"].value_counts()
    )
    assert pdf["n_train"].to_dict() == {
        "real_only": counts["train"],
        "augmented": 2 * counts["train"],
    }
    assert set(pdf["n_test"]) == {counts["test"]}
    assert set(pdf["n_panel_rows"]) == {
        run_sql(odd_dir, inputs_sql.SHOP_PANEL).num_rows
    }


def test_only_valid_samples_are_drawn_and_scored(results, real, odd_dir):
    valid_ids = sorted(
        run_sql(odd_dir, inputs_sql.VALID_SAMPLES)["sample_id"].to_pylist()
    )
    assert sorted(results[synthetic.sample_synthetic]["sample_id"]) == valid_ids
    scores = results[synthetic.realism_score].groupby("origin")["score"]
    assert scores.count().to_dict() == {
        "real": len(real["train"]),
        "synthetic": len(valid_ids),
    }
    assert scores.mean()["real"] > scores.mean()["synthetic"]
