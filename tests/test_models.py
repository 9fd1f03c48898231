"""Distributed fits match local reference fits, and fitted models generalize to held-out data."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models import scoring, selection, training_set
from shelfcast.models.least_absolute import fit_least_absolute
from shelfcast.models.linear import with_intercept
from shelfcast.models.matrices import normal_matrix
from shelfcast.models.network import DenseNetwork
from shelfcast.models.realism import realism_score
from shelfcast.models.store import network_from_table, network_to_table
from shelfcast.models.training_set import TrainingSet
from shelfcast.operators.augmentation import union_with_origin
from shelfcast.plans import scoring as scoring_queries
from shelfcast.plans import synthetic as synthetic_queries
from shelfcast.plans import training
from shelfcast.plans.inputs import Inputs
from shelfcast.settings import CONDITION_ARRAY_COLS, WindowSpec
from shelfcast.sources import schemas
from tests.compare import column_to_matrix
from tests.frames import make_df


@pytest.fixture(scope="module")
def held(examples):
    """Return the condition and target matrices for each split."""
    tables = {
        split: examples.table(split).toArrow() for split in ("train", "val", "test")
    }
    return {
        split: (
            np.hstack([column_to_matrix(t, col) for col in CONDITION_ARRAY_COLS]),
            column_to_matrix(t, "target_sales"),
        )
        for split, t in tables.items()
    }


def numeric_gradient(loss_fn, parameters):
    gradient = []
    for i, value in enumerate(parameters.copy()):
        losses = []
        for step in (1e-6, -1e-6, 0):
            parameters[i] = value + step
            losses.append(loss_fn())
        gradient.append((losses[0] - losses[1]) / 2e-6)
    return gradient


def compute_ridge_errors(split_matrices, columns, penalty):
    """Return validation MAE and RMSE of a ridge fit, solved as augmented least squares."""
    (x, y), (val_x, val_y) = split_matrices["train"], split_matrices["val"]
    k = len(columns)
    design_matrix = np.vstack(
        [with_intercept(x[:, columns]), np.sqrt(penalty * len(x)) * np.eye(k, k + 1)]
    )
    weights = np.linalg.lstsq(design_matrix, np.vstack([y, np.zeros((k, 7))]))[0]
    errors = np.maximum(with_intercept(val_x[:, columns]) @ weights, 0) - val_y
    return pytest.approx(
        (np.abs(errors).mean(), np.sqrt(np.square(errors).mean())), rel=1e-9
    )


def compute_auc(scores):
    """Return the ROC AUC: the probability that a real week scores above a synthetic one."""
    is_real = scores["origin"] == "real"
    return (scores["score"].rank()[is_real].mean() - (is_real.sum() + 1) / 2) / (
        ~is_real
    ).sum()


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = DenseNetwork.random((4, 5, 3, 2), rng)
    inputs = rng.normal(size=(9, 4))
    network.parameters += rng.normal(0, 0.1, network.parameters.size)
    activations = network.activations(inputs)
    expected = numeric_gradient(
        lambda: np.sum(network.activations(inputs)[-1] ** 2), network.parameters
    )
    assert network.gradient(activations, 2 * activations[-1]) == pytest.approx(
        expected, abs=1e-6
    )


def test_network_output_is_independent_of_batch_size():
    rng = np.random.default_rng(0)
    network = DenseNetwork.random((30, 64, 7), rng, False)
    row = rng.random((1, 30))
    outputs = np.vstack([network(np.repeat(row, n, axis=0)) for n in (1, 2, 17, 1001)])
    assert len(np.unique(outputs, axis=0)) == 1


def test_network_table_round_trips_and_rejects_wrong_input_size_or_name(spark):
    network = DenseNetwork.random((30, 4, 7), np.random.default_rng(0))
    weights_df = network_to_table(spark, network, "mine").orderBy(F.desc("unit_no"))
    assert (
        network_from_table(weights_df, "mine", 30).to_document()
        == network.to_document()
    )
    with pytest.raises(ValueError, match="needs 28 weights"):
        network_from_table(weights_df, "mine", 28)
    with pytest.raises(ValueError, match="'other'"):
        network_from_table(weights_df, "other", 30)


def test_scoring_accepts_any_callable_and_validates_output_shape(examples):
    test_df = examples.table("test")
    scored_df = scoring.score_with_model(test_df, lambda histories: histories[:, -7:])
    assert scored_df.where("prediction != slice(sales_history, 24, 7)").count() == 0
    with pytest.raises(Exception, match="the model returned shape"):
        scoring.score_with_model(test_df, lambda histories: histories[:, -6:]).collect()


def test_scoring_rejects_ragged_inputs(spark):
    df = make_df(
        spark, "sales_history array<double>", [([1.0],), ([1.0, 2.0, 3.0],)]
    ).coalesce(1)
    with pytest.raises(Exception, match="arrays of one length"):
        scoring.score_with_model(df, lambda histories: histories, horizon=2).collect()


def test_samples_match_forward_pass_on_independent_standard_normal_noise(
    spark, medium_dir
):
    samples = scoring_queries.sample_with_model(spark, medium_dir).toArrow()
    noise = column_to_matrix(samples, "noise")
    assert (
        abs(noise.mean()) < 4 / noise.size**0.5
        and abs(noise.var() - 1) < 6 / noise.size**0.5
    )
    assert len(np.unique(noise)) == noise.size == 128 * samples.num_rows
    assert np.abs(np.corrcoef(noise.T) - np.eye(128)).max() < 5 / len(noise) ** 0.5

    weights_df = (
        Inputs(spark, medium_dir).read(schemas.MODEL_WEIGHTS).orderBy("unit_no")
    )
    activations = np.hstack([noise, column_to_matrix(samples, "conditions")])
    for layer_no in (1, 2):
        layer = weights_df.where(
            f"model_name = 'dense_sampler' AND layer_no = {layer_no}"
        ).toArrow()
        activations = np.maximum(
            activations @ column_to_matrix(layer, "weights").T
            + column_to_matrix(layer, "bias"),
            0,
        )
    assert column_to_matrix(samples, "generated") == pytest.approx(activations)


def test_sums_are_independent_of_tree_aggregation_depth(examples, held, monkeypatch):
    def sum_targets(train, val):
        return {"train": train.targets.sum(), "val": val.targets.sum()}

    expected = {
        split: pytest.approx(held[split][1].sum()) for split in ("train", "val")
    }
    monkeypatch.setattr(training_set, "_MIN_TASK_ROWS", 1)
    with TrainingSet(
        examples.table().repartition(9), ["sales_history"], examples.spec
    ) as data:
        assert data.total(sum_targets) == expected
        assert data.total(sum_targets, fan_in=2) == expected


@pytest.mark.parametrize(
    "history", [[1.0], [1.0, np.nan]], ids=["too short", "not finite"]
)
def test_training_set_rejects_invalid_examples(spark, history):
    ddl = "split string, sales_history array<double>, target_sales array<double>"
    df = make_df(spark, ddl, [("train", history, [1.0])])
    with pytest.raises(Exception, match="must give 3 finite values"):
        with TrainingSet(df, ["sales_history"], WindowSpec(2, 1)):
            pass


@pytest.mark.parametrize(
    "kind", ["outliers", "mostly zero", "constant input", "tiny", "exact"]
)
def test_least_absolute_fit_reaches_the_optimum(spark, kind):
    rng = np.random.default_rng(3)
    x = rng.random((40, 2)) * ([1, 0] if kind == "constant input" else 1)
    y = x @ [[0.5, -1], [2, 0]] + 0.1 * rng.standard_cauchy((40, 2)) * (kind != "exact")
    y *= {"mostly zero": rng.random((40, 2)) < 0.4, "tiny": 1e-3}.get(kind, 1)
    ddl = "split string, sales_history array<double>, target_sales array<double>"
    df = make_df(spark, ddl, zip(["train"] * 40, x.tolist(), y.tolist())).coalesce(2)
    with TrainingSet(df, ["sales_history"], WindowSpec(2, 2)) as data:
        coefficients, errors = fit_least_absolute(data)

    # Some optimal plane passes through three of the points, so trying all triples finds it.
    inputs = with_intercept(x)
    triples = np.array(list(combinations(range(40), 3)))
    optimal_mae = (
        np.abs(inputs @ (np.linalg.pinv(inputs[triples]) @ y[triples]) - y)
        .mean(1)
        .min(0)
    )
    assert errors == pytest.approx(np.abs(inputs @ coefficients - y).mean(0))
    assert (errors <= 1.005 * optimal_mae + 1e-7).all()


def test_fits_log_non_convergence_at_iteration_limit(examples, caplog):
    with TrainingSet(examples.table("train"), ["sales_history"], examples.spec) as data:
        fit_least_absolute(data, max_passes=1)
    label = F.expr("IF(target_sales[0] > 0, 'real', 'synthetic')")
    weeks_df = union_with_origin(examples.table("val"), None).withColumn(
        "origin", label
    )
    realism_score(weeks_df, max_iterations=1)
    assert (
        "not settled after 1" in caplog.text and "not converged after 1" in caplog.text
    )


def test_random_streams_are_standard_normal_and_reproducible():
    noise = normal_matrix(np.arange(-5000, 5000), 35)
    assert (
        np.abs(np.cov(noise.T) - np.eye(35)).max() < 0.06 and abs(noise.mean()) < 0.01
    )
    assert np.array_equal(normal_matrix(np.array([7]), 14), noise[5007:5008, :14])


def test_stored_coefficients_reproduce_reported_train_mae(spark, medium_dir, held):
    coefficients = (
        training.fit_least_absolute_forecaster(spark, medium_dir)
        .orderBy("step")
        .toArrow()
    )
    x, y = held["train"]
    errors = np.abs(
        x[:, :30] @ column_to_matrix(coefficients, "weights").T
        + column_to_matrix(coefficients, "bias")
        - y
    )
    assert column_to_matrix(coefficients, "train_mae") == pytest.approx(errors.mean(0))
    assert coefficients["n_train"].to_pylist() == [len(x)] * 7


def test_fitted_weights_can_be_loaded_for_scoring(spark, medium_dir, held):
    model = network_from_table(
        training.fit_forecaster(spark, medium_dir), "linear_forecaster", 30
    )
    x, y = held["test"]
    assert np.abs(model(x[:, :30]) - y).mean() < 0.9 * np.abs(x[:, 23:30] - y).mean()


def test_parameter_sweep_matches_direct_ridge_fits(spark, medium_dir, held):
    rows = training.parameter_sweep(spark, medium_dir).collect()
    assert len(rows) == 9
    for row in rows:
        columns = list(range(30 - row.history_days, 30))
        assert (row.val_mae, row.val_rmse) == compute_ridge_errors(
            held, columns, row.penalty
        )
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.val_mae)
    ]


def test_condition_ablation_matches_direct_ridge_fits(spark, medium_dir, held):
    columns = {
        "none": [],
        "history": [*range(30)],
        "history_temporal": [*range(38)],
        "history_reviews": [*range(30), 38, 39],
        "all": [*range(40)],
    }
    rows = training.condition_ablation(spark, medium_dir).collect()
    assert {row.variant: row.n_inputs for row in rows} == {
        k: len(v) for k, v in columns.items()
    }
    for row in rows:
        assert (row.val_mae, row.val_rmse) == compute_ridge_errors(
            held, columns[row.variant], 0.001
        )


def test_parameter_sweep_is_empty_without_validation_examples(examples):
    assert selection.parameter_sweep(examples.table("train", "test")).isEmpty()


def test_quantile_forecasts_beat_naive_and_constant_baselines(spark, medium_dir, held):
    def pinball_loss(forecast, target, q):
        return np.maximum(q * (target - forecast), (q - 1) * (target - forecast)).mean()

    forecasts = training.quantile_forecaster(spark, medium_dir).toPandas()
    x, y = held["test"]
    assert len(forecasts) == y.size
    assert (
        (0 <= forecasts["q10"])
        & (forecasts["q10"] <= forecasts["q50"])
        & (forecasts["q50"] <= forecasts["q90"])
    ).all()
    for q, name in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
        baseline_losses = (
            pinball_loss(x[:, 23:30], y, q),
            pinball_loss(np.quantile(held["train"][1], q), y, q),
        )
        assert pinball_loss(forecasts[name], forecasts["target"], q) < min(
            baseline_losses
        )


def test_realism_scores_separate_real_from_synthetic_on_unseen_products(
    spark, medium_dir
):
    scores = synthetic_queries.realism_score(spark, medium_dir).toPandas()
    folds = scores.groupby("product_id", dropna=False)["fold"]
    assert len(scores) == Inputs(spark, medium_dir).weeks().count()
    assert (folds.nunique() == 1).all() and 0.4 < folds.first().mean() < 0.6
    assert all(compute_auc(fold) > 0.9 for _, fold in scores.groupby("fold"))


def test_realism_auc_is_at_chance_level_for_random_labels(examples):
    weeks_df = union_with_origin(examples.table("train"), None)
    label = F.expr("IF(xxhash64(product_id, date) > 0, 'real', 'synthetic')")
    scores = realism_score(weeks_df.withColumn("origin", label)).toPandas()
    assert compute_auc(scores) == pytest.approx(0.5, abs=0.04)
