"""Tests that boosting on binned blocks reproduces Spark ML's trees without its row-object cache."""

import pytest
from pyspark.ml.regression import GBTRegressor

from shelfcast.models import regression
from shelfcast.models.boosting import BinnedRows, can_boost
from shelfcast.models.forecaster import (
    Forecaster,
    ForecasterSettings,
    build_gbt_regressor,
)
from shelfcast.models.grid import ForecasterGrid
from shelfcast.models.regression import DayRows, forecast_with_pipeline
from shelfcast.settings import WindowSpec
from tests.compare import column_to_matrix
from tests.test_nonlinear import make_quadratic_examples


@pytest.mark.parametrize(
    ("loss", "step_size", "splits"),
    [
        ("absolute", 0.05, ["train", "val"]),
        ("absolute", 1.0, ["train", "val"]),
        ("squared", 0.1, ["train"]),
    ],
)
def test_binned_boosting_matches_spark_ml(
    examples, monkeypatch, loss, step_size, splits
):
    settings = ForecasterSettings(
        "trees", n_trees=4, step_size=step_size, tree_loss=loss
    )
    with DayRows(examples.table(*splits), examples.spec) as day_rows:
        with monkeypatch.context() as patch:
            patch.setattr(GBTRegressor, "_fit", None)
            (binned_model,) = day_rows.fit(build_gbt_regressor(settings))
        monkeypatch.setattr(regression, "can_boost", lambda regressor: False)
        (spark_ml_model,) = day_rows.fit(build_gbt_regressor(settings))
    assert binned_model.stages[-2].treeWeights == spark_ml_model.stages[-2].treeWeights
    scored_df = forecast_with_pipeline(examples.table(), binned_model, 7, "binned")
    predictions = forecast_with_pipeline(
        scored_df, spark_ml_model, 7, "plain"
    ).toArrow()
    assert (
        abs(
            column_to_matrix(predictions, "binned")
            - column_to_matrix(predictions, "plain")
        ).max()
        < 1e-12
    )


def test_unsupported_params_fall_back_to_spark_ml(spark):
    assert can_boost(build_gbt_regressor(ForecasterSettings("trees")))
    for params in ({"subsamplingRate": 0.5}, {"weightCol": "weight"}, {"maxBins": 300}):
        assert not can_boost(GBTRegressor(**params))


def test_grid_search_bins_rows_once_and_saves_standard_models(
    spark, tmp_path, monkeypatch
):
    binning_calls = []

    def spy_binned_rows(*args):
        binning_calls.append(args)
        return BinnedRows(*args)

    monkeypatch.setattr(regression, "BinnedRows", spy_binned_rows)
    grid = ForecasterGrid("trees", GBTRegressor(maxIter=2), {"maxDepth": [1, 2]})
    _, depth_2_result = grid.fit(
        make_quadratic_examples(spark, 200), str(tmp_path / "grid"), WindowSpec(1, 1)
    )
    assert len(binning_calls) == 1
    depth_2_result.forecaster.save(spark, str(tmp_path / "saved"))
    model = Forecaster.load(spark, str(tmp_path / "saved")).pipeline.stages[-2]
    assert [tree.depth for tree in model.trees] == [2, 2]
    assert (
        model.toDebugString
        == depth_2_result.forecaster.pipeline.stages[-2].toDebugString
    )
