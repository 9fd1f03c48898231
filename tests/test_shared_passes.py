"""Gradient-boosted models share passes over the data and match independently fitted models."""

from pyspark.ml.regression import GBTRegressor

from shelfcast.models import boosting, regression
from shelfcast.models.regression import DayRows, forecast_with_pipeline
from shelfcast.models.training_set import fetch_total
from shelfcast.settings import WindowSpec
from tests.test_nonlinear import make_quadratic_examples


def test_param_grid_takes_no_more_passes_than_longest_fit(spark, monkeypatch):
    calls = []

    def spy_fetch_total(*args):
        calls.append(args)
        return fetch_total(*args)

    def fit_and_count_passes(param_maps):
        calls.clear()
        models = [pipeline.stages[-2] for pipeline in day_rows.fit(gbt, param_maps)]
        return [model.toDebugString for model in models], len(calls)

    monkeypatch.setattr(boosting, "fetch_total", spy_fetch_total)
    gbt = GBTRegressor(maxIter=3, lossType="absolute")
    param_grid = [
        {gbt.maxDepth: depth, gbt.stepSize: step}
        for depth in (1, 2)
        for step in (0.05, 1.0)
    ]
    with DayRows(make_quadratic_examples(spark, 200), WindowSpec(1, 1)) as day_rows:
        grid_models, n_passes = fit_and_count_passes(param_grid)
        individual_fits = [
            fit_and_count_passes([param_map]) for param_map in param_grid
        ]
    assert grid_models == [model for (model,), _ in individual_fits]
    assert n_passes == max(n for _, n in individual_fits)


def test_trees_with_leaf_ids_beyond_byte_range_match_spark_ml(spark, monkeypatch):
    df = make_quadratic_examples(spark, 1001)
    gbt = GBTRegressor(maxIter=2, maxDepth=9, maxBins=256)
    with DayRows(df.filter("split = 'train'"), WindowSpec(1, 1)) as day_rows:
        (binned_model,) = day_rows.fit(gbt)
        monkeypatch.setattr(regression, "can_boost", lambda regressor: False)
        (spark_ml_model,) = day_rows.fit(gbt)
    assert binned_model.stages[-2].trees[0].depth == 9
    forecasts_df = forecast_with_pipeline(
        forecast_with_pipeline(df, binned_model, 1, "a"), spark_ml_model, 1, "b"
    )
    assert forecasts_df.filter("abs(a[0] - b[0]) > 1e-12").isEmpty()
