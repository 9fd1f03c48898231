"""Tests that backtests use only the data available at each forecast origin."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from shelfcast.jobs.backtest import backtest_forecaster
from shelfcast.models.forecaster import ForecasterSettings
from shelfcast.plans import training, training_sql
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import materialize
from shelfcast.settings import PRODUCT_DATE_KEYS, WindowSpec
from tests.compare import assert_rows_equal, column_to_matrix, run_sql
from tests.frames import make_daily_df, day, collect_sorted_tuples


@pytest.fixture(scope="module")
def panel(spark, medium_dir):
    return materialize(Inputs(spark, medium_dir).custom_panel(), "panel")


@pytest.fixture(scope="module")
def monthly(panel, tmp_path_factory):
    return backtest_forecaster(
        panel, str(tmp_path_factory.mktemp("backtest")), every_days=35
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_origins_scales_and_units_match_reference_sql(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    forecasts = training.backtest_forecaster(spark, input_dir).toArrow()
    expected = run_sql(input_dir, training_sql.UNITS_AROUND_ORIGINS)
    assert_rows_equal(forecasts.drop_columns("prediction_units"), expected)
    predicted = column_to_matrix(forecasts, "prediction_units")
    actual = column_to_matrix(forecasts, "actual_units")
    assert np.all(predicted.T >= column_to_matrix(forecasts, "sales_min"))
    assert (
        abs(predicted - actual).mean()
        < abs(column_to_matrix(forecasts, "naive_units") - actual).mean()
    )


def test_forecast_matches_direct_fit_on_data_before_origin(panel, monthly):
    origin, *_ = metrics_row = collect_sorted_tuples(monthly.errors)[1]
    history_pdf = (
        panel.where(F.col("date") < origin).orderBy(*PRODUCT_DATE_KEYS).toPandas()
    )
    history = {
        product_id: sales.to_numpy()
        for product_id, sales in history_pdf.groupby("product_id")["daily_sales"]
    }
    scaled = {
        product_id: (x - x.min()) / (np.ptp(x) or 1)
        for product_id, x in history.items()
    }
    windows = np.vstack(
        [sliding_window_view(x, 37) for x in scaled.values() if len(x) >= 37]
    )
    means = windows.mean(axis=0)
    covariances = np.cov(windows.T, bias=True)
    weights = np.linalg.solve(
        covariances[:30, :30] + 1e-3 * np.eye(30), covariances[:30, 30:]
    )

    rows = monthly.forecasts.where(F.col("date") == origin).toArrow()
    for product_id, predicted in zip(
        rows["product_id"].to_pylist(), column_to_matrix(rows, "prediction_units")
    ):
        scaled_pred = np.maximum(
            (scaled[product_id][-30:] - means[:30]) @ weights + means[30:], 0
        )
        assert predicted == pytest.approx(
            history[product_id].min() + scaled_pred * np.ptp(history[product_id]),
            abs=1e-7,
        )
    actual = column_to_matrix(rows, "actual_units")
    errors = [
        abs(column_to_matrix(rows, column) - actual)
        for column in ("prediction_units", "naive_units")
    ]
    expected_metrics = [
        np.mean(error**power) ** (1 / power) for error in errors for power in (1, 2)
    ]
    assert metrics_row[1:] == pytest.approx(
        (len(windows), rows.num_rows, *expected_metrics)
    )


def test_future_sales_do_not_leak_into_earlier_forecasts(panel, monthly, tmp_path):
    origin = collect_sorted_tuples(monthly.errors)[1][0]
    perturbed_sales = F.col("daily_sales") + F.when(
        F.col("date") >= origin, 500
    ).otherwise(0)
    perturbed_df = panel.withColumn("daily_sales", perturbed_sales)
    perturbed_run = backtest_forecaster(perturbed_df, str(tmp_path), every_days=35)
    before_df, after_df = (
        run.forecasts.drop("actual_units") for run in (monthly, perturbed_run)
    )
    assert_rows_equal(
        *(df.where(F.col("date") <= origin) for df in (before_df, after_df))
    )
    assert (
        after_df.where(F.col("date") > origin).agg(F.min("sales_max")).first()[0] >= 500
    )


def test_supports_custom_forecaster_and_window_and_skips_incomplete_windows(
    spark, tmp_path
):
    sales_df = make_daily_df(
        spark, {"a": {offset: offset % 4 + 1 for offset in range(0, 21, 2)}}
    )
    spec = WindowSpec(3, 2, 0.2, 0.4)
    tree_settings = ForecasterSettings("trees", n_trees=1, max_depth=1)
    result = backtest_forecaster(
        sales_df, str(tmp_path), spec, tree_settings, every_days=10
    )
    assert collect_sorted_tuples(result.forecasts.drop("prediction_units")) == [
        ("a", day(14), 10, 0, 3, [3, 0], [0, 1])
    ]
