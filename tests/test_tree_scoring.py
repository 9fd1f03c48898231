"""Tree scoring runs in generated code and matches the Spark ML pipeline's predictions."""

import re

import pytest
from pyspark.ml.regression import GBTRegressor

from shelfcast.models import regression
from shelfcast.models.regression import (
    DayRows,
    build_forecast_features,
    forecast_with_pipeline,
)
from shelfcast.runtime import materialize
from shelfcast.settings import WindowSpec
from tests.frames import session_settings, collect_sorted_tuples
from tests.test_scale import JIT_LIMIT_BYTES, get_executed_plan


def make_periodic_examples(spark, window):
    df = spark.range(300, numPartitions=1).selectExpr(
        "string(id) AS product_id",
        "DATE'2018-01-01' AS date",
        "'train' AS split",
        f"transform(sequence(1, {window}), i -> greatest(sin(id * i), 0D)) AS sales_history",
        "transform(sequence(1, 7), i -> abs(cos(id * i))) AS target_sales",
    )
    return materialize(df, "waves")


@pytest.fixture(scope="module")
def fitted(spark):
    df = make_periodic_examples(spark, 30)
    with DayRows(df, WindowSpec()) as day_rows:
        return df, *day_rows.fit(GBTRegressor(maxIter=2, maxDepth=3))


def test_scoring_uses_codegen_and_matches_pipeline_transform(spark, fitted, capsys):
    df, pipeline = fitted
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scored_df = forecast_with_pipeline(df, pipeline, 7)
        scored_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert "lambdafunction" not in get_executed_plan(scored_df)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
    transformed_df = pipeline.transform(
        scored_df.selectExpr("*", "explode(sequence(1, 7)) AS step")
    )
    assert transformed_df.filter("forecast = prediction[step - 1]").count() == 7 * 300


@pytest.mark.parametrize("value", ["NULL", "'nan'"])
def test_scoring_rejects_history_with_null_or_nan(fitted, value):
    df, pipeline = fitted
    history_expr = (
        f"concat(array(double({value})), slice(sales_history, 2, 29)) AS sales_history"
    )
    invalid_df = materialize(df.selectExpr(history_expr), "damaged")
    with pytest.raises(Exception, match="not null or NaN"):
        forecast_with_pipeline(invalid_df, pipeline, 7).collect()


@pytest.mark.parametrize("window", [1, 9, 30])
def test_unrolled_features_exactly_match_loop_based_features(
    spark, monkeypatch, window
):
    df = make_periodic_examples(spark, window)
    spec = WindowSpec(window)
    unrolled_features = collect_sorted_tuples(build_forecast_features(df, spec))
    monkeypatch.setattr(regression, "_MAX_SPELLED_OUT_DAYS", 0)
    assert unrolled_features == collect_sorted_tuples(build_forecast_features(df, spec))
