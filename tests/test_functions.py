"""Test column expressions against hand-computed values."""

import datetime as dt
from math import inf, nan, sqrt
from statistics import NormalDist

import numpy as np
import pytest

from shelfcast.functions import aggregates, arrays, calendar, noise
from shelfcast.functions.metrics import ErrorMetrics
from shelfcast.plans import examples
from tests.compare import assert_rows_equal
from tests.frames import make_df


def test_metrics_match_hand_computed_values(spark):
    ddl = "prediction array<double>, target_sales array<double>"
    scored_df = make_df(
        spark, ddl, [([0.0, 0.5], [0.0, 1.0]), ([1.0, 0.25], [0.5, 0.5])]
    )
    metrics = ErrorMetrics(horizon=2)
    row = scored_df.agg(
        *metrics.named(), *map(metrics.pinball_loss, (0.1, 0.5, 0.9))
    ).first()
    expected = (
        0.3125,
        0.140625,
        0.375,
        49.999999,
        49.999999,
        62.5,
        0.13125,
        0.15625,
        0.18125,
    )
    assert tuple(row) == pytest.approx(expected, abs=1e-6)


def test_mape_is_large_but_finite_for_zero_target(spark):
    scored_df = make_df(spark, "p double, y double", [(0.1, 0.0)])
    assert scored_df.agg(ErrorMetrics("p", "y", horizon=None).mape()).first()[
        0
    ] == pytest.approx(1e9)


def test_pinball_loss_rejects_out_of_range_quantile():
    with pytest.raises(ValueError, match="quantile"):
        ErrorMetrics().pinball_loss(1.5)


def test_calendar_features_flag_holidays_and_weekends(spark):
    expected = {
        "2018-01-01": (0, 0, 1),
        "2018-01-06": (5, 1, 0),
        "2018-11-16": (4, 0, 0),
        "2018-11-23": (4, 0, 1),
        "2018-11-30": (4, 0, 1),
        "2018-12-25": (1, 0, 1),
        "2019-11-22": (4, 0, 0),
    }
    dates_df = make_df(
        spark, "date date", [(dt.date.fromisoformat(text),) for text in expected]
    )
    rows = dates_df.withColumns(calendar.calendar_features("date")).collect()
    assert {
        str(r.date): (r.day_of_week, r.is_weekend, r.is_holiday) for r in rows
    } == expected


@pytest.mark.parametrize("kind", ["float", "double"])
def test_is_complete_requires_exact_length_and_finite_values(spark, kind):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    df = make_df(
        spark, f"a array<{kind}>", [(values,) for values in [[-3e38, 3e38], *invalid]]
    )
    flags = [row[0] for row in df.select(arrays.is_complete("a", 2)).collect()]
    assert flags == [True] + [False] * len(invalid)


@pytest.mark.parametrize("length", [1, 30, 90])
def test_array_mean_supports_any_length(spark, length):
    df = make_df(spark, "a array<double>", [(list(range(length)),)])
    assert df.select(arrays.array_mean("a", length)).first()[0] == (length - 1) / 2


def test_clamping_preserves_nulls_and_has_no_upper_bound(spark):
    df = make_df(spark, "a array<double>", [([-1.0, None, 7.0],)])
    assert df.select(arrays.clamp_nonnegative("a", 3)).first()[0] == [0.0, None, 7.0]


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "0.1D AS flat", "double(id) AS rising"
    )
    row = df.agg(
        aggregates.sample_std("flat"),
        aggregates.correlation("flat", "rising"),
        aggregates.slope("flat", "rising"),
        aggregates.slope("rising", "flat"),
    ).first()
    assert tuple(row) == (0.0, None, None, 0.0)


def test_keyed_noise_matches_expected_distributions(spark, medium_dir):
    noise_pdf = examples.keyed_noise(spark, medium_dir).toPandas()
    tolerance = 1 / sqrt(len(noise_pdf))
    uniform = noise_pdf["uniform_value"]
    normal = noise_pdf["normal_value"]
    quantiles = np.arange(len(noise_pdf)) / len(noise_pdf)
    assert 0 < uniform.min() and uniform.max() < 1
    assert np.abs(np.sort(uniform) - quantiles).max() < 2 * tolerance
    assert (
        np.abs(np.sort(normal.map(NormalDist().cdf)) - quantiles).max() < 2 * tolerance
    )
    assert abs(normal.var() - 1) < 5 * tolerance
    streams = noise_pdf.pivot(index=["product_id", "date"], columns="draw")
    assert np.abs(streams.corr().to_numpy() - np.eye(10)).max() < 9 * tolerance


def test_keyed_noise_depends_on_seed_but_not_on_partitioning(spark):
    def make_noise_df(n_partitions, seed):
        keys_df = spark.range(0, 200, numPartitions=n_partitions)
        return keys_df.withColumn("value", noise.keyed_normal(["id"], seed))

    assert_rows_equal(make_noise_df(1, 42), make_noise_df(7, 42))
    assert make_noise_df(1, 42).intersect(make_noise_df(1, 43)).isEmpty()
