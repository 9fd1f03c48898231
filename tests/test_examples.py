"""Test train/validation/test splits, sliding windows and batching."""

from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import batches, panel
from shelfcast.operators.examples import ExampleSet, latest_history
from shelfcast.operators.splits import Timeline
from shelfcast.plans import examples as queries
from shelfcast.settings import SPLITS, WindowSpec
from tests.compare import assert_rows_equal
from tests.frames import make_daily_df, day, make_df, collect_sorted_tuples


def timeline(spark, *spans):
    rows = [
        (str(index), day(first), day(last)) for index, (first, last) in enumerate(spans)
    ]
    return Timeline(
        make_df(spark, "product_id string, first_date date, last_date date", rows)
    )


@pytest.mark.parametrize(
    ("n_days", "days", "n_examples"),
    [
        (1, [0, 0, 1], [0, 0, 0]),
        (60, [42, 9, 9], [6, 0, 0]),
        (90, [62, 14, 14], [26, 0, 0]),
        (300, [210, 45, 45], [174, 9, 9]),
    ],
)
def test_split_sizes(spark, n_days, days, n_examples):
    profile = {
        row.split: row for row in timeline(spark, (0, n_days - 1)).profile().collect()
    }
    assert [profile[split].n_days for split in SPLITS] == days
    assert [profile[split].n_examples for split in SPLITS] == n_examples


def test_timeline_excludes_days_not_covered_by_any_series(spark):
    periods = timeline(spark, (0, 59), (10, 20), (500, 539)).periods
    assert (periods["train"].n_days, periods["train"].last_date) == (70, day(509))


@pytest.mark.parametrize(
    "spec", [WindowSpec(1, 1, 0.5, 0.25), WindowSpec(45, 14, 0.6, 0.4)]
)
def test_examples_match_reference_loop_for_any_window_spec(spark, spec):
    rng = np.random.default_rng(1)
    sales = {
        name: {int(d): int(rng.integers(1, 9)) for d in rng.choice(400, 90)}
        for name in "ab"
    }
    panel_df = panel.build_panel(make_daily_df(spark, sales))
    example_set = ExampleSet.from_panel(panel_df, spec)

    expected = {}
    panel_pdf = example_set.timeline.with_split(panel_df).toPandas().sort_values("date")
    for (product, split), series in panel_pdf.groupby(["product_id", "split"]):
        for cutoff in range(
            spec.history_window, len(series) - spec.forecast_horizon + 1
        ):
            history = series.iloc[cutoff - spec.history_window : cutoff]
            target = series.iloc[cutoff : cutoff + spec.forecast_horizon]
            expected[product, target["date"].iloc[0], split] = [
                *history["daily_sales_norm"],
                *history[["avg_rating_norm", "review_count_norm"]].mean(),
                *target["daily_sales_norm"],
            ]
    rows = example_set.table().collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert collect_sorted_tuples(example_set.timeline.example_keys()) == sorted(
        expected
    )
    for row in rows:
        values = row.sales_history + row.review_features + row.target_sales
        assert values == pytest.approx(expected[row[:3]])


def test_rejects_panel_with_duplicate_dates(spark):
    panel_df = panel.build_panel(make_daily_df(spark, {"twice": {0: 1, 99: 2}}))
    with pytest.raises(Exception, match="repeats a day of twice"):
        ExampleSet.from_panel(panel_df.union(panel_df)).table().collect()


def test_null_keys_and_missing_days_do_not_shift_windows(spark):
    panel_df = panel.build_panel(make_daily_df(spark, {"a": {0: 1, 33: 3, 99: 2}}))
    null_key_dfs = [
        panel_df.withColumn(name, F.lit(None)) for name in ("product_id", "date")
    ]
    dirty_df = (
        panel_df.where("daily_sales > 0").union(null_key_dfs[0]).union(null_key_dfs[1])
    )
    assert_rows_equal(
        ExampleSet.from_panel(dirty_df).table(), ExampleSet.from_panel(panel_df).table()
    )


def test_table_filters_by_split_name(examples):
    assert_rows_equal(examples.table("val"), examples.table().where("split = 'val'"))
    with pytest.raises(ValueError, match="unknown split 'validation'"):
        examples.table("validation")


@pytest.mark.parametrize(
    "settings", [(0, 7), (30, 0), (30, 7, 0.9, 0.2), (30, 7, -0.1, 0.2)]
)
def test_rejects_invalid_window_spec(settings):
    with pytest.raises(ValueError):
        WindowSpec(*settings)


def test_latest_history_zero_fills_missing_days(spark):
    daily_df = make_daily_df(spark, {"a": {0: 8, 7: 2, 9: 4}, "brief": {0: 1, 2: 1}})
    assert collect_sorted_tuples(latest_history(daily_df, 4, 5)) == [
        ("a", day(9), 0, 8, [0.0, 0.25, 0.0, 0.5])
    ]


def test_each_epoch_is_an_independent_permutation(spark, medium_dir, examples):
    shuffled_pdf = queries.shuffle_batches(spark, medium_dir).toPandas()
    n = examples.timeline.count("train")
    positions = shuffled_pdf.pivot(
        index=["product_id", "date"], columns="epoch", values="position"
    )
    assert (np.sort(positions, axis=0).T == np.arange(1, n + 1)).all()
    assert (shuffled_pdf["batch_id"] == (shuffled_pdf["position"] - 1) // 128).all()
    correlations = np.corrcoef([np.arange(n), *positions.sort_index().to_numpy().T])
    assert np.abs(correlations - np.eye(4)).max() < 4 / sqrt(n)


def test_shuffling_does_not_depend_on_row_order(examples):
    keys_df = examples.timeline.example_keys("val")
    reordered_df = keys_df.repartition(3)
    assert_rows_equal(
        batches.shuffle_batches(keys_df, 2), batches.shuffle_batches(reordered_df, 2)
    )


def test_quick_run_keeps_a_fraction_of_each_split(spark, medium_dir, examples):
    limited_pdf = (
        queries.limit_batches(spark, medium_dir).toPandas().sort_values("position")
    )
    for split, fraction in batches.QUICK_LIMITS.items():
        n_batches = -(-examples.timeline.count(split) // 32)
        positions = limited_pdf[limited_pdf["split"] == split]["position"]
        assert list(positions) == list(range(1, int(n_batches * fraction) * 32 + 1))
    val_keys = list(
        limited_pdf[limited_pdf["split"] == "val"][["product_id", "date"]].itertuples(
            False, None
        )
    )
    assert (
        val_keys
        == collect_sorted_tuples(examples.table("val"), "product_id", "date")[
            : len(val_keys)
        ]
    )
    assert not limited_pdf.duplicated(["product_id", "date"]).any()


def test_batch_limit_treats_int_as_count_and_float_as_fraction(spark):
    keys_df = timeline(spark, (0, 299)).example_keys()
    limited_df = batches.assign_batches(keys_df, 4, {"train": 1, "val": 1.0})
    assert collect_sorted_tuples(limited_df.groupBy("split").count()) == [
        ("test", 9),
        ("train", 4),
        ("val", 9),
    ]
    for limits in ({"train": 1.5}, {"train": -1}, {"holdout": 1}):
        with pytest.raises(ValueError):
            batches.assign_batches(keys_df, 4, limits)
