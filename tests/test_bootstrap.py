"""Tests for residual pools: size limits, fallback for sparse strata and sample distributions."""

import re
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.models import bootstrap
from shelfcast.models.bootstrap import BootstrapSettings, ResidualPools
from shelfcast.models.generator import Generator, fit_bootstrap
from shelfcast.runtime import materialize
from shelfcast.settings import DEFAULT_WINDOW
from tests.compare import assert_rows_equal, column_to_matrix
from tests.frames import session_settings, collect_sorted_tuples

SMALL_POOL_SETTINGS = BootstrapSettings(pool_size=8, n_levels=4, min_examples=5)


def make_constant_examples(spark, start, stop, level, weekday=0):
    """Build examples with a constant sales history and the row ID as every day's target."""
    return spark.range(start, stop).selectExpr(
        "string(id) AS product_id",
        "DATE'2018-01-01' AS date",
        f"array_repeat({level}D, 30) AS sales_history",
        f"transform(sequence(0, 7), i -> double(i = {weekday})) AS temporal_features",
        "array(0D, 0D) AS review_features",
        "array_repeat(double(id), 7) AS target_sales",
    )


@pytest.fixture(scope="module")
def saved(examples, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("bootstrap")
    fit_bootstrap(examples.table(), str(model_dir))
    return model_dir


def test_samples_match_mean_std_and_sparsity_of_real_data(spark, examples, saved):
    generator = Generator.load(spark, str(saved))
    for split, tolerance in (("train", 0.03), ("val", 0.2)):
        samples = (
            generator.draw(examples.table(split), 5)
            .orderBy("product_id", "date")
            .toArrow()
        )
        fake = column_to_matrix(samples, "generated")
        real = column_to_matrix(samples, "target_sales")
        assert fake.min() == 0
        for statistic in (np.mean, np.std, np.count_nonzero):
            assert statistic(fake) == pytest.approx(statistic(real), rel=tolerance)
        correlations = np.corrcoef(
            [
                column_to_matrix(samples, "sales_history").mean(1),
                fake.mean(1),
                real.mean(1),
            ]
        )
        assert correlations[0, 1] > 0.9 * correlations[0, 2]
        assert np.mean(np.ptp(fake.reshape(-1, 5, 7), axis=1).any(axis=1)) > 0.8


def test_sampling_plan_has_no_python_udf_or_shuffle(spark, examples, saved):
    sampled_df = Generator.load(spark, str(saved)).draw(
        materialize(examples.table("val"), "val"), 5
    )
    plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Python|Arrow|\bExchange|NestedLoop", plan)


def test_relocated_model_generates_same_samples_with_shuffle_join(
    spark, examples, saved, tmp_path, monkeypatch
):
    expected = (
        Generator.load(spark, str(saved)).draw(examples.table("val"), 2).toArrow()
    )
    Generator.load(spark, str(saved / "model.json")).save(spark, str(tmp_path / "copy"))
    shutil.copytree(tmp_path / "copy", tmp_path / "moved")
    monkeypatch.setattr(bootstrap, "_BROADCAST_WEEKS", 0)
    relocated_generator = Generator.load(spark, str(tmp_path / "moved"))
    assert_rows_equal(
        relocated_generator.draw(examples.table("val").repartition(5), 2), expected
    )


def test_skewed_stratum_averages_all_rows_but_shuffles_few(spark, monkeypatch):
    shuffle_record_counts = []

    def counting_materialize(df, label):
        if label == "pools":
            df.collect()
            node = df._jdf.queryExecution().executedPlan()
            while node.nodeName() != "Exchange":
                node = node.children().head()
            shuffle_record_counts.append(
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        return materialize(df, label)

    monkeypatch.setattr(bootstrap, "materialize", counting_materialize)
    unoptimized_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.optimizer.windowGroupLimitThreshold": -1,
    }
    with session_settings(spark, unoptimized_conf):
        pools = ResidualPools.fit(
            make_constant_examples(spark, 0, 50_001, 0),
            DEFAULT_WINDOW,
            SMALL_POOL_SETTINGS,
        )
    pool_sizes_df = pools.weeks.groupBy(
        "stratum", "n_examples", F.expr("mean_week[6] AS mean")
    ).count()
    assert collect_sorted_tuples(pool_sizes_df) == [
        (stratum, 50_001, 25_000, 8) for stratum in (0, 100, 110, 111)
    ]
    assert shuffle_record_counts[0] < 500


def test_sparse_and_unseen_strata_fall_back_to_coarser_strata(spark):
    train_df = make_constant_examples(spark, 0, 10, 0.01).union(
        make_constant_examples(spark, 100, 105, 1)
    )
    train_df = train_df.union(make_constant_examples(spark, 200, 202, 1, weekday=3))
    pools = ResidualPools.fit(train_df, DEFAULT_WINDOW, BootstrapSettings(99, 4, 5))

    def sampled_ids(level, weekday):
        sampled_df = pools.draw(
            make_constant_examples(spark, 0, 1, level, weekday), 300, seed=1
        )
        return set(column_to_matrix(sampled_df.toArrow(), "generated").round(9).ravel())

    assert sampled_ids(1, weekday=0) == sampled_ids(7, weekday=0) == {*range(100, 105)}
    assert sampled_ids(1, weekday=3) == {*range(100, 105), 200, 201}
    assert sampled_ids(0.3, weekday=0) == {*range(10), *range(100, 105), 200, 201}


def test_empty_training_set_generates_zeros(spark):
    examples_df = make_constant_examples(spark, 1, 3, 0.5)
    sampled_df = ResidualPools.fit(
        examples_df.limit(0), DEFAULT_WINDOW, SMALL_POOL_SETTINGS
    ).draw(examples_df, 2, seed=1)
    assert collect_sorted_tuples(sampled_df, "generated") == [([0.0] * 7,)] * 4
