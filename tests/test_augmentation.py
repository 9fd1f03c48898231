"""Tests for exact-size sampling of synthetic examples and for combining them with real ones."""

from math import sqrt

import pytest

from shelfcast.operators import augmentation
from shelfcast.plans import synthetic as queries
from shelfcast.plans.inputs import Inputs
from tests.compare import assert_rows_equal
from tests.frames import collect_sorted_tuples


@pytest.fixture(scope="module")
def samples(spark, medium_dir):
    return Inputs(spark, medium_dir).samples().examples()


@pytest.mark.parametrize(
    ("ratio", "n_kept"), [(0, 0), (0.75, 4), (1, 6), (5, 30), (10, 30)]
)
def test_ratio_determines_sample_size(spark, ratio, n_kept):
    synthetic_df = spark.range(30).toDF("sample_id")
    quota = augmentation.synthetic_quota(6, ratio)
    assert augmentation.sample_synthetic(synthetic_df, quota).count() == n_kept


def test_samples_are_exact_size_deterministic_and_nested(spark):
    def sample_ids(n, n_partitions, seed=42):
        synthetic_df = spark.range(0, 60_000, numPartitions=n_partitions).toDF(
            "sample_id"
        )
        return set(
            augmentation.sample_synthetic(synthetic_df, n, seed).toPandas()["sample_id"]
        )

    large_sample = sample_ids(25_000, 3)
    assert len(large_sample) == 25_000
    assert large_sample == sample_ids(25_000, 7)
    assert sample_ids(100, 3) < large_sample
    assert not sample_ids(100, 3, seed=1) < large_sample


@pytest.mark.parametrize("n", [1, 120, 300, 301])
def test_find_nth_smallest_handles_clustered_and_duplicate_values(spark, n):
    values_df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 5, id * id - 9000) AS value"
    )
    sorted_values = [value for (value,) in collect_sorted_tuples(values_df)] + [None]
    assert (
        augmentation.find_nth_smallest(values_df, n, bits_per_pass=6)
        == sorted_values[n - 1]
    )


def test_sampling_is_uniform_and_preserves_rows(spark, medium_dir, examples, samples):
    sampled_df = queries.sample_synthetic(spark, medium_dir)
    assert sampled_df.exceptAll(samples).isEmpty()
    sample, population = (
        df.select("sample_id", "product_id").toPandas() for df in (sampled_df, samples)
    )
    assert len(sample) == examples.timeline.count("train") < len(population)
    tolerance = 2 / sqrt(len(sample))
    assert (
        abs((sample["sample_id"] < population["sample_id"].median()).mean() - 0.5)
        < tolerance
    )
    proportions = [
        pdf["product_id"].value_counts(True, dropna=False)
        for pdf in (sample, population)
    ]
    assert (proportions[0] - proportions[1]).abs().max() < tolerance


def test_synthetic_examples_are_added_only_to_train_split(
    spark, medium_dir, examples, samples
):
    augmented_df = queries.augment(spark, medium_dir)
    real_df = augmented_df.where("origin = 'real' AND sample_id IS NULL").drop(
        "origin", "sample_id"
    )
    synthetic_df = augmented_df.where("origin = 'synthetic' AND split = 'train'").drop(
        "origin", "split"
    )
    assert_rows_equal(real_df, examples.table())
    assert_rows_equal(synthetic_df, samples)


def test_default_ratio_doubles_train_split_and_missing_samples_add_no_rows(
    examples, samples
):
    real_df = examples.table()
    n_train = examples.timeline.count("train")
    assert augmentation.augment(real_df, samples).count() == real_df.count() + n_train
    assert augmentation.augment(real_df, None).count() == real_df.count()
    with pytest.raises(ValueError, match="negative"):
        augmentation.augment(real_df, samples, ratio=-1, n_train=n_train)
