"""A packed sample file (one row per example) has the same draws as one with a row per draw."""

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import panels, study, synthesis
from shelfcast.jobs.layout import OutputLayout
from shelfcast.sources.synthetic import read_synthetic, write_synthetic
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def layout(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("study"))
    study.run_study(spark, odd_dir, output_dir, skip_forecasters=True)
    return OutputLayout(output_dir)


def test_study_stores_conditions_once_and_preserves_all_draws(spark, layout, tmp_path):
    examples = panels.load_examples(spark, layout.panel)
    path = str(tmp_path / "plain.parquet")
    unpacked = synthesis.generate_synthetic(examples, layout.generator, path)
    assert (
        5 * spark.read.parquet(layout.samples).count()
        == unpacked.report["n_synthetic"]
        > 0
    )
    packed_df, expected_df = (
        read_synthetic(spark, sample_path).examples()
        for sample_path in (layout.samples, path)
    )
    assert_rows_equal(packed_df, expected_df)


def test_malformed_draws_are_quarantined_without_dropping_valid_draws(
    spark, layout, tmp_path
):
    stored_df = spark.read.parquet(layout.samples)
    path = str(tmp_path / "damaged.parquet")
    corrupted_weeks = F.expr("concat(array(array(1D)), slice(synthetic_weeks, 2, 3))")
    write_synthetic(stored_df.withColumn("synthetic_weeks", corrupted_weeks), path)
    samples = read_synthetic(spark, path)
    assert samples.examples().count() == 3 * stored_df.count()
    assert {row.draw for row in samples.malformed().collect()} == {1, 5}
