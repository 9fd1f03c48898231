"""Streaming results match batch results despite out-of-order data and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfcast.operators.evaluation import (
    HEADLINE_METRICS,
    error_metrics,
    filter_valid_outputs,
)
from shelfcast.operators.run_logs import run_status
from shelfcast.plans import panel_steps_sql, scoring_sql
from shelfcast.plans.inputs import Inputs
from shelfcast.sources import schemas
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.streaming import runs, sales
from shelfcast.streaming.runner import read_file_stream
from tests.compare import assert_rows_equal, run_sql


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def replay(spark, inputs, tmp_path, monkeypatch):
    """Stream a table in three batches, failing the second between a write and its commit."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(self, *args, **kwargs):
        original_upsert(self, *args, **kwargs)
        if self.path.startswith(str(tmp_path)):
            raise InterruptedError("stopped before the commit")

    def replay_table(table, start_query, *static_tables):
        df = inputs.read(table)
        source_dir = str(tmp_path / "arrivals")

        def ingest_batch(batch_id):
            batch_df = df.filter(F.monotonically_increasing_id() % 3 == batch_id)
            batch_df.write.parquet(source_dir, "append")
            stream_df = read_file_stream(spark, source_dir, table)
            return start_query(
                stream_df, *map(inputs.read, static_tables), str(tmp_path / "output")
            ).wait()

        ingest_batch(0)
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            ingest_batch(1)
        return ingest_batch(2)

    return replay_table


def test_daily_sales(replay, odd_dir):
    result_df = replay(schemas.ORDERS, sales.track_daily_sales, schemas.ITEMS)
    assert_rows_equal(result_df, run_sql(odd_dir, panel_steps_sql.DAILY_SALES))


def test_daily_ratings(replay, odd_dir):
    result_df = replay(
        schemas.REVIEWS, sales.track_daily_ratings, schemas.ORDERS, schemas.ITEMS
    )
    assert_rows_equal(result_df, run_sql(odd_dir, panel_steps_sql.DAILY_RATINGS))


def test_latest_history(replay, odd_dir):
    result_df = replay(schemas.CUSTOM_PANEL, sales.track_latest_history)
    assert_rows_equal(result_df, run_sql(odd_dir, scoring_sql.LATEST_HISTORIES))


def test_forecast_metrics_count_each_output_once(replay, inputs):
    result_df = replay(schemas.MODEL_OUTPUTS, runs.track_forecast_metrics)
    deduplicated_df = inputs.read(schemas.MODEL_OUTPUTS).dropDuplicates(["output_id"])
    expected_df = error_metrics(
        filter_valid_outputs(deduplicated_df), metrics=HEADLINE_METRICS
    )
    assert_rows_equal(
        result_df.filter("mae IS NOT NULL").drop("n_rejected"), expected_df
    )
    assert (
        result_df.selectExpr("sum(n_examples + n_rejected)").first()[0]
        == deduplicated_df.count()
    )


def test_redelivered_outputs_are_deduplicated_before_shuffle(spark, inputs, tmp_path):
    single_row_df = inputs.read(schemas.MODEL_OUTPUTS).limit(1)
    source_dir = str(tmp_path / "arrivals")
    single_row_df.withColumn(
        "copy", F.expr("explode(sequence(1, 50000))")
    ).write.parquet(source_dir)
    outputs_stream = read_file_stream(spark, source_dir, schemas.MODEL_OUTPUTS)
    live_metrics = runs.track_forecast_metrics(outputs_stream, str(tmp_path / "output"))
    assert live_metrics.wait().selectExpr("n_examples + n_rejected").first()[0] == 1
    state_operators = live_metrics.query.recentProgress[0].stateOperators
    n_shuffled_duplicates = sum(
        op.customMetrics.get("numDroppedDuplicateRows", 0) for op in state_operators
    )
    assert 0 < n_shuffled_duplicates < 50


def test_run_status(spark, replay, inputs, tmp_path):
    result_df = replay(schemas.METRIC_LOG, runs.track_run_status)
    assert_rows_equal(result_df, run_status(inputs.read(schemas.METRIC_LOG)))
    assert (
        "RocksDB" in (tmp_path / "output/run_status_checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
