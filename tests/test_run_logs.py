"""Tests for training run reports, using logs small enough to verify by hand."""

import datetime as dt
from math import nan

from shelfcast.operators import results, run_logs
from shelfcast.sources import schemas
from tests.frames import make_table_df, collect_sorted_tuples


def make_timestamp(seconds):
    return dt.datetime(2019, 7, 1) + dt.timedelta(seconds=seconds)


def test_run_status_uses_last_log_record_not_highest_step(spark):
    log_rows = [
        (1, 7, make_timestamp(0), 0, 10, 1.5, -2.0, 0.04),
        (2, 7, make_timestamp(9), 1, 20, -3.0, -1.5, 0.02),
        (3, 7, make_timestamp(5), 0, 12, 0.5, None, 0.03),
        (4, 7, make_timestamp(6), None, 13, nan, None, nan),
    ]
    columns = "log_seq run_id logged_at epoch step d_loss g_loss val_mae"
    status_df = run_logs.run_status(
        make_table_df(spark, schemas.METRIC_LOG, columns, log_rows)
    )
    assert collect_sorted_tuples(status_df) == [
        (7, 4, make_timestamp(9), 0, 13, 0.5, -1.5, 0.03, 0.02, 2)
    ]


def test_failure_patterns_classify_each_metric_trend(spark):
    final_metrics = {
        1: (5, -2, 0.03),
        2: (1.1, -0.5, 0.04),
        3: (1, -0.5, 0.04),
        4: (0, -1, 0.04),
    }
    log_rows = [(run, run, 0, 0.0, -2.0, 0.03) for run in range(1, 6)]
    log_rows += [(10 + run, run, 3, *values) for run, values in final_metrics.items()]
    columns = "log_seq run_id epoch d_loss g_loss val_mae"
    log_df = make_table_df(spark, schemas.METRIC_LOG, columns, log_rows)
    run_rows = [(run, "GAN") for run in range(1, 7)] + [(7, "LSTM")]
    runs_df = make_table_df(spark, schemas.TRAINING_RUNS, "run_id model", run_rows)
    assert collect_sorted_tuples(run_logs.failure_patterns(log_df, runs_df)) == [
        (1, 2, 0, 3, "normal"),
        (2, 2, 0, 3, "unstable"),
        (3, 2, 0, 3, "collapsed"),
        (4, 2, 0, 3, "worsening"),
        (5, 1, 0, 0, "unknown"),
        (6, 0, None, None, "unknown"),
    ]


def test_throughput_excludes_validation_records_and_resume_gaps(spark):
    events = [(1, 0, 0), (1, 100, 10), (1, 100, 50), (1, 40, 900), (1, 140, 930)]
    events += [(2, 0, 0), (2, 50, 10)]
    log_rows = [
        (n, run, step, make_timestamp(seconds))
        for n, (run, step, seconds) in enumerate(events)
    ]
    log_df = make_table_df(
        spark, schemas.METRIC_LOG, "log_seq run_id step logged_at", log_rows
    )
    run_rows = [(1, "GAN", 64), (2, "GAN", 64)]
    runs_df = make_table_df(
        spark, schemas.TRAINING_RUNS, "run_id model batch_size", run_rows
    )
    assert collect_sorted_tuples(run_logs.training_throughput(log_df, runs_df)) == [
        ("GAN", 64, 2, 250, 50.0, 5.0)
    ]


def test_compare_runs_uses_latest_record_and_falls_back_to_validation_mae(spark):
    records = [
        (1, 1, "real_only", make_timestamp(0), 0.5, 1.0, None),
        (2, 1, "augmented", make_timestamp(9), 0.375, 1.25, None),
        (3, 1, "augmented", make_timestamp(1), 0.125, 0.25, None),
        (4, 2, "real_only", make_timestamp(0), nan, None, 0.25),
        (5, 2, "augmented", make_timestamp(0), 0.25, 0.5, 0.125),
        (6, 3, "real_only", make_timestamp(0), 0.5, 1.0, None),
    ]
    columns = "run_id experiment_id data_type written_at test_mae test_rmse val_mae"
    comparison_df = results.compare_runs(
        make_table_df(spark, schemas.RUN_RESULTS, columns, records)
    )
    assert collect_sorted_tuples(comparison_df) == [
        (1, 0.5, 1.0, 0.375, 1.25, 25.0, -25.0, "augmented", True),
        (2, 0.25, 0.0, 0.25, 0.5, 0.0, 0.0, "real_only", False),
    ]
