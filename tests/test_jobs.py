"""End-to-end job tests covering outputs, reports and failure handling."""

import csv
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import (
    evaluation,
    forecasting,
    panels,
    refresh,
    reports,
    study,
    synthesis,
)
from shelfcast.jobs.layout import OutputLayout
from shelfcast.models.epochs import EarlyStopping
from shelfcast.operators import run_logs
from shelfcast.plans import inputs_sql, training
from shelfcast.plans.inputs import Inputs
from shelfcast.sources import schemas
from shelfcast.sources.headed_csv import write_csv
from shelfcast.sources.metric_logs import read_metric_log
from shelfcast.sources.panels import panel_exists, read_panel
from shelfcast.sources.raw import RAW_TABLES, read_raw_tables
from tests.compare import assert_rows_equal, column_to_matrix, run_sql
from tests.frames import day, make_table_df, collect_sorted_tuples

ONE_EPOCH_SETTINGS = study.StudySettings(stopping=EarlyStopping(max_epochs=1), draws=1)


def fail(*args, **kwargs):
    raise RuntimeError("stage failed")


def test_builds_panel_from_csv_exports_and_reports_stats(spark, odd_dir, tmp_path):
    raw = read_raw_tables(spark, odd_dir)
    for table, df in zip(RAW_TABLES.values(), raw):
        write_csv(df, str(tmp_path / f"{table.name}.csv"))
    panels.build_daily_panel(
        spark, str(tmp_path), str(tmp_path / "out"), min_history_days=1
    )
    result = panels.build_daily_panel(spark, str(tmp_path), str(tmp_path / "out"))

    expected = run_sql(odd_dir, inputs_sql.SHOP_PANEL)
    assert_rows_equal(read_panel(spark, result.path), expected)
    assert result.report == {
        "input_rows": {role: df.count() for role, df in raw._asdict().items()},
        "num_records": expected.num_rows,
        "num_products": len(expected["product_id"].unique()),
        "first_date": min(expected["date"].to_pylist()),
        "last_date": max(expected["date"].to_pylist()),
    }


def test_writes_nothing_when_an_export_is_missing(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_products"):
        panels.build_daily_panel(
            spark, odd_dir, str(tmp_path), file_names={"products": "no.csv"}
        )
    assert not any(tmp_path.iterdir())


def test_empty_inputs_produce_empty_panels(spark, empty_dir, tmp_path):
    built = panels.build_daily_panel(spark, empty_dir, str(tmp_path))
    assert (
        set(built.report["input_rows"].values()) == {built.report["num_records"]} == {0}
    )
    source = Inputs(spark, empty_dir).path(schemas.CUSTOM_PANEL)
    imported = panels.import_custom_panel(spark, source, str(tmp_path))
    assert set(imported.report.values()) == {0, None}


def test_import_row_counts_reconcile(spark, odd_dir, tmp_path):
    source = Inputs(spark, odd_dir).path(schemas.CUSTOM_PANEL)
    report = panels.import_custom_panel(spark, source, str(tmp_path)).report
    removed_counts = [
        report[name] for name in ("dropped_rows", "replaced_rows", "short_series_rows")
    ]
    assert removed_counts == [5, 600, 59]
    assert (
        report["supplied_rows"] - sum(removed_counts) + report["filled_rows"]
        == report["num_records"]
    )


def test_minimal_panel_import_deduplicates_rows_and_rejects_conflicts(
    spark, odd_dir, tmp_path
):
    minimal_df = Inputs(spark, odd_dir).custom_days().drop("daily_revenue")
    source = str(tmp_path / "supplied")
    minimal_df.union(minimal_df).write.parquet(source)
    result = panels.import_custom_panel(spark, source, str(tmp_path))
    examples_df = panels.load_examples(spark, result.path).table()
    assert_rows_equal(examples_df, run_sql(odd_dir, inputs_sql.CUSTOM_EXAMPLES))

    conflict_df = minimal_df.where(
        F.expr("product_id = 'hot'") & (F.col("date") == day(40))
    )
    conflict_df.withColumn("daily_sales", F.col("daily_sales") + 1).write.parquet(
        source, "append"
    )
    with pytest.raises(ValueError, match="'hot' has conflicting rows for 2018-02-10"):
        panels.import_custom_panel(spark, source, str(tmp_path))
    assert panel_exists(spark, result.path)


def test_incremental_refreshes_match_full_rebuild(
    spark, odd_dir, tmp_path, monkeypatch
):
    orders, items, reviews, _ = read_raw_tables(spark, odd_dir)
    is_early_order = F.expr("hash(order_id) > 0")
    is_early_review = F.expr("review_seq % 2 = 0")
    early_batch = orders.where(is_early_order), items, reviews.where(is_early_review)
    late_orders_batch = orders.where(~is_early_order), items, reviews.limit(0)
    late_reviews_batch = orders.limit(0), items, reviews.where(~is_early_review)
    out_dir = str(tmp_path)

    refresh.refresh_panel(*early_batch, out_dir)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(refresh, "complete_panel", fail)
        refresh.refresh_panel(*late_orders_batch, out_dir)
    after_failure_df = read_panel(spark, refresh.refreshed_panel_path(out_dir))
    assert_rows_equal(after_failure_df, panels.shop_panel(*early_batch))

    refresh.refresh_panel(*late_orders_batch, out_dir)
    expected = run_sql(odd_dir, inputs_sql.SHOP_PANEL)
    assert_rows_equal(refresh.refresh_panel(*late_reviews_batch, out_dir), expected)
    assert_rows_equal(refresh.refresh_panel(*early_batch, out_dir), expected)


def test_out_of_order_status_changes_match_full_rebuild(
    spark, odd_dir, tmp_path, monkeypatch
):
    changes_df = Inputs(spark, odd_dir).read(schemas.STATUS_CHANGES)
    out_dir = str(tmp_path)
    newer_df = changes_df.where("change_seq >= 150")
    older_df = changes_df.where("change_seq < 200")
    with pytest.raises(FileNotFoundError, match="no refreshed panel"):
        refresh.retract_orders(newer_df, out_dir)
    refresh.refresh_panel(*read_raw_tables(spark, odd_dir)[:3], out_dir)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(refresh, "complete_panel", fail)
        refresh.retract_orders(newer_df, out_dir)
    after_failure_df = read_panel(spark, refresh.refreshed_panel_path(out_dir))
    assert_rows_equal(after_failure_df, run_sql(odd_dir, inputs_sql.SHOP_PANEL))

    refresh.retract_orders(newer_df, out_dir)
    final_df = refresh.retract_orders(older_df, out_dir)
    assert_rows_equal(final_df, run_sql(odd_dir, inputs_sql.PANEL_AFTER_STATUS_CHANGES))
    assert final_df.where("product_id = 'sixty days'").isEmpty()


def test_malformed_samples_are_quarantined(spark, odd_dir, tmp_path):
    path = Inputs(spark, odd_dir).path(schemas.SYNTHETIC_SAMPLES)
    valid_df, rejects = synthesis.load_synthetic(spark, path, str(tmp_path / "rejects"))
    ids = collect_sorted_tuples(valid_df, "sample_id") + collect_sorted_tuples(
        rejects.rows, "sample_id"
    )
    assert sorted(ids) == collect_sorted_tuples(spark.read.parquet(path), "sample_id")
    assert rejects.report == {"n_malformed": rejects.rows.count()}


def test_sampling_raises_without_saved_generator(examples, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved generator"):
        synthesis.generate_synthetic(
            examples, str(tmp_path), OutputLayout(str(tmp_path)).samples
        )


def test_quick_experiment_draws_three_samples_per_example(spark, examples, tmp_path):
    out_dir = str(tmp_path)
    n = examples.timeline.count("train")
    comparison_df = study.run_augmentation_experiment(
        examples, out_dir, study.StudySettings(quick=True)
    )
    assert collect_sorted_tuples(comparison_df, "n_train") == [(n,), (2 * n,)]
    runs_df = spark.read.parquet(OutputLayout(out_dir).table("training_runs"))
    assert collect_sorted_tuples(runs_df, "n_train") == [(n,), (n,), (2 * n,)]
    counts_df = (
        spark.read.parquet(OutputLayout(out_dir).samples)
        .groupBy("product_id", "date")
        .count()
    )
    assert collect_sorted_tuples(counts_df, "count") == [(3,)] * n


@pytest.mark.parametrize(
    "query",
    [
        training.augmentation_experiment,
        training.end_to_end_study,
        training.best_seller_trial,
    ],
)
def test_studies_compare_two_forecasters_on_same_test_set(spark, medium_dir, query):
    augmented, real_only = query(spark, medium_dir).orderBy("data_type").collect()
    assert (augmented.data_type, real_only.data_type) == ("augmented", "real_only")
    assert augmented.n_train == 2 * real_only.n_train > 0
    assert augmented.n_test == real_only.n_test > 0
    assert max(augmented.test_rmse, real_only.test_rmse) < real_only.naive_rmse
    improvement = 100 * (1 - augmented.test_mae / real_only.test_mae)
    assert (augmented.mae_improvement, real_only.mae_improvement) == (
        pytest.approx(improvement),
        0,
    )


def test_study_reuses_panel_only_if_fully_written(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run(**options):
        return study.run_study(
            spark, odd_dir, str(tmp_path), skip_forecasters=True, **options
        )

    monkeypatch.setattr(study, "_synthesize", lambda *args: None)
    partial_panel_dir = Path(OutputLayout(str(tmp_path)).panel)
    partial_panel_dir.mkdir()
    with pytest.raises(FileNotFoundError, match="no panel is stored"):
        run(skip_preprocess=True)
    assert run().isEmpty() and panel_exists(spark, str(partial_panel_dir))
    assert not (tmp_path / "results").exists()

    monkeypatch.setattr(panels, "build_daily_panel", fail)
    run()
    with pytest.raises(RuntimeError):
        run(rebuild=True)
    with pytest.raises(FileNotFoundError, match="shop_reviews"):
        run(file_names={"reviews": "absent.csv"})
    run(file_names={"reviews": "absent.csv"}, skip_preprocess=True)


def test_shop_study_beats_zero_baseline_and_reports_runs(spark, medium_dir):
    augmented, generator, real = (
        training.study_report(spark, medium_dir).orderBy("role").collect()
    )
    assert max(augmented.test_rmse, real.test_rmse) <= 0.95 * generator.zero_rmse
    assert generator.n_train == real.n_train == augmented.n_train / 2
    assert (generator.test_mae, generator.test_rmse) == (None, None)
    improvement = 100 * (1 - augmented.test_mae / real.test_mae)
    assert generator.mae_improvement == pytest.approx(improvement)
    assert real.num_records == run_sql(medium_dir, inputs_sql.SHOP_PANEL).num_rows
    for run in (augmented, generator, real):
        assert (
            run.n_steps == run.n_epochs * np.ceil(run.n_train / 128)
            and run.best_val_mae > 0
        )


def test_each_study_appends_records_compatible_with_run_reports(
    spark, odd_dir, tmp_path
):
    settings = study.StudySettings(stopping=EarlyStopping(max_epochs=2), draws=1)
    out_dir = str(tmp_path)
    for _ in range(2):
        study.run_study(spark, odd_dir, out_dir, settings)
    report_pdf = reports.report_studies(spark, out_dir).toPandas()
    assert report_pdf["run_id"].nunique() == 6
    assert report_pdf.groupby("experiment_id")["n_epochs"].sum().tolist() == [5, 5]

    runs_df = Inputs(spark, out_dir).read(schemas.TRAINING_RUNS)
    log_df = read_metric_log(spark, out_dir)
    assert run_logs.best_epochs(log_df, runs_df).count() == 10
    throughput_pdf = run_logs.training_throughput(log_df, runs_df).toPandas()
    assert throughput_pdf["total_steps"].sum() == report_pdf["n_steps"].sum()
    documents_df = spark.read.json(OutputLayout(out_dir).reports)
    is_populated = (
        "baseline_comparison.augmented_mae > 0 AND dataset_stats.num_records > 0"
    )
    assert documents_df.where(is_populated).count() == 2


def test_saved_generator_and_forecaster_report_all_six_metrics(
    spark, odd_dir, tmp_path
):
    layout = OutputLayout(str(tmp_path))
    source = Inputs(spark, odd_dir).path(schemas.CUSTOM_PANEL)
    panels.import_custom_panel(spark, source, layout.root)
    examples = panels.load_examples(spark, layout.panel)
    synthesis.train_generator(examples, layout.root)
    forecasting.train_forecaster(examples, layout.root, settings=study.SHOP_FORECASTER)
    model_paths = {
        "generator": layout.generator,
        "forecaster": layout.forecaster("real_only"),
    }
    for kind, path in model_paths.items():
        scored = evaluation.evaluate_saved_model(spark, path, layout.panel, ["val"])
        table = scored.detailed().toArrow()
        predicted = column_to_matrix(table, "prediction")
        actual = column_to_matrix(table, "target_sales")
        abs_error = np.abs(predicted - actual)
        expected = {
            "n_examples": examples.timeline.count("val"),
            "mae": abs_error.mean(),
            "mse": np.mean(abs_error**2),
            "rmse": np.mean(abs_error**2) ** 0.5,
            "smape": 100 * np.mean(abs_error / ((predicted + actual) / 2 + 1e-8)),
            "mape": 100 * np.mean(abs_error / (actual + 1e-8)),
            "wape": 100 * abs_error.sum() / actual.sum(),
        }
        assert {name: table[name][0].as_py() for name in expected} == pytest.approx(
            expected
        )
        assert table["model_kind"].to_pylist() == [kind] * expected["n_examples"]


def test_trial_continues_after_forecaster_failure(
    spark, odd_dir, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr("shelfcast.jobs.forecasting.read_synthetic", fail)
    (row,) = study.run_best_seller_trial(
        spark, odd_dir, str(tmp_path), ONE_EPOCH_SETTINGS, 3
    ).collect()
    assert (row.data_type, row.n_products) == ("real_only", 3)
    assert "augmented forecaster failed" in caplog.text
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {
        "daily_panel.parquet",
        "daily_panel_small.parquet",
        "best_sellers",
    }
    with open(
        OutputLayout(str(tmp_path / "best_sellers")).result("real_only")
    ) as result_file:
        (record,) = csv.DictReader(result_file)
    assert (record["split"], float(record["test_mae"])) == ("test", row.test_mae)


def test_experiment_raises_on_forecaster_failure(examples, tmp_path, monkeypatch):
    monkeypatch.setattr(study, "train_forecaster", fail)
    with pytest.raises(RuntimeError):
        study.run_augmentation_experiment(examples, str(tmp_path), ONE_EPOCH_SETTINGS)


def test_summarize_runs_writes_loss_curves_and_handles_missing_logs(
    spark, odd_dir, tmp_path, caplog
):
    reports.summarize_runs(
        spark, Inputs(spark, odd_dir).path(schemas.METRIC_LOG), str(tmp_path)
    )
    curves_df = spark.read.parquet(str(tmp_path / "loss_curves.parquet"))
    assert collect_sorted_tuples(curves_df.select("metric").distinct()) == [
        ("d_loss",),
        ("g_loss",),
    ]
    (tmp_path / "unused").mkdir()
    for name in ("absent", "unused"):
        assert reports.summarize_runs(
            spark, str(tmp_path / name), str(tmp_path)
        ).isEmpty()
    assert caplog.text.count("No training logs found") == 2


def test_upsert_results_keeps_latest_run_per_key(spark, tmp_path):
    def upsert(*records):
        updates_df = make_table_df(
            spark, schemas.RUN_RESULTS, "experiment_id data_type run_id", records
        )
        merged_df = reports.upsert_results(updates_df, str(tmp_path / "results"))
        return collect_sorted_tuples(merged_df, "experiment_id", "data_type", "run_id")

    assert upsert() == []
    upsert((1, "real_only", 10), (1, "augmented", 11), (2, "augmented", 12))
    expected = [(1, "augmented", 13), (1, "real_only", 10), (2, "augmented", 12)]
    assert upsert((1, "augmented", 13)) == expected
    assert upsert((1, "augmented", 11)) == expected


def test_exports_nested_reports_with_null_sections_for_missing_inputs(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    runs_df = inputs.read(schemas.TRAINING_RUNS)
    reports.export_reports(runs_df, str(tmp_path))
    reports.export_reports(
        runs_df.where("run_id = 0"), str(tmp_path), inputs.read(schemas.METRIC_LOG)
    )
    part_files = tmp_path.glob("reports.json/*.json")
    lines = [line for path in part_files for line in path.read_text().splitlines()]
    (document,) = map(json.loads, lines)
    assert (document["baseline_comparison"], document["dataset_stats"]) == (None, None)
    assert set(document["validation_metrics"]["wasserstein_dist"][0]) == {
        "step",
        "value",
    }
