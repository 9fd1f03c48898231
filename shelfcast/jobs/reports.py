"""Summarize completed runs as tables, CSV records and JSON documents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.layout import OutputLayout
from shelfcast.operators import profiles
from shelfcast.operators.panel import series_spans
from shelfcast.operators.results import experiment_reports, latest_results, study_report
from shelfcast.operators.run_logs import metric_curves, run_summary
from shelfcast.runtime import materialize, create_summary_df
from shelfcast.sources import files
from shelfcast.sources.metric_logs import read_metric_log
from shelfcast.sources.panels import read_panel
from shelfcast.sources.parquet import read_parquet, write_parquet
from shelfcast.sources.results import (
    read_reports,
    read_run_results,
    write_reports,
    write_run_results,
)
from shelfcast.sources.schemas import (
    METRIC_LOG,
    RECORDED_RESULTS,
    RECORDED_RUNS,
    RUN_RESULTS,
)

logger = logging.getLogger(__name__)


def summarize_runs(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Return one summary row per logged run and write each run's loss curves for plotting.

    Missing or empty logs produce a warning and an empty result.
    """
    if files.exists(spark, log_path):
        metric_log = read_metric_log(spark, log_path)
    else:
        metric_log = create_summary_df(spark, [], METRIC_LOG.ddl)
    if metric_log.isEmpty():
        logger.warning("No training logs found in %s", log_path)
    curves = metric_curves(metric_log, ("d_loss", "g_loss"))
    write_parquet(curves, OutputLayout(output_dir).table("loss_curves"))
    return run_summary(metric_log)


def upsert_results(records: DataFrame, results_dir: str) -> DataFrame:
    """Upsert result records into the CSV store and return its full contents.

    The store keeps the latest record per experiment and data type, so a rerun replaces only its
    own record. Only the data types present in ``records`` are rewritten.
    """
    spark = records.sparkSession
    latest = latest_results(RUN_RESULTS.conform(records))
    if files.exists(spark, results_dir):
        changed_types = latest.selectExpr("data_type AS changed").distinct()
        existing = read_run_results(spark, results_dir)
        existing = existing.join(
            changed_types, F.expr("data_type <=> changed"), "left_semi"
        )
        merged = latest_results(latest.unionByName(existing))
        # Materialize first because Spark cannot overwrite files it is still reading.
        latest = materialize(merged, "results")
    write_run_results(latest, results_dir)
    return read_run_results(spark, results_dir)


def export_reports(
    runs: DataFrame,
    output_dir: str,
    metric_log: DataFrame | None = None,
    results: DataFrame | None = None,
    panel_profile: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the export with one JSON document per experiment and return the documents."""
    path = OutputLayout(output_dir).reports
    write_reports(experiment_reports(runs, metric_log, results, panel_profile), path)
    return read_reports(runs.sparkSession, path)


def report_studies(
    spark: SparkSession, output_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Return a report with one row per training run recorded in ``output_dir``.

    Also exports a JSON document for each experiment. The dataset profile is computed from
    ``panel_path``, which defaults to the panel in ``output_dir``.
    """
    layout = OutputLayout(output_dir)
    runs, results = (
        read_parquet(spark, layout.table(schema.name), schema)
        for schema in (RECORDED_RUNS, RECORDED_RESULTS)
    )
    metric_log = materialize(read_metric_log(spark, output_dir, "metrics-*.csv"), "log")
    spans = series_spans(read_panel(spark, panel_path or layout.panel))
    profile = materialize(profiles.panel_profile(spans), "profile")
    export_reports(runs, output_dir, metric_log, results, profile)
    return study_report(runs, metric_log, results, profile)
