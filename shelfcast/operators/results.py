"""Compare forecaster run results and build experiment reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import (
    finite_or_default,
    is_finite,
    percent_improvement,
)
from shelfcast.settings import AUGMENTED, REAL_ONLY
from shelfcast.sources.schemas import (
    COMPARISON_FIELDS,
    DATASET_STATS_FIELDS,
    EXPERIMENT_REPORT,
    VALIDATION_CURVES,
)

# Minimum MAE reduction, in percent, that justifies the cost of augmentation.
GOAL_PERCENT = 5.0

# Curves are sorted in chunks of at most 2**16 log lines.
_CHUNK_BITS = 16


def latest_results(results: DataFrame) -> DataFrame:
    """Return the latest record per experiment and data type, breaking ties by highest run ID."""
    recency_window = Window.partitionBy("experiment_id", "data_type").orderBy(
        F.desc("written_at"), F.desc("run_id")
    )
    ranked = results.withColumn("_rank", F.row_number().over(recency_window))
    return ranked.filter("_rank = 1").drop("_rank")


def compare_runs(results: DataFrame, goal_percent: float = GOAL_PERCENT) -> DataFrame:
    """Compute the percent error reduction from augmentation per experiment with both data types.

    A missing test MAE falls back to the validation MAE, and a missing RMSE defaults to 0.
    """
    errors = latest_results(results).withColumns(
        {
            "mae": F.coalesce(
                finite_or_default("test_mae"), finite_or_default("val_mae")
            ),
            "rmse": finite_or_default("test_rmse", otherwise=0),
        }
    )
    pivot_exprs = (
        F.expr(
            f"max(IF(data_type = '{data_type}', {metric}, NULL)) AS {variant}_{metric}"
        )
        for variant, data_type in (("baseline", REAL_ONLY), ("augmented", AUGMENTED))
        for metric in ("mae", "rmse")
    )
    rmse_improvement = F.when(
        F.expr("baseline_rmse > 0"),
        percent_improvement("baseline_rmse", "augmented_rmse"),
    )
    return (
        errors.groupBy("experiment_id")
        .agg(*pivot_exprs)
        .filter("baseline_rmse IS NOT NULL AND augmented_rmse IS NOT NULL")
        .withColumn(
            "mae_improvement", percent_improvement("baseline_mae", "augmented_mae")
        )
        .withColumn("rmse_improvement", rmse_improvement.otherwise(0.0))
        .selectExpr(
            "*",
            f"IF(mae_improvement > 0, '{AUGMENTED}', '{REAL_ONLY}') AS winner",
            f"(mae_improvement >= {float(goal_percent)!r}D) IS TRUE AS meets_goal",
        )
    )


def experiment_reports(
    runs: DataFrame,
    log: DataFrame | None = None,
    results: DataFrame | None = None,
    panel_profile: DataFrame | None = None,
) -> DataFrame:
    """Build one nested report per experiment. Sections whose input is None are null."""
    reports = (
        runs.select("experiment_id").distinct()
        if log is None
        else _collect_curves(runs, log)
    )
    if results is not None:
        comparison_struct = F.struct(*COMPARISON_FIELDS).alias("baseline_comparison")
        comparisons = compare_runs(results).select("experiment_id", comparison_struct)
        reports = reports.join(comparisons, "experiment_id", "left")
    if panel_profile is not None:
        stats = panel_profile.select(F.struct(*DATASET_STATS_FIELDS))
        reports = reports.withColumn("dataset_stats", stats.scalar())
    return EXPERIMENT_REPORT.conform(reports)


def study_report(
    runs: DataFrame, log: DataFrame, results: DataFrame, panel_profile: DataFrame
) -> DataFrame:
    """Return one row per run with its progress, error metrics and experiment-level improvements."""
    best_validation = F.min(F.when(is_finite("val_mae"), F.struct("val_mae", "epoch")))
    progress = log.groupBy("run_id").agg(
        F.expr("count(DISTINCT epoch) AS n_epochs"),
        F.expr("max(step) AS n_steps"),
        best_validation["epoch"].alias("best_epoch"),
        best_validation["val_mae"].alias("best_val_mae"),
    )
    improvements = compare_runs(results).select(
        "experiment_id", "mae_improvement", "rmse_improvement"
    )
    zero_baselines = results.groupBy("experiment_id").agg(
        F.expr("max_by(zero_rmse, written_at) AS zero_rmse")
    )
    return (
        runs.join(progress, "run_id", "left")
        .join(results.select("run_id", "test_mae", "test_rmse"), "run_id", "left")
        .join(
            zero_baselines.join(improvements, "experiment_id", "left"),
            "experiment_id",
            "left",
        )
        .withColumn(
            "panel",
            panel_profile.select(F.struct("num_products", "num_records")).scalar(),
        )
        .selectExpr(
            "coalesce(data_type, 'generator') AS role",
            *("run_id", "experiment_id", "n_train", *progress.columns[1:]),
            *(
                "test_mae",
                "test_rmse",
                *improvements.columns[1:],
                "panel.*",
                "zero_rmse",
            ),
        )
    )


def _collect_curves(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Collect finite ``(step, value)`` points per experiment and curve, in run and then log order.

    All of an experiment's points must end up in one row, so they are first filtered and sorted in
    bounded chunks. The final aggregation only concatenates the chunks in order.
    """
    sort_exprs, concat_exprs = [], []
    for curve in VALIDATION_CURVES:
        point = F.expr(f"struct(log_seq, struct(step, {curve} AS value) AS point)")
        points = F.collect_list(F.when(is_finite(curve), point))
        sort_exprs.append(F.sort_array(points)["point"].alias(curve))
        chunks_sql = (
            f"collect_list(IF(piece IS NULL, NULL, struct(run_id, piece, {curve})))"
        )
        concat_exprs.append(
            F.expr(f"flatten(sort_array({chunks_sql}).{curve}) AS {curve}")
        )

    sorted_chunks = (
        log.dropna(how="all", subset=list(VALIDATION_CURVES))
        .groupBy("run_id", F.shiftright("log_seq", _CHUNK_BITS).alias("piece"))
        .agg(*sort_exprs)
    )
    return (
        runs.select("experiment_id", "run_id")
        .join(sorted_chunks, "run_id", "left")
        .groupBy("experiment_id")
        .agg(F.struct(*concat_exprs).alias("validation_metrics"))
    )
