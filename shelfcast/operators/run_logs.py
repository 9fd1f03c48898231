"""Summaries and diagnostics of training runs, computed from their metric logs.

``log`` is a sparse, wide table ordered by ``log_seq``. A resumed run logs steps again, so "last"
always means last written, not highest step. Null and NaN are skipped; infinities are valid values
from a diverged run. Log lines are aggregated before any join to avoid skew from very long runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import latest, sample_std
from shelfcast.functions.numeric import is_finite, without_nan
from shelfcast.sources.schemas import LOGGED_METRICS, VALIDATION_CURVES

Ranges = Mapping[str, tuple[float, float]]

GENERATOR_MODEL = "GAN"
TUNED_PARAMETERS = ("lambda_gp", "n_critic", "hidden_dim")
# Inclusive metric ranges for a healthy generator run.
NORMAL_RANGES = {"d_loss": (-1.0, 1.0), "g_loss": (-3.0, -1.0), "val_mae": (0.01, 0.05)}

# Log segments are merged in buckets of 2**16 sequence numbers, then 2**40, then the whole run.
_MERGE_SPAN_EXPRS = ("shiftright(log_seq, 16)", "shiftright(log_seq, 40)", "0")


def filter_generator_runs(runs: DataFrame) -> DataFrame:
    """Keep the runs that trained a generator."""
    return runs.filter(f"model = '{GENERATOR_MODEL}'")


def is_abnormal(metric: str, ranges: Ranges = NORMAL_RANGES) -> Column:
    """Return whether a metric is outside its normal range, or null if it is null or NaN."""
    low, high = ranges[metric]
    return F.expr(
        f"nanvl({metric}, NULL) NOT BETWEEN {float(low)!r}D AND {float(high)!r}D"
    )


def metric_curves(log: DataFrame, metrics: Sequence[str] = LOGGED_METRICS) -> DataFrame:
    """Unpivot the log to long format, with one row per log line and reported metric."""
    points = log.unpivot(
        ["log_seq", "run_id", "epoch", "step"], list(metrics), "metric", "value"
    )
    valid_points = points.filter("value IS NOT NULL AND NOT isnan(value)")
    return valid_points.select("log_seq", "metric", "run_id", "epoch", "step", "value")


def run_summary(log: DataFrame) -> DataFrame:
    """Return each run's log size, last critic and generator losses, and lowest validation MAE."""
    return log.groupBy("run_id").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count(DISTINCT step) AS n_steps"),
        latest("d_loss", "log_seq").alias("final_d_loss"),
        latest("g_loss", "log_seq").alias("final_g_loss"),
        F.min(without_nan("val_mae")).alias("best_val_mae"),
    )


def run_status(log: DataFrame, ranges: Ranges = NORMAL_RANGES) -> DataFrame:
    """Return each run's progress, latest losses, best validation MAE and ``d_loss`` alert count."""
    status_cols = ("epoch", "step", "d_loss", "g_loss", "val_mae")
    return log.groupBy("run_id").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("max(logged_at) AS last_logged_at"),
        *(latest(name, "log_seq").alias(name) for name in status_cols),
        F.min(without_nan("val_mae")).alias("best_val_mae"),
        F.count_if(is_abnormal("d_loss", ranges)).alias("n_alerts"),
    )


def epoch_summary(log: DataFrame, metrics: Sequence[str] = LOGGED_METRICS) -> DataFrame:
    """Return the line count, highest step and last value of each metric per run and epoch."""
    return (
        log.filter("epoch IS NOT NULL")
        .groupBy("run_id", "epoch")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("max(step) AS last_step"),
            *(latest(metric, "log_seq").alias(metric) for metric in metrics),
        )
    )


def validation_table(
    log: DataFrame, metrics: Sequence[str] = VALIDATION_CURVES, max_points: int = 5
) -> DataFrame:
    """Align the first ``max_points`` values of each metric by position.

    Only runs that report every metric are included. Shorter series are padded with 0.
    """
    position = F.expr(
        "row_number() OVER (PARTITION BY run_id, metric ORDER BY log_seq)"
    )
    pivot_exprs = (
        F.expr(f"coalesce(max(IF(metric = '{m}', value, NULL)), 0) AS {m}")
        for m in metrics
    )
    return (
        metric_curves(log, metrics)
        .withColumn("position", position)
        .filter(f"position <= {int(max_points)}")
        .repartition("run_id")
        .groupBy("run_id", "position")
        .agg(F.expr("count(*) AS n_series"), *pivot_exprs)
        .withColumn("n_series", F.expr("max(n_series) OVER (PARTITION BY run_id)"))
        .filter(f"n_series = {len(metrics)}")
        .drop("n_series")
    )


def best_epochs(log: DataFrame, runs: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the best epochs of each given run, by ``g_loss`` for generators, else ``val_loss``."""
    rank = F.expr(
        "row_number() OVER (PARTITION BY run_id, monitor ORDER BY value, epoch)"
    )
    monitor_sql = f"IF(model = '{GENERATOR_MODEL}', 'g_loss', 'val_loss') AS monitor"
    return (
        epoch_summary(log, ("g_loss", "val_loss"))
        .unpivot(["run_id", "epoch"], ["g_loss", "val_loss"], "monitor", "value")
        .filter("value IS NOT NULL")
        .withColumn("rank", rank)
        .filter(f"rank <= {int(top_k)}")
        .join(runs.selectExpr("run_id", monitor_sql), ["run_id", "monitor"])
        .select("run_id", "rank", "monitor", "epoch", "value")
    )


def run_health(
    log: DataFrame, runs: DataFrame, ranges: Ranges = NORMAL_RANGES
) -> DataFrame:
    """Compute health flags for each generator epoch.

    A missing metric yields a null flag and marks the epoch as unhealthy.
    """
    flags = {
        "score_inverted": F.expr("val_real_score < val_fake_score"),
        "d_loss_unstable": is_abnormal("d_loss", ranges),
        "g_loss_abnormal": is_abnormal("g_loss", ranges),
        "val_mae_abnormal": is_abnormal("val_mae", ranges),
    }
    return (
        epoch_summary(
            log, ("val_real_score", "val_fake_score", "d_loss", "g_loss", "val_mae")
        )
        .join(filter_generator_runs(runs), "run_id", "left_semi")
        .withColumns(flags)
        .selectExpr(
            "run_id", "epoch", *flags, f"({' OR '.join(flags)}) IS FALSE AS healthy"
        )
    )


def failure_patterns(
    log: DataFrame, runs: DataFrame, ranges: Ranges = NORMAL_RANGES
) -> DataFrame:
    """Classify each generator run by comparing its first and last fully logged epochs."""
    metrics = ("d_loss", "g_loss", "val_mae")
    trends = (
        epoch_summary(log, metrics)
        .dropna(subset=list(metrics))
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS n_epochs"),
            F.expr("min(epoch) AS first_epoch"),
            F.expr("max(epoch) AS last_epoch"),
            *(
                F.expr(f"min_by({metric}, epoch) AS first_{metric}")
                for metric in metrics
            ),
            *(F.expr(f"max_by({metric}, epoch) AS {metric}") for metric in metrics),
        )
    )
    is_collapsed = (
        f"g_loss > {float(ranges['g_loss'][1])!r}D AND abs(g_loss) < abs(first_g_loss)"
    )
    pattern = (
        F.when(F.expr("n_epochs < 2"), "unknown")
        .when(F.expr("val_mae <= first_val_mae"), "normal")
        .when(is_abnormal("d_loss", ranges), "unstable")
        .when(F.expr(is_collapsed), "collapsed")
        .otherwise("worsening")
    )
    return (
        filter_generator_runs(runs)
        .join(trends, "run_id", "left")
        .fillna({"n_epochs": 0})
        .select(
            "run_id", "n_epochs", "first_epoch", "last_epoch", pattern.alias("pattern")
        )
    )


def hyperparameter_sensitivity(
    log: DataFrame, runs: DataFrame, hyperparameters: Sequence[str] = TUNED_PARAMETERS
) -> DataFrame:
    """Summarize the final Wasserstein distance of generator runs per hyperparameter value."""
    final_distances = (
        log.filter(is_finite("wasserstein_dist"))
        .groupBy("run_id")
        .agg(F.expr("max_by(wasserstein_dist, log_seq) AS distance"))
    )
    param_structs = ", ".join(f"('{name}', double({name}))" for name in hyperparameters)
    return (
        final_distances.join(filter_generator_runs(runs), "run_id")
        .selectExpr(
            "distance",
            f"inline(array({param_structs})) AS (parameter_name, parameter_value)",
        )
        .filter(is_finite("parameter_value"))
        .groupBy("parameter_name", "parameter_value")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("avg(distance) AS mean_distance"),
            sample_std("distance").alias("std_distance"),
        )
    )


def training_throughput(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute steps per second by model and batch size.

    Consecutive log lines count only if both step and time increase, which excludes validation
    lines and the step rollback on resume. Each line starts as its own segment, and segments are
    merged in progressively larger buckets, so no window partition holds all lines of a long run.
    """
    segments = log.selectExpr(
        "run_id",
        "log_seq",
        "step AS first_step",
        "step AS last_step",
        "logged_at AS first_time",
        "logged_at AS last_time",
        "0L AS steps",
        "0D AS seconds",
    )
    for span_expr in _MERGE_SPAN_EXPRS:
        segments = _merge_log_segments(segments.withColumn("span", F.expr(span_expr)))
    return (
        segments.filter("steps > 0")
        .join(runs, "run_id")
        .groupBy("model", "batch_size")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("sum(steps) AS total_steps"),
            F.expr("sum(seconds) AS total_seconds"),
            F.expr("sum(steps) / sum(seconds) AS steps_per_second"),
        )
    )


def _merge_log_segments(segments: DataFrame) -> DataFrame:
    """Merge log segments per run and ``span``, adding the step and time deltas between them."""
    over_clause = "OVER (PARTITION BY run_id, span ORDER BY log_seq)"
    with_deltas = segments.selectExpr(
        "*",
        f"first_step - lag(last_step) {over_clause} AS seam_steps",
        f"double(CAST(first_time - lag(last_time) {over_clause} AS decimal(18, 6))) AS seam_seconds",
    )
    is_increasing = "seam_steps > 0 AND seam_seconds > 0"
    return with_deltas.groupBy("run_id", "span").agg(
        F.expr("min(log_seq) AS log_seq"),
        *(
            F.expr(f"min_by({name}, log_seq) AS {name}")
            for name in ("first_step", "first_time")
        ),
        *(
            F.expr(f"max_by({name}, log_seq) AS {name}")
            for name in ("last_step", "last_time")
        ),
        F.expr(f"sum(steps + IF({is_increasing}, seam_steps, 0)) AS steps"),
        F.expr(f"sum(seconds + IF({is_increasing}, seam_seconds, 0)) AS seconds"),
    )
