"""DuckDB reference SQL for the queries in ``plans.runs``."""

from shelfcast.plans.inputs_sql import SHOP_PANEL
from shelfcast.sources.schemas import (
    COMPARISON_FIELDS,
    LOGGED_METRICS,
    VALIDATION_CURVES,
)


def last_valid_value_sql(metric: str) -> str:
    """Return a SQL aggregate for the last logged value of ``metric``, ignoring nulls and NaNs."""
    return f"last({metric} ORDER BY log_seq) FILTER (NOT isnan({metric}))"


RUN_SUMMARIES = f"""
    SELECT run_id, count(*) AS n_lines, count(DISTINCT step) AS n_steps,
           {last_valid_value_sql("d_loss")} AS final_d_loss, {last_valid_value_sql("g_loss")} AS final_g_loss,
           min(val_mae) FILTER (NOT isnan(val_mae)) AS best_val_mae
    FROM metric_log GROUP BY run_id"""

EPOCH_SUMMARIES = f"""
    SELECT run_id, epoch, count(*) AS n_lines, max(step) AS last_step,
           {", ".join(f"{last_valid_value_sql(metric)} AS {metric}" for metric in LOGGED_METRICS)}
    FROM metric_log WHERE epoch IS NOT NULL GROUP BY run_id, epoch"""

FIRST_VALIDATION_VALUES = """
    WITH series AS (
        SELECT run_id,
               list(val_real_score ORDER BY log_seq) FILTER (NOT isnan(val_real_score)) AS r,
               list(val_fake_score ORDER BY log_seq) FILTER (NOT isnan(val_fake_score)) AS f,
               list(wasserstein_dist ORDER BY log_seq) FILTER (NOT isnan(wasserstein_dist)) AS w
        FROM metric_log GROUP BY run_id HAVING len(r) > 0 AND len(f) > 0 AND len(w) > 0)
    SELECT run_id, i AS position, coalesce(r[i], 0) AS val_real_score,
           coalesce(f[i], 0) AS val_fake_score, coalesce(w[i], 0) AS wasserstein_dist
    FROM (SELECT *, unnest(range(1, 6))::INT AS i FROM series)
    WHERE i <= greatest(len(r), len(f), len(w))"""

BEST_EPOCHS = f"""
    SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY value, epoch))::INT AS rank,
           monitor, epoch, value
    FROM (SELECT *, CASE model WHEN 'GAN' THEN 'g_loss' ELSE 'val_loss' END AS monitor,
                 CASE model WHEN 'GAN' THEN g_loss ELSE val_loss END AS value
          FROM ({EPOCH_SUMMARIES}) JOIN training_runs USING (run_id))
    WHERE value IS NOT NULL QUALIFY rank <= 3"""

EPOCH_FLAGS = f"""
    SELECT run_id, epoch, val_real_score < val_fake_score AS score_inverted,
           abs(d_loss) > 1 AS d_loss_unstable, g_loss < -3 OR g_loss > -1 AS g_loss_abnormal,
           val_mae < 0.01 OR val_mae > 0.05 AS val_mae_abnormal,
           coalesce(NOT score_inverted AND NOT d_loss_unstable AND NOT g_loss_abnormal
               AND NOT val_mae_abnormal, false) AS healthy
    FROM ({EPOCH_SUMMARIES}) JOIN training_runs USING (run_id) WHERE model = 'GAN'"""

FAILURE_PATTERNS = f"""
    WITH ends AS (
        SELECT run_id, count(*) AS n, first(e ORDER BY epoch) AS a, last(e ORDER BY epoch) AS z
        FROM ({EPOCH_SUMMARIES}) AS e
        WHERE d_loss IS NOT NULL AND g_loss IS NOT NULL AND val_mae IS NOT NULL GROUP BY run_id)
    SELECT run_id, coalesce(n, 0) AS n_epochs, a.epoch AS first_epoch, z.epoch AS last_epoch,
           CASE WHEN n_epochs < 2 THEN 'unknown' WHEN z.val_mae <= a.val_mae THEN 'normal'
                WHEN abs(z.d_loss) > 1 THEN 'unstable'
                WHEN z.g_loss > -1 AND abs(z.g_loss) < abs(a.g_loss) THEN 'collapsed'
                ELSE 'worsening' END AS pattern
    FROM training_runs LEFT JOIN ends USING (run_id) WHERE model = 'GAN'"""

DISTANCE_BY_SETTING = """
    WITH finals AS (
        SELECT run_id, last(wasserstein_dist ORDER BY log_seq) AS distance
        FROM metric_log WHERE isfinite(wasserstein_dist) GROUP BY run_id)
    SELECT parameter_name, parameter_value, count(*) AS n_runs, avg(distance) AS mean_distance,
           stddev_samp(distance) AS std_distance
    FROM (SELECT distance, unnest(['lambda_gp', 'n_critic', 'hidden_dim']) AS parameter_name,
                 unnest([lambda_gp, n_critic, hidden_dim]) AS parameter_value
          FROM finals JOIN training_runs USING (run_id) WHERE model = 'GAN')
    WHERE isfinite(parameter_value) GROUP BY ALL"""

TRAINING_SPEEDS = """
    SELECT model, batch_size, count(DISTINCT run_id) AS n_runs, sum(steps)::BIGINT AS total_steps,
           sum(micros) / 1e6 AS total_seconds, total_steps / total_seconds AS steps_per_second
    FROM (SELECT run_id, step - lag(step) OVER run AS steps,
                 epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER run AS micros
          FROM metric_log WINDOW run AS (PARTITION BY run_id ORDER BY log_seq))
    JOIN training_runs USING (run_id) WHERE steps > 0 AND micros > 0 GROUP BY model, batch_size"""

LATEST_RESULTS = """
    SELECT DISTINCT ON (experiment_id, data_type) experiment_id, data_type, run_id, model, split,
           CASE WHEN NOT isnan(test_mae) THEN test_mae END AS test_mae,
           CASE WHEN NOT isnan(test_rmse) THEN test_rmse END AS test_rmse,
           CASE WHEN NOT isnan(val_mae) THEN val_mae END AS val_mae
    FROM run_results ORDER BY written_at DESC, run_id DESC"""

RUN_COMPARISONS = f"""
    WITH errors AS (
        SELECT experiment_id, data_type,
               CASE WHEN isfinite(test_mae) THEN test_mae WHEN isfinite(val_mae) THEN val_mae END
                   AS mae,
               CASE WHEN isfinite(test_rmse) THEN test_rmse ELSE 0 END AS rmse
        FROM ({LATEST_RESULTS}))
    SELECT experiment_id, b.mae AS baseline_mae, b.rmse AS baseline_rmse, a.mae AS augmented_mae,
           a.rmse AS augmented_rmse, 100 * (b.mae - a.mae) / nullif(b.mae, 0) AS mae_improvement,
           CASE WHEN b.rmse > 0 THEN 100 * (b.rmse - a.rmse) / b.rmse ELSE 0 END
               AS rmse_improvement,
           CASE WHEN mae_improvement > 0 THEN 'augmented' ELSE 'real_only' END AS winner,
           coalesce(mae_improvement >= 5, false) AS meets_goal
    FROM errors AS b JOIN errors AS a USING (experiment_id)
    WHERE b.data_type = 'real_only' AND a.data_type = 'augmented'"""

_CURVE_AGGREGATES = ", ".join(
    f"coalesce(list({curve} ORDER BY run_id, log_seq) FILTER (isfinite({curve})), []) AS {curve}"
    for curve in VALIDATION_CURVES
)

EXPERIMENT_REPORTS = f"""
    WITH curves AS (
        SELECT experiment_id, {_CURVE_AGGREGATES}
        FROM training_runs LEFT JOIN metric_log USING (run_id) GROUP BY experiment_id
    ), whole AS ({SHOP_PANEL})
    SELECT curves.*, {", ".join(COMPARISON_FIELDS)},
           (SELECT count(DISTINCT product_id) FROM whole) AS num_products,
           (SELECT count(*) FROM whole) AS num_records,
           (SELECT min(date) FROM whole) AS first_date, (SELECT max(date) FROM whole) AS last_date
    FROM curves LEFT JOIN ({RUN_COMPARISONS}) USING (experiment_id)"""
