"""Reference DuckDB SQL for the queries in ``plans.errors``."""

from shelfcast.plans.inputs_sql import (
    CUSTOM_PANEL,
    VALID_OUTPUTS,
    explode_steps_sql,
    error_metrics_sql,
)

_OUTPUTS_BY_STEP = explode_steps_sql(VALID_OUTPUTS)

ALL_METRICS = error_metrics_sql(VALID_OUTPUTS, "run_id, split")
MAE = error_metrics_sql(VALID_OUTPUTS, "run_id, split", "mae")
MSE = error_metrics_sql(VALID_OUTPUTS, "run_id, split", "mse")
RMSE = error_metrics_sql(VALID_OUTPUTS, "run_id, split", "rmse")
SMAPE = error_metrics_sql(VALID_OUTPUTS, "run_id, split", "smape")
MAPE = error_metrics_sql(VALID_OUTPUTS, "run_id, split", "mape")
WAPE = error_metrics_sql(VALID_OUTPUTS, "run_id, split", "wape")
ERRORS_BY_STEP = error_metrics_sql(
    VALID_OUTPUTS, "run_id, split, step", "mae", "rmse", "wape"
)

PINBALL_LOSSES = f"""
    SELECT run_id, split, q AS quantile, count(*) // 7 AS n_examples,
           avg(CASE WHEN y > p THEN q * (y - p) ELSE (1 - q) * (p - y) END) AS pinball_loss
    FROM (SELECT *, unnest([0.1, 0.5, 0.9])::DOUBLE AS q FROM ({_OUTPUTS_BY_STEP})) GROUP BY ALL"""

_BATCHED_OUTPUTS = f"""
    SELECT *, (row_number() OVER (PARTITION BY run_id, split
               ORDER BY product_id NULLS LAST, date NULLS LAST, output_id) - 1) // 128 AS batch
    FROM ({VALID_OUTPUTS})"""

BATCH_MEAN_ERRORS = f"""
    SELECT run_id, split, count(*) // 7 AS n_examples, count(DISTINCT batch) AS n_batches,
           avg(mae) AS batch_mae, avg(rmse) AS batch_rmse, sqrt(avg((p - y) ^ 2)) AS pooled_rmse
    FROM (SELECT *, avg(abs(p - y)) OVER same AS mae, sqrt(avg((p - y) ^ 2) OVER same) AS rmse
          FROM ({explode_steps_sql(_BATCHED_OUTPUTS)}) WINDOW same AS (PARTITION BY run_id, split, batch))
    GROUP BY run_id, split"""

PRODUCT_GAINS = f"""
    SELECT experiment_id, product_id,
           count(*) FILTER (data_type = 'real_only') // 7 AS n_baseline,
           count(*) FILTER (data_type = 'augmented') // 7 AS n_augmented,
           avg(abs(p - y)) FILTER (data_type = 'real_only') AS baseline_mae,
           avg(abs(p - y)) FILTER (data_type = 'augmented') AS augmented_mae,
           100 * (baseline_mae - augmented_mae) / nullif(baseline_mae, 0) AS mae_improvement
    FROM ({_OUTPUTS_BY_STEP}) JOIN training_runs USING (run_id)
    WHERE split = 'test' AND product_id IS NOT NULL
    GROUP BY experiment_id, product_id HAVING n_baseline > 0 AND n_augmented > 0"""

ERRORS_BY_TIER = f"""
    WITH errors AS (
        SELECT run_id, product_id, avg(abs(p - y)) AS mae FROM ({_OUTPUTS_BY_STEP})
        WHERE split = 'test' AND product_id IS NOT NULL GROUP BY ALL
    ), volumes AS (SELECT product_id, sum(daily_sales) AS volume FROM ({CUSTOM_PANEL}) GROUP BY ALL)
    SELECT run_id, ['high', 'medium', 'medium', 'low'][quartile] AS tier, count(*) AS n_products,
           avg(mae) AS mean_mae, stddev_samp(mae) AS std_mae
    FROM (SELECT *, ntile(4) OVER (
                     PARTITION BY run_id ORDER BY coalesce(volume, 0) DESC, product_id) AS quartile
          FROM errors LEFT JOIN volumes USING (product_id))
    GROUP BY ALL"""

CRITIC_SUMMARY = f"""
    SELECT run_id, split, count(*) // 7 AS n_examples, avg(real_score) AS mean_real_score,
           avg(fake_score) AS mean_fake_score, avg(real_score - fake_score) AS score_gap,
           -score_gap AS d_loss, -mean_fake_score AS g_loss, avg(abs(p - y)) AS mae
    FROM ({_OUTPUTS_BY_STEP}) WHERE isfinite(real_score) AND isfinite(fake_score) GROUP BY run_id, split"""

GENERATOR_MOMENTS = f"""
    SELECT run_id, count(*) AS n_values, avg(y) AS real_mean, stddev_samp(y) AS real_std,
           avg(p) AS fake_mean, stddev_samp(p) AS fake_std
    FROM ({_OUTPUTS_BY_STEP}) JOIN training_runs USING (run_id) WHERE split = 'val' AND model = 'GAN'
    GROUP BY run_id"""
