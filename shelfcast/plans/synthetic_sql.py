"""DuckDB reference SQL for the queries in ``plans.synthetic``."""

from shelfcast.plans.inputs_sql import (
    CUSTOM_EXAMPLES,
    REAL_AND_SYNTHETIC_WEEKS,
    VALID_SAMPLES,
    holiday_flag_sql,
)

_DAILY_VALUES = f"""
    SELECT *, unnest(target_sales) AS value, unnest(range(1, 8))::INT AS step
    FROM ({REAL_AND_SYNTHETIC_WEEKS})"""


def _wasserstein_distance_sql(daily_values_sql: str, group_col: str) -> str:
    return f"""
    SELECT {group_col}, sum(r)::BIGINT AS n_real, sum(s)::BIGINT AS n_synthetic,
           CASE WHEN n_real > 0 AND n_synthetic > 0 THEN coalesce(sum(strip), 0) END AS distance
    FROM (
        SELECT *, (lead(value) OVER upward - value)
               * abs(sum(r) OVER upward / sum(r) OVER whole
                   - sum(s) OVER upward / sum(s) OVER whole) AS strip
        FROM (SELECT {group_col}, value, count(*) FILTER (origin = 'real') AS r, count(*) - r AS s
              FROM ({daily_values_sql}) GROUP BY {group_col}, value)
        WINDOW whole AS (PARTITION BY {group_col}), upward AS (PARTITION BY {group_col} ORDER BY value))
    GROUP BY {group_col}"""


CLEAN_SAMPLE_FILE = (
    f"SELECT * RENAME (target_sales AS synthetic_sales) FROM ({VALID_SAMPLES})"
)

AUGMENTATION_COUNTS = f"""
    SELECT *, least(n_usable, n_real) AS n_used, n_real + n_used AS n_total,
           n_usable / nullif(n_real, 0) AS available_ratio, n_used / nullif(n_real, 0) AS used_ratio
    FROM (SELECT (SELECT count(*) FROM ({CUSTOM_EXAMPLES}) WHERE split = 'train') AS n_real,
                 (SELECT count(*) FROM synthetic_samples) AS n_stored,
                 (SELECT count(*) FROM ({VALID_SAMPLES})) AS n_usable)"""

WEEK_STATISTICS = f"""
    SELECT origin, count(*) // 7 AS n_sequences, avg(value) AS mean_value,
           stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
           avg((value = 0)::INT) AS zero_share,
           avg(list_stddev_samp(target_sales)) AS mean_sequence_std,
           CASE WHEN count(DISTINCT value) FILTER (step < 7) > 1
                 AND count(DISTINCT value) FILTER (step > 1) > 1
                THEN corr(value, target_sales[step + 1]) END AS lag1_autocorrelation
    FROM ({_DAILY_VALUES}) GROUP BY origin"""

PAIRED_DAYS = f"""
    SELECT sample_id, step, product_id, date, date + (step - 1) AS target_date,
           real_value, synthetic_value
    FROM (SELECT sample_id, product_id, date, unnest(range(1, 8))::INT AS step,
                 unnest(example.target_sales) AS real_value,
                 unnest(drawn.target_sales) AS synthetic_value
          FROM ({VALID_SAMPLES}) AS drawn
          JOIN ({CUSTOM_EXAMPLES}) AS example USING (product_id, date))"""

DISTANCE_BY_STEP = f"""
    SELECT step, coalesce(n_real, 0) AS n_real, coalesce(n_synthetic, 0) AS n_synthetic, distance
    FROM (SELECT unnest(range(1, 8))::INT AS step)
    LEFT JOIN ({_wasserstein_distance_sql(_DAILY_VALUES, "step")}) USING (step)"""

_DAILY_VALUES_WITH_CATEGORY = (
    f"SELECT * FROM ({_DAILY_VALUES}) LEFT JOIN shop_products USING (product_id)"
)

EXACT_DISTANCE_BY_CATEGORY = f"""
    SELECT * FROM ({_wasserstein_distance_sql(_DAILY_VALUES_WITH_CATEGORY, "product_category_name")}) WHERE distance IS NOT NULL"""

DRAW_SPREAD_BY_CATEGORY = f"""
    WITH steps AS (
        SELECT product_id, date, count(*) AS n, count(DISTINCT value) = 1 AS same,
               stddev_samp(value) AS spread
        FROM ({_DAILY_VALUES}) WHERE origin = 'synthetic' AND product_id IS NOT NULL AND date IS NOT NULL
        GROUP BY product_id, date, step HAVING n > 1
    ), draws AS (
        SELECT product_id, n, bool_and(same) AS collapsed, avg(spread) AS spread
        FROM steps GROUP BY product_id, date, n)
    SELECT product_category_name, count(*) AS n_groups, sum(n)::BIGINT AS n_draws,
           count(*) FILTER (collapsed) AS n_collapsed, avg(spread) AS mean_spread
    FROM draws LEFT JOIN shop_products USING (product_id) GROUP BY product_category_name"""

CONDITION_FITS = f"""
    SELECT origin, condition_name, count(*) AS n_sequences,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
    FROM (SELECT origin, list_avg(target_sales) AS y,
                 unnest(['history', 'rating', 'review_count']) AS condition_name,
                 unnest([list_avg(sales_history)] || review_features) AS x
          FROM ({REAL_AND_SYNTHETIC_WEEKS}))
    GROUP BY origin, condition_name"""

CALENDAR_LIFTS = f"""
    SELECT origin, (isodow(sold_on) - 1)::INT AS day_of_week, {holiday_flag_sql("sold_on")} AS is_holiday,
           count(*) AS n_values, avg(value) AS mean_value,
           avg(value) / nullif(any_value(overall), 0) AS lift
    FROM (SELECT *, date + (step - 1) AS sold_on, avg(value) OVER (PARTITION BY origin) AS overall
          FROM ({_DAILY_VALUES}) WHERE date IS NOT NULL)
    GROUP BY ALL"""
