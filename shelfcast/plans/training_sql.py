"""DuckDB reference SQL for the ``plans.training`` results that do not need a numerical solver."""

from shelfcast.plans.inputs_sql import CUSTOM_EXAMPLES, CUSTOM_PANEL


def _uniform_hash_sql(salt: str, key_cols: str) -> str:
    hex_digits = f"md5(concat_ws(':', 42, '{salt}', {key_cols}))[:13]"
    return f"(('0x' || {hex_digits})::BIGINT + 0.5::DOUBLE) / 2 ** 52"


_EXAMPLES_BY_STRATUM = f"""
    SELECT *, unnest([level + reviews + weekday, level + reviews, level, 0])::INT AS stratum
    FROM (SELECT *, 100 * ceil(16 * sqrt(least(list_avg(sales_history) + 1e-9, 1))) AS level,
                 IF(review_features[2] > 0, 20, 10) AS reviews, isodow(date) AS weekday
          FROM ({CUSTOM_EXAMPLES}) WHERE split = 'train')"""
_DAILY_MEANS = ", ".join(f"avg(target_sales[{day}]) OVER whole" for day in range(1, 8))

RESIDUAL_POOLS = f"""
    SELECT stratum, slot, n_examples, mean_week,
           [target_sales[i] - mean_week[i] FOR i IN range(1, 8)] AS residual
    FROM (SELECT stratum, target_sales, count(*) OVER whole AS n_examples,
                 [{_DAILY_MEANS}] AS mean_week,
                 row_number() OVER (whole ORDER BY lot)::INT - 1 AS slot
          FROM (SELECT *, {_uniform_hash_sql("pool", "product_id, date")} AS lot FROM ({_EXAMPLES_BY_STRATUM}))
          WINDOW whole AS (PARTITION BY stratum))
    WHERE slot < 512 AND (n_examples >= 20 OR stratum = 0)"""

BOOTSTRAPPED_WEEKS = f"""
    WITH pools AS MATERIALIZED ({RESIDUAL_POOLS}),
    drawn AS (
        SELECT *, unnest(range(1, 6))::INT AS draw
        FROM (SELECT * FROM ({_EXAMPLES_BY_STRATUM})
              JOIN (SELECT stratum, count(*) AS pool_size FROM pools GROUP BY ALL) USING (stratum)
              QUALIFY stratum = max(stratum) OVER (PARTITION BY product_id, date)))
    SELECT product_id, date, draw, sales_history, temporal_features, review_features,
           [greatest(mean_week[i] + residual[i], 0) FOR i IN range(1, 8)] AS synthetic_sales
    FROM (SELECT *, floor({_uniform_hash_sql("draw", "product_id, date, draw")} * pool_size) AS slot FROM drawn)
    JOIN pools USING (stratum, slot)"""

FEATURES_BY_FORECAST_DAY = f"""
    SELECT product_id, date, split, step,
           list_avg(history) AS level,
           list_avg(history[-14:]) AS fortnight,
           list_avg(history[-7:]) AS week,
           list_dot_product(history, decay) / list_sum(decay) AS smoothed,
           history[-1] AS last_day,
           history[-2] AS day_before,
           len([x FOR x IN history IF x != 0])::INT AS selling_days,
           list_sort(history[-14:])[8] AS recent_median,
           ranked[8] AS quartile_1, ranked[16] AS quartile_2,
           ranked[23] AS quartile_3, ranked[30] AS quartile_4,
           week - level AS trend,
           history[23 + step] AS last_week,
           list_avg([history[30 + step - 7 * back] FOR back IN range(1, 5)]) AS weekday_level,
           smoothed * IF(level = 0, 1, (1 + weekday_level / level) / 2) AS seasonal,
           target_sales[step] AS sales
    FROM (SELECT *, sales_history AS history, list_sort(sales_history) AS ranked,
                 [0.88::DOUBLE ** age FOR age IN range(29, -1, -1)] AS decay,
                 unnest(range(1, 8))::INT AS step
          FROM ({CUSTOM_EXAMPLES}))"""

# All backtest output columns except the model's predictions.
UNITS_AROUND_ORIGINS = f"""
    WITH days AS MATERIALIZED ({CUSTOM_PANEL}),
    calendar AS (SELECT list(DISTINCT date ORDER BY date) AS dates FROM days),
    origins AS (
        SELECT unnest(generate_series(
            dates[floor(len(dates) * 0.7::DOUBLE)::INT + 1], dates[-1], INTERVAL 7 DAY
        ))::DATE AS origin FROM calendar),
    known AS (
        SELECT product_id, origin, count(*) AS n_known,
               min(daily_sales) AS sales_min, max(daily_sales) AS sales_max,
               list(daily_sales ORDER BY date)[-7:] AS naive_units,
               sum(greatest(count(*) - 36, 0)) OVER (PARTITION BY origin)::BIGINT AS n_train
        FROM days JOIN origins ON date < origin GROUP BY product_id, origin),
    coming AS (
        SELECT product_id, origin, list(daily_sales ORDER BY date) AS actual_units
        FROM days JOIN origins ON date BETWEEN origin AND origin + 6 GROUP BY ALL)
    SELECT product_id, origin AS date, n_train, sales_min, sales_max, actual_units, naive_units
    FROM known JOIN coming USING (product_id, origin)
    WHERE n_known >= 30 AND len(actual_units) = 7 AND n_train > 0"""
