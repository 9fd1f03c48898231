"""DuckDB SQL for the intermediate results shared across queries.

These deliberately use a naive approach, with calendar joins and per-row windows, so that they verify
the Spark plans independently instead of duplicating their logic.
"""


def holiday_flag_sql(date_col: str) -> str:
    """Return SQL that is 1 on 1 January, 25 December and November Fridays from the 23rd, else 0."""
    return f"""(strftime({date_col}, '%m-%d') IN ('01-01', '12-25')
        OR (strftime({date_col}, '%m-%d') BETWEEN '11-23' AND '11-30' AND isodow({date_col}) = 5))::INT"""


def is_complete_array_sql(array_col: str, length: int) -> str:
    """Return a SQL predicate that checks an array has exactly ``length`` values, all finite."""
    finite_values = f"list_filter({array_col}, lambda x: isfinite(x))"
    return f"coalesce(len({array_col}) = {length} AND len({finite_values}) = {length}, false)"


def daily_totals_sql(key: str) -> str:
    """Return SQL that aggregates the shop's sales by ``key`` and date."""
    return f"""
    SELECT {key}, date, count(*) AS daily_sales,
           coalesce(sum(price) FILTER (isfinite(price)), 0) AS daily_revenue,
           coalesce(avg(review_score), 0) AS avg_rating, count(review_score) AS review_count
    FROM ({DELIVERED_UNITS}) WHERE {key} IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""


def fill_gaps_sql(daily_query: str, key: str = "product_id") -> str:
    """Return SQL that keeps series spanning at least 60 days and zero-fills their missing dates."""
    return f"""
    WITH known AS ({daily_query}), calendar AS (
        SELECT {key}, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM known GROUP BY {key} HAVING max(known.date) - min(known.date) >= 59)
    SELECT {key}, date, coalesce(daily_sales, 0) AS daily_sales,
           coalesce(daily_revenue, 0) AS daily_revenue, coalesce(avg_rating, 0) AS avg_rating,
           coalesce(review_count, 0) AS review_count
    FROM calendar LEFT JOIN known USING ({key}, date)"""


def panel_sql(daily_query: str, key: str = "product_id") -> str:
    """Return SQL that builds the 15-column panel from the daily totals in ``daily_query``."""
    return f"""
    SELECT *, (isodow(date) - 1)::INT AS day_of_week, (isodow(date) > 5)::INT AS is_weekend,
           month(date)::INT AS month, day(date)::INT AS day, {holiday_flag_sql("date")} AS is_holiday,
           coalesce((daily_sales - min(daily_sales) OVER series)
               / nullif(max(daily_sales) OVER series - min(daily_sales) OVER series, 0), 0)
               AS daily_sales_norm,
           avg_rating / 5 AS avg_rating_norm, ln(1 + review_count) AS review_count_log,
           coalesce(ln(1 + review_count) / nullif(ln(1 + max(review_count) OVER series), 0), 0)
               AS review_count_norm
    FROM ({fill_gaps_sql(daily_query, key)}) WINDOW series AS (PARTITION BY {key})"""


def with_split(panel_query: str) -> str:
    """Return SQL that adds a chronological train/val/test ``split`` column to a panel."""
    return f"""
    WITH panel AS ({panel_query}), ranked AS (
        SELECT date, row_number() OVER (ORDER BY date) AS place, count(*) OVER () AS n
        FROM (SELECT DISTINCT date FROM panel))
    SELECT panel.*, CASE WHEN place <= floor(n * 0.7::DOUBLE) THEN 'train'
                         WHEN place <= floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split
    FROM panel JOIN ranked USING (date)"""


def examples_sql(panel_query: str, key: str = "product_id") -> str:
    """Return SQL that builds sliding-window examples from a panel."""
    return f"""
    SELECT {key}, date, split, list(daily_sales_norm) OVER history AS sales_history,
           list_append([(day_of_week = slot)::DOUBLE FOR slot IN range(7)], is_weekend::DOUBLE)
               AS temporal_features,
           [avg(avg_rating_norm) OVER history, avg(review_count_norm) OVER history]
               AS review_features,
           list(daily_sales_norm) OVER target AS target_sales
    FROM ({with_split(panel_query)})
    WINDOW history AS (
               PARTITION BY {key}, split ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
           target AS (
               PARTITION BY {key}, split ORDER BY date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
    QUALIFY count(*) OVER history = 30 AND count(*) OVER target = 7"""


def error_metrics_sql(scored_query: str, group_by: str, *metrics: str) -> str:
    """Return SQL for ``n_examples`` and the given error metrics (default: all) per group."""
    formulas = {
        "mae": "avg(abs(p - y))",
        "mse": "avg((p - y) ^ 2)",
        "rmse": "sqrt(avg((p - y) ^ 2))",
        "smape": "100 * avg(abs(p - y) / ((abs(p) + abs(y)) / 2 + 1e-8))",
        "mape": "100 * avg(abs((y - p) / (y + 1e-8)))",
        "wape": "100 * sum(abs(p - y)) / (sum(abs(y)) + 1e-8)",
    }
    metric_exprs = ", ".join(
        f"{formulas[name]} AS {name}" for name in metrics or formulas
    )
    return f"""
    SELECT {group_by}, count(*) // count(DISTINCT step) AS n_examples, {metric_exprs}
    FROM ({explode_steps_sql(scored_query)}) GROUP BY {group_by}"""


def explode_steps_sql(scored_query: str) -> str:
    """Return SQL with one row per example and ``step``, with prediction ``p`` and target ``y``."""
    return f"""
    SELECT *, unnest(prediction)::DOUBLE AS p, unnest(target_sales)::DOUBLE AS y,
           unnest(range(1, 8))::INT AS step
    FROM ({scored_query})"""


ORDER_RATINGS = """
    SELECT order_id, avg(review_score) FILTER (isfinite(review_score)) AS review_score,
           first(review_creation_date ORDER BY review_seq)
               FILTER (review_creation_date IS NOT NULL) AS review_creation_date,
           count(*) AS n_reviews
    FROM shop_reviews WHERE order_id IS NOT NULL GROUP BY order_id"""

DELIVERED_UNITS = f"""
    SELECT order_id, order_item_no, product_id, price, order_purchase_timestamp,
           order_purchase_timestamp::DATE AS date, review_score, review_creation_date,
           product_category_name
    FROM shop_order_items JOIN shop_orders USING (order_id)
    LEFT JOIN ({ORDER_RATINGS}) USING (order_id) LEFT JOIN shop_products USING (product_id)
    WHERE order_status = 'delivered'"""

SHOP_DAYS = daily_totals_sql("product_id")
SHOP_PANEL = panel_sql(SHOP_DAYS)
SHOP_EXAMPLES = examples_sql(SHOP_PANEL)

CUSTOM_DAYS = """
    SELECT product_id, date, coalesce(daily_sales, 0) AS daily_sales,
           CASE WHEN isfinite(daily_revenue) THEN daily_revenue ELSE 0 END AS daily_revenue,
           CASE WHEN isfinite(avg_rating) THEN avg_rating ELSE 0 END AS avg_rating,
           CASE WHEN review_count > 0 THEN review_count ELSE 0 END AS review_count
    FROM custom_panel WHERE product_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id, date)"""

CUSTOM_PANEL = panel_sql(CUSTOM_DAYS)
CUSTOM_EXAMPLES = examples_sql(CUSTOM_PANEL)

VALID_SAMPLES = f"""
    SELECT sample_id, product_id,
           CASE WHEN date IN (strftime(parsed, '%Y-%m-%d'), strftime(parsed, '%Y-%m-%d %H:%M:%S'))
                 AND year(parsed) BETWEEN 1 AND 9999 THEN parsed::DATE END AS date,
           sales_history::DOUBLE[] AS sales_history,
           temporal_features::DOUBLE[] AS temporal_features,
           review_features::DOUBLE[] AS review_features, synthetic_sales::DOUBLE[] AS target_sales
    FROM (SELECT *, try_strptime(date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS parsed
          FROM synthetic_samples)
    WHERE {is_complete_array_sql("sales_history", 30)} AND {is_complete_array_sql("temporal_features", 8)}
      AND {is_complete_array_sql("review_features", 2)} AND {is_complete_array_sql("synthetic_sales", 7)}"""

REAL_AND_SYNTHETIC_WEEKS = f"""
    SELECT 'real' AS origin, * EXCLUDE (split) FROM ({CUSTOM_EXAMPLES}) WHERE split = 'train'
    UNION ALL BY NAME SELECT 'synthetic' AS origin, * FROM ({VALID_SAMPLES})"""

IS_VALID_OUTPUT = f"({is_complete_array_sql('prediction', 7)} AND {is_complete_array_sql('target_sales', 7)})"
VALID_OUTPUTS = f"SELECT * FROM model_outputs WHERE {IS_VALID_OUTPUT}"

PANEL_AFTER_STATUS_CHANGES = f"""
    WITH latest AS (
        SELECT order_id, new_status FROM shop_status_changes
        WHERE new_status IS NOT NULL AND changed_at IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_seq DESC) = 1
    ), changed_orders AS (
        SELECT shop_orders.* REPLACE (coalesce(new_status, order_status) AS order_status)
        FROM shop_orders LEFT JOIN latest USING (order_id))
    SELECT * FROM ({SHOP_PANEL.replace("shop_orders", "changed_orders")})"""
