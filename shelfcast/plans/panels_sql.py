"""DuckDB reference SQL for the queries in ``plans.panels``."""

from shelfcast.plans.inputs_sql import (
    CUSTOM_PANEL,
    DELIVERED_UNITS,
    SHOP_DAYS,
    SHOP_PANEL,
    daily_totals_sql,
    panel_sql,
    with_split,
)

PANEL_VALIDATION = """
    SELECT *, product_id IS NOT NULL
               AND greatest(n_undated, missing_days, repeated_days, n_incomplete) = 0 AS is_clean
    FROM (
        SELECT product_id, count(*) AS n_rows, count(*) - count(date) AS n_undated,
               min(date) AS first_date, max(date) AS last_date,
               coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0) AS missing_days,
               count(DISTINCT date) FILTER (copies > 1) AS repeated_days,
               count(*) FILTER ((isfinite(daily_revenue) AND isfinite(avg_rating)) IS NOT TRUE
                   OR daily_sales IS NULL OR review_count IS NULL) AS n_incomplete
        FROM (SELECT *, count(*) OVER (PARTITION BY product_id, date) AS copies FROM custom_panel)
        GROUP BY product_id)"""

SELLING_SPANS = f"""
    SELECT product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS selling_days,
           (last_date - first_date + 1)::INT AS days_active, days_active >= 60 AS eligible
    FROM ({SHOP_DAYS}) GROUP BY product_id"""

ELIGIBLE_DAYS = f"""
    SELECT * FROM ({SHOP_DAYS})
    WHERE product_id IN (SELECT product_id FROM ({SELLING_SPANS}) WHERE eligible)"""

STAGE_SIZES = f"""
    SELECT 'orders' AS stage, count(*) AS n_rows, NULL::BIGINT AS n_products FROM shop_orders
    UNION ALL SELECT 'reviews', count(*), NULL FROM shop_reviews
    UNION ALL SELECT 'items', count(*), count(DISTINCT product_id) FROM shop_order_items
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM shop_products
    UNION ALL SELECT 'joined', count(*), count(DISTINCT product_id) FROM ({DELIVERED_UNITS})
    UNION ALL SELECT 'product_days', count(*), count(DISTINCT product_id) FROM ({SHOP_DAYS})
    UNION ALL SELECT 'eligible_days', count(*), count(DISTINCT product_id) FROM ({ELIGIBLE_DAYS})
    UNION ALL SELECT 'panel', count(*), count(DISTINCT product_id) FROM ({SHOP_PANEL})"""

SCALING_CONSTANTS = f"""
    SELECT product_id, min(daily_sales) AS sales_min, max(daily_sales) AS sales_max,
           max(review_count) AS review_max
    FROM ({SHOP_PANEL}) GROUP BY product_id"""

TRAIN_SCALED_PANEL = f"""
    WITH divided AS ({with_split(SHOP_PANEL)}), constants AS (
        SELECT product_id, min(daily_sales) AS lo, max(daily_sales) AS hi, max(review_count) AS r
        FROM divided WHERE split = 'train' GROUP BY product_id)
    SELECT product_id, date, split,
           CASE WHEN hi = lo THEN 0 ELSE (daily_sales - lo) / (hi - lo) END AS daily_sales_norm,
           CASE WHEN r = 0 THEN 0 ELSE ln(1 + review_count) / ln(1 + r) END AS review_count_norm
    FROM divided LEFT JOIN constants USING (product_id)"""

CATEGORY_PANEL = panel_sql(
    daily_totals_sql("product_category_name"), "product_category_name"
)

BEST_SELLER_PANEL = f"""
    WITH whole AS ({SHOP_PANEL})
    SELECT * FROM whole WHERE product_id IN (
        SELECT product_id FROM whole GROUP BY ALL
        ORDER BY sum(daily_sales) DESC, product_id LIMIT 50)"""

PANEL_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS panel, count(*) AS num_records, count(DISTINCT product_id) AS num_products,
           min(date) AS first_date, max(date) AS last_date
    FROM ({panel_query})"""
    for name, panel_query in (("full", SHOP_PANEL), ("small", BEST_SELLER_PANEL))
)

RATING_SALES_CORRELATIONS = f"""
    WITH days AS (
        SELECT product_id, avg_rating AS x, (sum(daily_sales) OVER ahead)::DOUBLE AS y,
               review_count > 0 AND count(*) OVER ahead = 7 AS qualifies
        FROM ({CUSTOM_PANEL})
        WINDOW ahead AS (
            PARTITION BY product_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
    ), fits AS (
        SELECT product_id, count(*) AS n_days, avg(x) AS mean_rating, avg(y) AS mean_sales,
               CASE WHEN least(count(DISTINCT x), count(DISTINCT y)) > 1 THEN corr(x, y) END AS r
        FROM days WHERE qualifies GROUP BY product_id)
    SELECT product_id, coalesce(n_days, 0) AS n_days, mean_rating,
           mean_sales AS mean_next_week_sales,
           CASE WHEN abs(r) <= 1e-9 THEN 0 ELSE r END AS correlation
    FROM (SELECT DISTINCT product_id FROM days) LEFT JOIN fits USING (product_id)"""
