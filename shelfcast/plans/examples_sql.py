"""Reference DuckDB SQL for the queries in ``plans.examples``."""

from shelfcast.plans.inputs_sql import (
    CUSTOM_EXAMPLES,
    CUSTOM_PANEL,
    SHOP_PANEL,
    with_split,
)

SPLIT_SIZES = f"""
    WITH divided AS (
        SELECT split, product_id, date, count(*) OVER stretch AS days,
               row_number() OVER (stretch ORDER BY date) AS place
        FROM ({with_split(SHOP_PANEL)}) WINDOW stretch AS (PARTITION BY split, product_id))
    SELECT split, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date,
           count(date) AS n_rows, count(DISTINCT product_id) AS n_products,
           count(DISTINCT product_id) FILTER (days < 37) AS n_short_products,
           count(*) FILTER (place > 36) AS n_examples
    FROM (VALUES ('train'), ('val'), ('test')) AS names(split) LEFT JOIN divided USING (split)
    GROUP BY split"""

DAYS_WITH_SPLIT = (
    f"SELECT product_id, date, daily_sales, split FROM ({with_split(CUSTOM_PANEL)})"
)

VALIDATION_DAYS = f"SELECT * FROM ({DAYS_WITH_SPLIT}) WHERE split = 'val'"

DAYS_IN_EXAMPLES = f"""
    SELECT * FROM ({DAYS_WITH_SPLIT}) QUALIFY count(*) OVER (PARTITION BY product_id, split) > 36"""

HISTORIES_AND_TARGETS = f"""
    SELECT product_id, date, split, sales_history, target_sales FROM ({CUSTOM_EXAMPLES})"""

REVIEW_FEATURES = (
    f"SELECT product_id, date, split, review_features FROM ({CUSTOM_EXAMPLES})"
)

TEMPORAL_FEATURES = (
    f"SELECT product_id, date, split, temporal_features FROM ({CUSTOM_EXAMPLES})"
)

CONDITION_VECTORS = f"""
    SELECT product_id, date, split,
           sales_history || temporal_features || review_features AS conditions
    FROM ({CUSTOM_EXAMPLES})"""

FIRST_TRAIN_EXAMPLES = f"""
    SELECT product_id, date, row_number() OVER (ORDER BY product_id, date) AS position,
           sales_history, temporal_features, review_features, target_sales
    FROM ({CUSTOM_EXAMPLES}) WHERE split = 'train' QUALIFY position <= 500"""

ORDERED_BATCHES = f"""
    SELECT product_id, date, split,
           row_number() OVER (PARTITION BY split ORDER BY product_id, date) AS position,
           (position - 1) // 128 AS batch_id
    FROM ({CUSTOM_EXAMPLES}) WHERE split != 'train'"""
