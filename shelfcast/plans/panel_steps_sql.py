"""DuckDB reference SQL for the queries in ``plans.panel_steps``."""

from shelfcast.plans.inputs_sql import (
    ORDER_RATINGS,
    SHOP_DAYS,
    SHOP_PANEL,
    fill_gaps_sql,
)

DELIVERED_ORDERS = "SELECT * FROM shop_orders WHERE order_status = 'delivered'"

PURCHASE_DATES = """
    SELECT order_id, order_purchase_timestamp, order_purchase_timestamp::DATE AS date
    FROM shop_orders"""

ITEMS_WITH_ORDERS = """
    SELECT order_id, order_item_no, product_id, order_status, order_purchase_timestamp
    FROM shop_order_items LEFT JOIN shop_orders USING (order_id)"""

ORDERS_WITH_RATINGS = f"""
    SELECT order_id, order_status, review_score, review_creation_date
    FROM shop_orders LEFT JOIN ({ORDER_RATINGS}) USING (order_id)"""

ITEMS_WITH_CATEGORIES = """
    SELECT order_id, order_item_no, product_id, product_category_name
    FROM shop_order_items LEFT JOIN shop_products USING (product_id)"""

DAILY_SALES = f"SELECT product_id, date, daily_sales, daily_revenue FROM ({SHOP_DAYS})"

DAILY_RATINGS = f"""
    SELECT product_id, date, avg_rating, review_count FROM ({SHOP_DAYS}) WHERE review_count > 0"""

GAP_FILLED_DAYS = fill_gaps_sql(SHOP_DAYS)

ELIGIBLE_SERIES = f"""
    SELECT product_id, min(date) AS first_date, max(date) AS last_date,
           sum(daily_sales)::BIGINT AS volume, count(*)::INT AS days_active
    FROM ({GAP_FILLED_DAYS}) GROUP BY product_id"""

CALENDAR_FEATURES = f"""
    SELECT product_id, date, day_of_week, is_weekend, month, day FROM ({SHOP_PANEL})"""

HOLIDAY_FLAGS = f"SELECT product_id, date, daily_sales, is_holiday FROM ({SHOP_PANEL})"

SCALED_SALES = (
    f"SELECT product_id, date, daily_sales, daily_sales_norm FROM ({SHOP_PANEL})"
)

SCALED_RATINGS = (
    f"SELECT product_id, date, avg_rating, avg_rating_norm FROM ({SHOP_PANEL})"
)

SCALED_REVIEW_COUNTS = f"""
    SELECT product_id, date, review_count, review_count_log, review_count_norm
    FROM ({SHOP_PANEL})"""
