"""Individual steps of the panel build, for debugging dropped rows and tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import custom_panel, panel, sales
from shelfcast.plans.inputs import Inputs
from shelfcast.settings import CATEGORY_COL, PRODUCT_DATE_KEYS, PRODUCT_COL
from shelfcast.sources import schemas

_ITEM_KEYS = ("order_id", "order_item_no", PRODUCT_COL)


def filter_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders with status 'delivered', the only ones that count as sales."""
    return sales.filter_status(Inputs(spark, sf_dir).read(schemas.ORDERS))


def purchase_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each order's sales date from its purchase timestamp."""
    orders_df = sales.with_purchase_date(Inputs(spark, sf_dir).read(schemas.ORDERS))
    return orders_df.select("order_id", "order_purchase_timestamp", "date")


def join_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join items to their order's status and purchase time (null for unmatched items)."""
    inputs = Inputs(spark, sf_dir)
    items_df = sales.join_orders(
        inputs.read(schemas.ITEMS), inputs.read(schemas.ORDERS)
    )
    return items_df.select(*_ITEM_KEYS, "order_status", "order_purchase_timestamp")


def join_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join orders to their rating and first review date (null for unreviewed orders)."""
    inputs = Inputs(spark, sf_dir)
    orders_df = inputs.read(schemas.ORDERS).select("order_id", "order_status")
    return sales.join_reviews(orders_df, inputs.read(schemas.REVIEWS))


def join_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join items to their product's category (null for unmatched items)."""
    inputs = Inputs(spark, sf_dir)
    items_df = sales.join_products(
        inputs.read(schemas.ITEMS), inputs.read(schemas.PRODUCTS)
    )
    return items_df.select(*_ITEM_KEYS, CATEGORY_COL)


def daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate units sold and revenue by product and date."""
    return (
        Inputs(spark, sf_dir)
        .shop_days()
        .select(*PRODUCT_DATE_KEYS, "daily_sales", "daily_revenue")
    )


def daily_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean rating and rated unit count for each product and date with a rated sale."""
    rated_days_df = (
        Inputs(spark, sf_dir).shop_days(rated=True).filter("review_count > 0")
    )
    return rated_days_df.select(*PRODUCT_DATE_KEYS, "avg_rating", "review_count")


def eligible_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products eligible for the panel, with their date range and units sold."""
    return Inputs(spark, sf_dir).shop_spans()


def keep_eligible(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the daily totals to products eligible for the panel."""
    return panel.filter_eligible(Inputs(spark, sf_dir).shop_days(rated=True))


def fill_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill in the missing dates between each eligible product's first and last sale."""
    return panel.fill_gaps(keep_eligible(spark, sf_dir))


def fill_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the custom panel's daily rows and replace invalid measures with 0."""
    return custom_panel.clean_daily_rows(Inputs(spark, sf_dir).supplied)


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the day of week, weekend flag, month and day of each panel row."""
    return _select_panel_columns(
        spark, sf_dir, "day_of_week", "is_weekend", "month", "day"
    )


def holiday_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sales and holiday flag of each panel row."""
    return _select_panel_columns(spark, sf_dir, "daily_sales", "is_holiday")


def minmax_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each panel row's sales, raw and min-max scaled to [0, 1] per product."""
    return _select_panel_columns(spark, sf_dir, "daily_sales", "daily_sales_norm")


def rating_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each panel row's rating, raw and as a fraction of the maximum rating."""
    return _select_panel_columns(spark, sf_dir, "avg_rating", "avg_rating_norm")


def log_count_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each panel row's review count, its log transform, and the log scaled per product."""
    return _select_panel_columns(
        spark, sf_dir, "review_count", "review_count_log", "review_count_norm"
    )


def _select_panel_columns(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return Inputs(spark, sf_dir).shop_panel().select(*PRODUCT_DATE_KEYS, *columns)
