"""Transform the raw exports into delivered sales and daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import finite_or_default
from shelfcast.operators.joins import Join, lookup
from shelfcast.settings import CATEGORY_COL, PRODUCT_COL

DELIVERED = "delivered"


def filter_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Keep the orders whose status is exactly ``status``."""
    return orders.filter(F.col("order_status") == status)


def with_purchase_date(orders: DataFrame) -> DataFrame:
    """Add a ``date`` column derived from the timezone-naive purchase timestamp."""
    return orders.withColumn("date", F.expr("CAST(order_purchase_timestamp AS date)"))


def aggregate_order_reviews(reviews: DataFrame) -> DataFrame:
    """Return the mean finite score, first review date and review count per reviewed order.

    The first date follows export order, falling back to the earliest if ``review_seq`` is null.
    """
    date_col = "review_creation_date"
    first_exported_date = (
        f"min_by({date_col}, IF({date_col} IS NULL, NULL, review_seq))"
    )
    return (
        reviews.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.avg(finite_or_default("review_score")).alias("review_score"),
            F.expr(f"coalesce({first_exported_date}, min({date_col})) AS {date_col}"),
            F.expr("count(*) AS n_reviews"),
        )
    )


def join_orders(
    items: DataFrame, orders: DataFrame, how: str = "left", join: Join = lookup
) -> DataFrame:
    """Join items to their orders on ``order_id``."""
    return join(items, orders, "order_id", how)


def join_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join each order's rating and first review date, keeping unreviewed orders."""
    return orders.join(
        aggregate_order_reviews(reviews).drop("n_reviews"), "order_id", "left"
    )


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left join the product category, which is null for unmatched products."""
    return df.join(products.select(PRODUCT_COL, CATEGORY_COL), PRODUCT_COL, "left")


def delivered_items(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame | None = None,
    join: Join = lookup,
) -> DataFrame:
    """Return one row per delivered unit, with its order's purchase ``date`` and ``review_score``.

    Reviews are joined to orders first, so the largest table, ``items``, is joined only once.
    Without ``reviews``, ``review_score`` is null for every unit.
    """
    delivered_orders = with_purchase_date(filter_status(orders))
    if reviews is None:
        rated_orders = delivered_orders.withColumn(
            "review_score", F.expr("CAST(NULL AS double)")
        )
    else:
        rated_orders = join_reviews(delivered_orders, reviews)
    return join_orders(items, rated_orders, "inner", join)


def drop_null_keys(df: DataFrame, key: str = PRODUCT_COL) -> DataFrame:
    """Drop rows with a null series key or date."""
    return df.filter(f"{key} IS NOT NULL AND date IS NOT NULL")


def aggregate_order_lines(items: DataFrame) -> DataFrame:
    """Return the number of ``units`` and total ``price`` per order and product."""
    return (
        items.filter(f"{PRODUCT_COL} IS NOT NULL")
        .groupBy("order_id", PRODUCT_COL)
        .agg(
            F.expr("count(*) AS units"),
            F.sum(finite_or_default("price", otherwise=0)).alias("price"),
        )
    )


def dated_order_lines(
    orders: DataFrame, items: DataFrame, join: Join = lookup
) -> DataFrame:
    """Return the order lines that have a purchase ``date``, with their order status."""
    order_lines = drop_null_keys(
        join_orders(
            aggregate_order_lines(items), with_purchase_date(orders), "inner", join
        )
    )
    return order_lines.select(
        "order_id", PRODUCT_COL, "date", "order_status", "units", "price"
    )


def with_latest_status(
    df: DataFrame, changes: DataFrame, join: Join = lookup
) -> DataFrame:
    """Update ``order_status`` from each order's latest change; highest ``change_seq`` wins ties."""
    latest_changes = changes.groupBy("order_id").agg(
        F.expr("max_by(new_status, struct(changed_at, change_seq)) AS new_status")
    )
    joined = join(df, latest_changes, "order_id", "left")
    status = F.coalesce("new_status", "order_status")
    return joined.withColumn("order_status", status).drop("new_status")


def daily_totals(
    sales: DataFrame, key: str = PRODUCT_COL, units: str = "1"
) -> DataFrame:
    """Aggregate units, revenue and ratings into a sparse panel, per series and day with sales.

    Each row of ``sales`` is one unit, unless ``units`` names a quantity column. Ratings are
    weighted by units, so an order of three units counts three times. A rating is attributed to
    the purchase date even though it was written later.
    """
    rating_sum = f"sum({units} * review_score)"
    n_rated = f"sum(IF(review_score IS NULL, 0, {units}))"
    return (
        drop_null_keys(sales, key)
        .groupBy(key, "date")
        .agg(
            F.expr(f"sum({units}) AS daily_sales"),
            F.sum(finite_or_default("price", otherwise=0)).alias("daily_revenue"),
            F.expr(f"coalesce(try_divide({rating_sum}, {n_rated}), 0) AS avg_rating"),
            F.expr(f"{n_rated} AS review_count"),
        )
    )


def category_totals(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up daily product totals by category, weighting ratings by rated units.

    Joining pre-aggregated totals limits skew: even a hot product key has only one row per day.
    """
    weighted_rating = "try_divide(sum(avg_rating * review_count), sum(review_count))"
    return (
        drop_null_keys(join_products(product_totals, products), CATEGORY_COL)
        .groupBy(CATEGORY_COL, "date")
        .agg(
            F.expr("sum(daily_sales) AS daily_sales"),
            F.expr("sum(daily_revenue) AS daily_revenue"),
            F.expr(f"coalesce({weighted_rating}, 0) AS avg_rating"),
            F.expr("sum(review_count) AS review_count"),
        )
    )
