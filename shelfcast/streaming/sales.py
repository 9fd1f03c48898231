"""Streaming jobs that maintain daily sales, daily ratings and model inputs.

All lookup tables are sorted, so a micro-batch reads only the files that may contain its keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import is_finite
from shelfcast.functions.scaling import minmax_scale
from shelfcast.jobs.ledger import SalesLedger
from shelfcast.operators import sales
from shelfcast.operators.custom_panel import clean_daily_rows
from shelfcast.operators.joins import join_in_place
from shelfcast.operators.panel import is_eligible
from shelfcast.runtime import (
    create_temp_dir,
    repartition_by_keys,
    staged,
    get_shuffle_partitions,
)
from shelfcast.settings import (
    PRODUCT_DATE_KEYS,
    HISTORY_WINDOW,
    MIN_HISTORY_DAYS,
    PRODUCT_COL,
)
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.streaming.runner import (
    StreamingTable,
    open_keyed_table,
    start_upsert_stream,
)


def track_daily_sales(
    orders: DataFrame, items: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain daily units and revenue per product from streaming orders and static items."""
    lines_table = _bucket_by_order(
        sales.aggregate_order_lines(repartition_by_keys(items, "order_id"))
    )
    ledger = SalesLedger(orders.sparkSession, output_dir, "sold_lines")
    table = open_keyed_table(orders, output_dir, "daily_sales", "date", PRODUCT_COL)

    def upsert_sales(batch_df: DataFrame) -> None:
        lines_df = lines_table.matching(batch_df.select("order_id"), exact=False)
        sold_df = sales.delivered_items(
            lines_table.deal(batch_df).distinct(), lines_df, join=join_in_place
        )
        with staged(sold_df.drop("order_purchase_timestamp"), "sold") as staged_df:
            totals_df = ledger.post(staged_df, may_retract=False)
            table.upsert(
                totals_df.select(*PRODUCT_DATE_KEYS, "daily_sales", "daily_revenue")
            )

    delivered_df = sales.filter_status(orders).filter(
        F.isnotnull("order_purchase_timestamp")
    )
    return start_upsert_stream(
        table, delivered_df.drop("order_delivered_timestamp"), interval, upsert_sales
    )


def track_daily_ratings(
    reviews: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain the mean rating and rated units per product and purchase day from streaming reviews.

    An additional review updates its order's mean without adding a rated unit. The stream therefore
    keeps one rating per order and recomputes the product-days affected by each changed order.
    """
    delivered_df = sales.filter_status(orders)
    lines_table = _bucket_by_order(
        sales.dated_order_lines(
            delivered_df, repartition_by_keys(items, "order_id"), join_in_place
        )
    )
    ledger = SalesLedger(reviews.sparkSession, output_dir, "rated_lines")
    table = open_keyed_table(reviews, output_dir, "daily_ratings", "date", PRODUCT_COL)

    def upsert_ratings(batch_df: DataFrame) -> None:
        lines_df = lines_table.matching(batch_df.select("order_id"), exact=False)
        with staged(
            join_in_place(lines_df, batch_df, "order_id"), "rated"
        ) as staged_df:
            totals_df = ledger.post(staged_df, may_retract=False)
            table.upsert(
                totals_df.select(*PRODUCT_DATE_KEYS, "avg_rating", "review_count")
            )

    scores_df = sales.aggregate_order_reviews(reviews.filter(is_finite("review_score")))
    return start_upsert_stream(
        table, scores_df.select("order_id", "review_score"), interval, upsert_ratings
    )


def track_latest_history(
    supplied: DataFrame,
    output_dir: str,
    interval: str | None = None,
    history_window: int = HISTORY_WINDOW,
    min_history_days: int = MIN_HISTORY_DAYS,
) -> StreamingTable:
    """Maintain each eligible product's latest scaled history from panel rows and corrections.

    A correction can invalidate a product's minimum or maximum, so the stream stores the
    deduplicated value for every day, plus the minimum and maximum per month. A batch reads daily
    rows only for the months that it updates or that overlap a history window.
    """
    daily_table = open_keyed_table(
        supplied, output_dir, "days", "month", *PRODUCT_DATE_KEYS
    )
    monthly_table = open_keyed_table(
        supplied, output_dir, "months", PRODUCT_COL, "month"
    )
    table = open_keyed_table(supplied, output_dir, "latest_history", PRODUCT_COL)

    def upsert_histories(batch_df: DataFrame) -> None:
        daily_table.upsert(batch_df)
        monthly_table.upsert(
            _aggregate_monthly_ranges(
                daily_table.matching(batch_df.select("month", PRODUCT_COL))
            )
        )
        products_df = batch_df.select(PRODUCT_COL)
        scaling_df = _compute_scaling_params(
            monthly_table.matching(products_df), max(min_history_days, history_window)
        )
        with staged(scaling_df, "scales") as staged_df:
            table.upsert(
                _build_sales_histories(staged_df, daily_table, history_window),
                replacing=products_df,
            )

    cleaned_df = clean_daily_rows(supplied).select(
        _truncate_to_month(), *PRODUCT_DATE_KEYS, "daily_sales"
    )
    return start_upsert_stream(table, cleaned_df, interval, upsert_histories)


def _truncate_to_month() -> Column:
    return F.trunc("date", "month").alias("month")


def _aggregate_monthly_ranges(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy(PRODUCT_COL, "month").agg(
        F.array(F.min("date"), F.max("date")).alias("ends"),
        F.count("*").alias("n_days"),
        F.min("daily_sales").alias("low"),
        F.max("daily_sales").alias("high"),
    )


def _compute_scaling_params(monthly_df: DataFrame, min_days: int) -> DataFrame:
    """Return the last date and min/max sales per product spanning ``min_days``; gaps count as 0."""
    days_active = "datediff(max(ends[1]), min(ends[0])) + 1"
    zero_if_gaps = f"IF(sum(n_days) < {days_active}, 0, NULL)"
    stats_df = monthly_df.groupBy(PRODUCT_COL).agg(
        F.expr(f"{days_active} AS days_active"),
        F.expr("max(ends[1]) AS last_date"),
        F.expr(f"least(min(low), {zero_if_gaps}) AS sales_min"),
        F.expr(f"greatest(max(high), {zero_if_gaps}) AS sales_max"),
    )
    return stats_df.filter(is_eligible(min_days)).drop("days_active")


def _build_sales_histories(
    scaling_df: DataFrame, daily_table: KeyedTable, history_window: int
) -> DataFrame:
    dates = F.sequence(F.date_sub("last_date", history_window - 1), "last_date")
    spine_df = scaling_df.select("*", F.explode(dates).alias("date")).select(
        "*", _truncate_to_month()
    )
    return (
        spine_df.join(
            daily_table.matching(spine_df.select(daily_table.keys)),
            daily_table.keys,
            "left",
        )
        .withColumn(
            "scaled", minmax_scale("coalesce(daily_sales, 0)", "sales_min", "sales_max")
        )
        .groupBy(scaling_df.columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(date, scaled))).scaled AS sales_history"
            )
        )
    )


def _bucket_by_order(lines_df: DataFrame) -> KeyedTable:
    """Bucket static order lines by order once at stream startup to avoid a shuffle per batch."""
    spark = lines_df.sparkSession
    temp_dir = create_temp_dir(spark, "lines")
    table = KeyedTable(
        spark, temp_dir, ["order_id", PRODUCT_COL], get_shuffle_partitions(spark)
    )
    table.upsert(lines_df)
    return table
