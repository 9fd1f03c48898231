"""Queries that build the daily panel and profile its inputs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs import panels as jobs
from shelfcast.operators import custom_panel, panel, profiles, sales
from shelfcast.operators.splits import Timeline
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import materialize, create_temp_dir
from shelfcast.settings import CATEGORY_COL, PRODUCT_DATE_KEYS, PRODUCT_COL
from shelfcast.sources import panels as stored_panels
from shelfcast.sources import schemas
from shelfcast.sources.raw import read_raw_tables


def write_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the shop's gap-filled, scaled daily product panel and read it back."""
    inputs = Inputs(spark, sf_dir)
    return stored_panels.read_panel(spark, inputs.store(inputs.shop_panel()))


def read_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the custom panel and read it back with the schema validation that every job uses."""
    inputs = Inputs(spark, sf_dir)
    return stored_panels.read_panel(spark, inputs.store(inputs.custom_panel()))


def import_custom_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import user-supplied daily sales as a standard panel, reporting how each row was handled."""
    source_path = Inputs(spark, sf_dir).path(schemas.CUSTOM_PANEL)
    return jobs.import_custom_panel(
        spark, source_path, create_temp_dir(spark, "import")
    ).rows


def validate_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report date gaps, duplicate dates and missing values per product in the custom panel."""
    return custom_panel.validate_panel(Inputs(spark, sf_dir).supplied)


def source_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and products in each input table and after each stage of the panel build."""
    return profiles.source_profile(read_raw_tables(spark, sf_dir))


def sales_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per delivered unit, with its purchase date, order rating and category."""
    inputs = Inputs(spark, sf_dir)
    return sales.join_products(
        inputs.shop_units(rated=True), inputs.read(schemas.PRODUCTS)
    ).select(
        "order_id",
        "order_item_no",
        PRODUCT_COL,
        "price",
        "order_purchase_timestamp",
        "date",
        "review_score",
        "review_creation_date",
        CATEGORY_COL,
    )


def order_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate reviews into a mean rating and first review date per reviewed order."""
    return sales.aggregate_order_reviews(Inputs(spark, sf_dir).read(schemas.REVIEWS))


def sparse_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate units, revenue and ratings by product and sales date, with no minimum history."""
    return Inputs(spark, sf_dir).shop_days(rated=True)


def series_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's sales date range and whether it is long enough to be modelled."""
    daily_df = Inputs(spark, sf_dir).shop_days()
    spans_df = panel.series_spans(daily_df, totals=["count(*) AS selling_days"])
    return spans_df.withColumn("eligible", panel.is_eligible())


def scale_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-product statistics for scaling new data or converting forecasts back to units."""
    return panel.scale_stats(Inputs(spark, sf_dir).shop_days(rated=True))


def train_only_scaling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale the panel using only training-period statistics to prevent data leakage."""
    daily_df = materialize(Inputs(spark, sf_dir).shop_days(rated=True), "days")
    timeline = Timeline(panel.eligible_spans(daily_df))
    scaled_df = panel.build_panel(
        daily_df, fit_until=timeline.periods["train"].last_date or dt.date.min
    )
    columns = (*PRODUCT_DATE_KEYS, "split", "daily_sales_norm", "review_count_norm")
    return timeline.with_split(scaled_df).select(*columns)


def category_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the panel at category level, for products too sparse to forecast individually."""
    return panel.build_panel(
        Inputs(spark, sf_dir).shop_days(CATEGORY_COL, rated=True), CATEGORY_COL
    )


def top_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the panel rows of the 50 best sellers alongside the full panel and return them."""
    inputs = Inputs(spark, sf_dir)
    return jobs.extract_best_sellers(spark, inputs.store(inputs.shop_panel())).rows


def panel_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and date range of the 'full' panel and its 'small' best-seller subset."""
    spans_df = materialize(Inputs(spark, sf_dir).shop_spans(), "spans")
    full_profile_df, small_profile_df = (
        profiles.panel_profile(df).select(F.lit(name).alias("panel"), "*")
        for name, df in (("full", spans_df), ("small", panel.best_sellers(spans_df)))
    )
    return full_profile_df.union(small_profile_df)


def approx_sales_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly units sold and approximate distinct counts of orders, products and dates."""
    return profiles.approx_sales_profile(Inputs(spark, sf_dir).shop_units())


def approx_volume_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket products into low, medium and high volume tiers using approximate quartiles."""
    return profiles.approx_volume_tiers(Inputs(spark, sf_dir).shop_units())


def rating_sales_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate ratings with the following week's sales for each product in the custom panel."""
    daily_df = Inputs(spark, sf_dir).custom_days()
    return profiles.rating_sales_correlation(panel.filter_eligible(daily_df))
