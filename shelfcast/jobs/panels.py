"""Build, import and subset the stored daily panel, and load examples from it."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.layout import OutputLayout, Stored
from shelfcast.operators import panel, sales
from shelfcast.operators.custom_panel import clean_daily_rows, with_row_seq
from shelfcast.operators.examples import ExampleSet
from shelfcast.operators.profiles import panel_profile
from shelfcast.runtime import RowCounter
from shelfcast.settings import (
    NUM_BEST_SELLERS,
    DEFAULT_WINDOW,
    MIN_HISTORY_DAYS,
    WindowSpec,
)
from shelfcast.sources.panels import (
    read_panel,
    read_custom_panel,
    get_small_panel_path,
    write_panel,
)
from shelfcast.sources.raw import read_raw_tables

logger = logging.getLogger(__name__)


def shop_panel(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    min_history_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Build the daily product panel from the shop's raw tables as a single lazy plan."""
    daily_sales = sales.daily_totals(sales.delivered_items(orders, items, reviews))
    return panel.build_panel(daily_sales, min_history_days=min_history_days)


def build_daily_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_history_days: int = MIN_HISTORY_DAYS,
    file_names: Mapping[str, str] | None = None,
) -> Stored:
    """Build and write the panel from the four raw exports, overwriting any existing panel.

    Nothing is written unless all four exist and have their required columns. The report contains
    each input's row count and the panel's row count, product count and date range.
    """
    raw = read_raw_tables(spark, input_dir, file_names)
    counter = RowCounter()
    inputs = [
        counter.watch(name, getattr(raw, name))
        for name in ("orders", "items", "reviews")
    ]
    path = OutputLayout(output_dir).panel
    stored = write_panel(shop_panel(*inputs, min_history_days), path)
    input_rows = {**counter.counts(), "products": raw.products.count()}
    return _build_stored_result(path, stored, input_rows=input_rows)


def import_custom_panel(
    spark: SparkSession,
    source: str,
    output_dir: str,
    min_history_days: int = MIN_HISTORY_DAYS,
) -> Stored:
    """Import user-supplied daily sales as the stored panel, overwriting any existing panel.

    Revenue is optional. ``row_seq`` is required only if a day has conflicting duplicates.
    The report reconciles row counts: rows dropped for a null key, superseded by a later record,
    dropped because their series is too short, or added by gap filling.
    """
    counter = RowCounter()
    input_df = counter.watch("supplied", with_row_seq(read_custom_panel(spark, source)))
    valid_df = counter.watch("keyed", sales.drop_null_keys(input_df))
    daily_df = counter.watch("days", clean_daily_rows(valid_df))
    eligible_df = counter.watch(
        "kept", panel.filter_eligible(daily_df, min_history_days=min_history_days)
    )
    path = OutputLayout(output_dir).panel
    stored = write_panel(
        counter.watch("panel", panel.complete_panel(eligible_df)), path
    )
    counts = counter.counts()
    return _build_stored_result(
        path,
        stored,
        supplied_rows=counts["supplied"],
        dropped_rows=counts["supplied"] - counts["keyed"],
        replaced_rows=counts["keyed"] - counts["days"],
        short_series_rows=counts["days"] - counts["kept"],
        filled_rows=counts["panel"] - counts["kept"],
    )


def extract_best_sellers(
    spark: SparkSession, panel_path: str, n: int = NUM_BEST_SELLERS
) -> Stored:
    """Write the rows of the ``n`` best-selling products to a table next to the source panel."""
    path = get_small_panel_path(panel_path)
    return _build_stored_result(
        path, write_panel(panel.top_series(read_panel(spark, panel_path), n), path)
    )


def load_examples(
    spark: SparkSession, panel_path: str, spec: WindowSpec = DEFAULT_WINDOW
) -> ExampleSet:
    """Load examples from a stored panel, raising if the panel or a required column is missing."""
    return ExampleSet.from_panel(read_panel(spark, panel_path), spec)


def _build_stored_result(path: str, stored: DataFrame, **metrics: object) -> Stored:
    report = {**metrics, **panel_profile(panel.series_spans(stored)).first().asDict()}
    logger.info("Stored %s: %s", path, report)
    return Stored(path, stored, report)
