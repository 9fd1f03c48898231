"""Access to the input Parquet tables and the intermediate results shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.layout import OutputLayout
from shelfcast.jobs.panels import load_examples
from shelfcast.operators import augmentation, custom_panel, evaluation, panel, sales
from shelfcast.operators.examples import ExampleSet, pack_series
from shelfcast.operators.splits import Timeline
from shelfcast.runtime import map_concurrently, create_temp_dir
from shelfcast.settings import CATEGORY_COL, PRODUCT_COL
from shelfcast.sources import files, schemas
from shelfcast.sources.panels import read_custom_panel, write_panel
from shelfcast.sources.parquet import read_parquet, get_table_path
from shelfcast.sources.schemas import TableSchema
from shelfcast.sources.synthetic import StoredSamples, read_synthetic


class Inputs:
    """Reader for the ``<name>.parquet`` tables in ``folder``. Tables are read on demand."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table: TableSchema) -> str:
        """Return the path of a table."""
        return get_table_path(self.folder, table)

    def has(self, *tables: TableSchema) -> bool:
        """Return whether all the given tables exist."""
        return all(files.exists(self.spark, self.path(table)) for table in tables)

    def read(self, table: TableSchema) -> DataFrame:
        """Read a table with its declared schema."""
        return read_parquet(self.spark, self.path(table), table)

    def store(self, panel_df: DataFrame) -> str:
        """Write a panel to a new temporary directory and return its path."""
        path = OutputLayout(create_temp_dir(self.spark, "panel")).panel
        write_panel(panel_df, path)
        return path

    def shop_units(self, rated: bool = False) -> DataFrame:
        """Return the shop's delivered order items. Reviews are read only if ``rated`` is true."""
        tables = [schemas.ORDERS, schemas.ITEMS, *([schemas.REVIEWS] if rated else [])]
        return sales.delivered_items(*map_concurrently(self.spark, self.read, tables))

    def shop_days(self, key: str = PRODUCT_COL, rated: bool = False) -> DataFrame:
        """Return the shop's daily totals per product or per category."""
        daily_df = sales.daily_totals(self.shop_units(rated))
        if key == CATEGORY_COL:
            return sales.category_totals(daily_df, self.read(schemas.PRODUCTS))
        return daily_df

    def shop_spans(self) -> DataFrame:
        """Return the date range and sales ``volume`` of each product in the shop panel."""
        return panel.eligible_spans(
            sales.drop_null_keys(self.shop_units()), totals=["count(*) AS volume"]
        )

    def shop_panel(self) -> DataFrame:
        """Build the daily panel from the shop's sales and reviews."""
        return panel.build_panel(self.shop_days(rated=True))

    def shop_examples(self, key: str = PRODUCT_COL, rated: bool = False) -> ExampleSet:
        """Build the example set for the shop panel."""
        return ExampleSet.from_sales(self.shop_days(key, rated), key=key)

    @cached_property
    def supplied(self) -> DataFrame:
        """The raw, user-supplied custom panel."""
        return read_custom_panel(self.spark, self.path(schemas.CUSTOM_PANEL))

    def custom_days(self) -> DataFrame:
        """Return the custom panel as cleaned daily totals."""
        return custom_panel.clean_daily_rows(self.supplied)

    def custom_panel(self) -> DataFrame:
        """Convert the custom panel to the standard panel format."""
        return panel.build_panel(self.custom_days())

    @cached_property
    def custom_timeline(self) -> Timeline:
        """The custom panel's train/val/test split, computed from only its two key columns."""
        return Timeline(panel.eligible_spans(sales.drop_null_keys(self.supplied)))

    def custom_examples(self) -> ExampleSet:
        """Build the custom panel's examples as one lazy plan, intended for a single pass."""
        return ExampleSet(pack_series(self.custom_panel()), self.custom_timeline)

    def packed_custom_examples(self) -> ExampleSet:
        """Build the custom panel's examples for reuse across multiple passes."""
        return ExampleSet.from_panel(self.custom_panel())

    def stored_custom_examples(self) -> ExampleSet:
        """Write the custom panel and load its examples from storage, as the jobs do."""
        return load_examples(self.spark, self.store(self.custom_panel()))

    def samples(self) -> StoredSamples:
        """Read the stored synthetic samples."""
        return read_synthetic(self.spark, self.path(schemas.SYNTHETIC_SAMPLES))

    def weeks(self) -> DataFrame:
        """Union the custom training examples and valid synthetic samples, labelled by ``origin``."""
        real_df = self.custom_examples().table("train")
        return augmentation.union_with_origin(real_df, self.samples().examples())

    def scored(self) -> DataFrame:
        """Return the stored model outputs that are valid for evaluation."""
        return evaluation.filter_valid_outputs(self.read(schemas.MODEL_OUTPUTS))
