"""Read and write panels and examples."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.settings import PRODUCT_COL
from shelfcast.sources import files, schemas
from shelfcast.sources.bucketed import read_bucketed, write_bucketed
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.parquet import read_parquet, write_parquet


def get_small_panel_path(full_panel_path: str) -> str:
    """Return the path of the best-seller subset stored next to the full panel."""
    return full_panel_path.rstrip("/").removesuffix(".parquet") + "_small.parquet"


def panel_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written panel exists at ``path``."""
    return (
        files.is_fully_written(spark, path)
        or KeyedTable(spark, path, [PRODUCT_COL]).exists()
    )


def write_panel(panel: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored panel, bucketed by product and sorted by date, and return it."""
    return write_bucketed(schemas.PANEL.conform(panel), path, PRODUCT_COL, "date")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel, either written in full or refreshed incrementally, and validate its schema."""
    keyed_table = KeyedTable(spark, path, [PRODUCT_COL])
    if keyed_table.exists():
        return schemas.PANEL.conform(keyed_table.read())
    files.require_exists(spark, path, schemas.PANEL.name)
    return schemas.PANEL.conform(read_bucketed(spark, path))


def read_custom_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read custom daily sales. A missing revenue column is 0; a missing ``row_seq`` is not added."""
    files.require_exists(spark, path, schemas.CUSTOM_PANEL.name)
    raw_df = spark.read.parquet(files.escape_glob(path))
    panel = schemas.CUSTOM_PANEL.conform(raw_df)
    if "daily_revenue" not in raw_df.columns:
        panel = panel.fillna({"daily_revenue": 0.0})
    return panel if "row_seq" in raw_df.columns else panel.drop("row_seq")


def write_examples(examples: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored examples, partitioned by ``split``, and return them."""
    return write_parquet(examples, path, "split")


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read stored examples; filters on ``split`` benefit from partition pruning."""
    return read_parquet(spark, path, schemas.EXAMPLES)
