"""Read the shop's four raw exports: orders, order items, reviews and products."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import map_concurrently
from shelfcast.sources import files, schemas
from shelfcast.sources.headed_csv import read_csv
from shelfcast.sources.parquet import is_parquet, read_parquet

RAW_TABLES = {
    "orders": schemas.ORDERS,
    "items": schemas.ITEMS,
    "reviews": schemas.REVIEWS,
    "products": schemas.PRODUCTS,
}
_SUFFIXES = (".csv", ".csv.bz2", ".csv.gz", ".parquet")


class RawTables(NamedTuple):
    """The four raw exports, conformed to their declared schemas."""

    orders: DataFrame
    items: DataFrame
    reviews: DataFrame
    products: DataFrame


def read_raw_tables(
    spark: SparkSession, directory: str, file_names: Mapping[str, str] | None = None
) -> RawTables:
    """Read the four exports in ``directory``, raising if an export or required column is missing.

    Each export is named ``<table>.parquet`` or ``<table>.csv``, the latter optionally with ``.bz2``
    or ``.gz``. ``file_names`` overrides names by table key, e.g. ``{"orders": "orders_2024.csv"}``.
    """
    overrides = file_names or {}
    unknown_keys = sorted(set(overrides) - set(RAW_TABLES))
    if unknown_keys:
        raise ValueError(
            f"unknown exports {unknown_keys}; expected some of {list(RAW_TABLES)}"
        )

    def read_table(table_key: str) -> DataFrame:
        return read_raw_table(spark, directory, table_key, overrides.get(table_key))

    return RawTables(*map_concurrently(spark, read_table, RAW_TABLES))


def read_raw_table(
    spark: SparkSession, directory: str, table_key: str, file_name: str | None = None
) -> DataFrame:
    """Read one export by its table key: 'orders', 'items', 'reviews' or 'products'."""
    table = RAW_TABLES[table_key]
    candidates = (
        [file_name] if file_name else [table.name + suffix for suffix in _SUFFIXES]
    )
    for name in candidates:
        path = files.join(directory, name)
        if files.exists(spark, path):
            read_fn = read_parquet if is_parquet(name) else read_csv
            return read_fn(spark, path, table)
    raise FileNotFoundError(
        f"{table.name} is missing: no {' or '.join(candidates)} in {directory}"
    )
