"""Helpers for building small DataFrames and overriding Spark config in tests."""

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.runtime import create_summary_df
from shelfcast.sources.schemas import TableSchema

DAILY_SCHEMA = (
    "product_id string, date date, daily_sales bigint, daily_revenue double,"
    " avg_rating double, review_count bigint"
)


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after Monday, 1 January 2018."""
    return dt.date(2018, 1, 1) + dt.timedelta(days=offset)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(ddl).names
    return create_summary_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), ddl
    )


def make_table_df(
    spark: SparkSession, schema: TableSchema, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with ``schema``, populating only the space-separated ``columns``."""
    return create_summary_df(
        spark, (dict(zip(columns.split(), row)) for row in rows), schema.ddl
    )


def make_daily_df(spark: SparkSession, sales: dict[str, dict[int, int]]) -> DataFrame:
    """Create daily totals from ``{product: {day offset: units}}``; odd offsets have ratings."""
    rows = (
        (
            product,
            day(offset),
            units,
            2.0 * units,
            4.0 * (offset % 2),
            units * (offset % 2),
        )
        for product, units_by_day in sales.items()
        for offset, units in units_by_day.items()
    )
    return make_df(spark, DAILY_SCHEMA, rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or tuple(df.columns)
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


@contextmanager
def session_settings(
    spark: SparkSession, overrides: dict[str, object]
) -> Iterator[None]:
    """Override Spark SQL config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
