"""Read and write Parquet tables with declared schemas."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfcast.runtime import create_arrow_table
from shelfcast.sources import files
from shelfcast.sources.schemas import TableSchema


def get_table_path(directory: str, table: TableSchema) -> str:
    """Return the path of ``table`` in a directory of Parquet tables."""
    return files.join(directory, f"{table.name}.parquet")


def is_parquet(path: str) -> bool:
    """Return whether a file or directory has the ``.parquet`` extension."""
    return str(path).rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    """Read ``path`` using the ``table`` schema, raising if it or a required column is missing."""
    files.require_exists(spark, path, table.name)
    return table.conform(spark.read.parquet(files.escape_glob(path)))


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites the entire table at ``path`` and writes a success marker.

    The path must end in ``.parquet``, so a wrong argument cannot overwrite an unrelated directory.
    """
    if not is_parquet(path):
        raise ValueError(f"a table's path must end in .parquet: {path}")
    writer = df.write.mode("overwrite").options(**files.SUCCESS_MARKER_OPTIONS)
    return writer.option("partitionOverwriteMode", "static")


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    create_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))
    return written_df.selectExpr(*df.columns)


def write_row(
    spark: SparkSession, path: str, name: str, table: TableSchema, row: Mapping
) -> None:
    """Append one row to the table at ``path``; reusing a ``name`` overwrites that row."""
    buffer = pa.BufferOutputStream()
    pq.write_table(create_arrow_table([row], table.ddl), buffer)
    files.write_bytes(
        spark, files.join(path, f"{name}.parquet"), buffer.getvalue().to_pybytes()
    )
