"""Read and write training logs: sparse, wide CSV files whose headers differ between runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_over
from shelfcast.operators.joins import lookup
from shelfcast.runtime import with_large_expressions
from shelfcast.sources import files
from shelfcast.sources.headed_csv import write_single_record
from shelfcast.sources.parquet import is_parquet, read_parquet
from shelfcast.sources.schemas import METRIC_LOG

# Only header lines contain a field equal to "step".
_HEADER_PATTERN = r'(^|,)"?step"?(,|$)'
_UNQUOTED_COMMA_PATTERN = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_metric_log(
    spark: SparkSession, path: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read the wide-format logs of all runs from a Parquet table or recursively from CSV files.

    A log is a file that matches ``pattern`` and has a ``step`` column; other files are ignored.
    Spark's CSV reader applies one header to all files, so each line is instead joined to the
    header of its own file. A missing ``run_id`` is derived from the log's directory, and a missing
    ``log_seq`` is assigned in file order.
    """
    if is_parquet(path):
        return read_parquet(spark, path, METRIC_LOG)
    files.require_exists(spark, path, METRIC_LOG.name)
    text_df = spark.read.text(
        files.escape_glob(path), recursiveFileLookup=True, pathGlobFilter=pattern
    )
    lines = text_df.selectExpr(
        "_metadata.file_path AS file", f"replace(value, '{_BYTE_ORDER_MARK}') AS line"
    )
    is_header = F.col("line").contains("step") & F.col("line").rlike(_HEADER_PATTERN)
    records = lines.withColumn("line_no", F.monotonically_increasing_id()).filter(
        ~is_header
    )
    records_with_positions = lookup(
        records.filter("line != ''"),
        _get_column_positions(lines.filter(is_header)),
        "file",
    )
    cells = array_over("nullif(get(fields, places[{i}]), '')", len(METRIC_LOG.columns))
    parsed_df = with_large_expressions(
        records_with_positions, {"fields": _split_csv_line("line"), "cells": cells}
    )

    column_exprs = {
        name: f"CAST(cells[{i}] AS {dtype})"
        for i, (name, dtype) in enumerate(METRIC_LOG.columns.items())
    }
    column_exprs["run_id"] = f"coalesce({column_exprs['run_id']}, folder_id)"
    column_exprs["log_seq"] = f"coalesce({column_exprs['log_seq']}, line_no)"
    return parsed_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def write_log_line(
    spark: SparkSession, directory: str, record: Mapping[str, object]
) -> None:
    """Append one record to the log in ``directory``, as a file named after its ``log_seq``.

    Writing the same record again overwrites the file, so a restarted run never logs duplicates.
    """
    write_single_record(
        spark, files.join(directory, f"metrics-{record['log_seq']:05d}.csv"), record
    )


def _get_column_positions(headers: DataFrame) -> DataFrame:
    """Return each file's directory ID and log column positions (``places``, -1 if absent)."""
    position_exprs = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in METRIC_LOG.columns
    )
    return (
        headers.groupBy("file")
        .agg(F.min("line").alias("line"))
        .withColumn("header", _split_csv_line("line"))
        .selectExpr(
            "file",
            "xxhash64(regexp_extract(file, '(.*)/')) AS folder_id",
            f"array({position_exprs}) AS places",
        )
    )


def _split_csv_line(line_col: str) -> Column:
    # Log values are numeric, so quotes can only enclose a value or appear in an unused column.
    unquoted = F.translate(
        F.regexp_replace(line_col, _UNQUOTED_COMMA_PATTERN, "\n"), '"', ""
    )
    return F.when(F.col(line_col).contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line_col, ",")
    )
