"""Read and write UTF-8 CSV with a header (RFC 4180): quotes are doubled, null is an empty field."""

import csv
import io
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.numeric import without_nan
from shelfcast.runtime import get_max_partition_bytes
from shelfcast.sources import files
from shelfcast.sources.csv_records import MultilineCsvReader
from shelfcast.sources.schemas import TableSchema

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {**CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

_HEADER_BYTES = 2**16
# ``from_csv`` ends a record at U+FFFF, so escape it with another noncharacter during parsing.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a directory of CSV files, each with a header."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_single_record(
    spark: SparkSession, path: str, record: Mapping[str, object]
) -> None:
    """Overwrite ``path`` with one CSV file containing a header and a single record."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([record.keys(), record.values()])
    files.write_text(spark, path, buffer.getvalue())


def read_csv(
    spark: SparkSession,
    path: str,
    table: TableSchema,
    line_breaks: bool | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using the ``table`` schema.

    Columns are matched by header name in any order, and extra columns are allowed. Empty strings
    and NaN become null. The read fails on a type mismatch or a file with a different header.

    ``line_breaks`` specifies whether values may contain line breaks. It defaults to true if the
    header has a column that ``table`` declares as free text or does not declare. An uncompressed or
    bzip2 file that is too large for one task is split. If it may contain line breaks, an extra pass
    finds the record boundaries in ranges of ``split_bytes``, which defaults to the session's
    maximum partition size.
    """
    files.require_exists(spark, path, table.name)
    parts = [
        unquote(uri) for uri in spark.read.text(files.escape_glob(path)).inputFiles()
    ]
    header, line_sep = _header(spark, parts)
    table.check(header)
    if line_breaks is None:
        line_breaks = any(
            name in table.free_text or name not in table.columns for name in header
        )
    schema = ", ".join(
        f"`{name.replace('`', '``')}` {table.columns.get(name, 'string')}"
        for name in header
    )

    split_bytes = split_bytes or get_max_partition_bytes(spark)
    if line_breaks and files.has_splittable_file_larger_than(spark, path, split_bytes):
        reader = MultilineCsvReader(spark, path, split_bytes)
        for line, file_id in reader.headers().items():
            if _parse_header(line) != header:
                raise ValueError(
                    f"{reader.path(file_id)} does not have the header {header}"
                )
        if reader.has_line_breaks:
            return _parse_records(reader.records(), schema, table)
        line_breaks = False
    df = spark.read.options(**CSV_OPTIONS).csv(
        files.escape_glob(path),
        schema=schema,
        multiLine=line_breaks,
        lineSep=line_sep if line_breaks else None,
        enforceSchema=len(parts) == 1,
        mode="FAILFAST",
    )
    return _conform_to_schema(df, table)


def _parse_records(records: DataFrame, schema: str, table: TableSchema) -> DataFrame:
    """Parse records into columns. The ``inline`` generator stops later filters from reparsing them."""
    # The parser resets a buffer of ``maxColumns`` fields before every record.
    parser_options = {
        "mode": "FAILFAST",
        "maxColumns": len(StructType.fromDDL(schema)) + 1,
    }
    options = {
        name: str(value) for name, value in (CSV_OPTIONS | parser_options).items()
    }
    fields = F.from_csv(_apply_replacements("record", _ESCAPES), schema, options)
    df = _conform_to_schema(records.select(F.inline(F.array(fields))), table)
    unescapes = [(escape, character) for character, escape in reversed(_ESCAPES)]
    string_cols = [name for name, dtype in table.columns.items() if dtype == "string"]
    return df.withColumns(
        {name: _apply_replacements(name, unescapes) for name in string_cols}
    )


def _apply_replacements(
    col_name: str, replacements: Iterable[tuple[str, str]]
) -> Column:
    column = F.col(col_name)
    for old, new in replacements:
        column = F.replace(column, F.lit(old), F.lit(new))
    return column


def _conform_to_schema(df: DataFrame, table: TableSchema) -> DataFrame:
    double_cols = [name for name, dtype in table.columns.items() if dtype == "double"]
    return table.conform(df).withColumns(
        {name: without_nan(name) for name in double_cols}
    )


def _header(spark: SparkSession, parts: list[str]) -> tuple[list[str], str]:
    """Return the column names and line separator of the first non-empty file.

    The separator is passed to Spark explicitly because auto-detection also rewrites CRLF in quotes.
    """
    for part in sorted(parts):
        line = files.read_head(spark, part, _HEADER_BYTES).partition(b"\n")[0]
        if names := _parse_header(line):
            return names, "\r\n" if line.endswith(b"\r") else "\n"
    return [], "\n"


def _parse_header(line: bytes) -> list[str]:
    return next(csv.reader([line.decode("utf-8-sig")]))
