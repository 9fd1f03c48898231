"""Read and write synthetic samples: real conditioning features with a generated target week.

A file has either one row per draw, or one row per example with ``n_draws`` ``synthetic_weeks``. The
second layout avoids repeating the features for every draw. Both are read as one row per draw.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.arrays import is_complete
from shelfcast.runtime import add_codegen_boundary
from shelfcast.settings import (
    PRODUCT_DATE_KEYS,
    DEFAULT_WINDOW,
    EXAMPLE_ARRAY_COLS,
    PRODUCT_COL,
    WindowSpec,
)
from shelfcast.sources import files
from shelfcast.sources.parquet import is_parquet, write_parquet
from shelfcast.sources.schemas import SYNTHETIC_SAMPLES

PER_DRAW, PER_EXAMPLE = "per_draw", "per_example"

# YYYY-MM-DD, optionally followed by a valid HH:MM:SS, and nothing else.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_STORED_COLUMN_NAMES = {
    **{name: name for name in EXAMPLE_ARRAY_COLS},
    "target_sales": "synthetic_sales",
}


@dataclass(frozen=True)
class StoredSamples:
    """The rows of a sample file, split into valid and malformed rows."""

    rows: DataFrame
    spec: WindowSpec = DEFAULT_WINDOW

    def is_usable(self) -> Column:
        """Return true where all four arrays have the expected length and only finite values."""
        widths = self.spec.widths.items()
        return reduce(
            and_,
            (is_complete(_STORED_COLUMN_NAMES[name], width) for name, width in widths),
        )

    def examples(self) -> DataFrame:
        """Return the valid rows as training examples; unparseable dates become null."""
        array_cols = [
            F.expr(f"{source} AS {name}")
            for name, source in _STORED_COLUMN_NAMES.items()
        ]
        valid_df = add_codegen_boundary(self.rows.filter(self.is_usable()))
        return valid_df.select(
            "sample_id", PRODUCT_COL, self._day().alias("date"), *array_cols
        )

    def malformed(self) -> DataFrame:
        """Return the rows that fail validation, unmodified."""
        return self.rows.filter(~self.is_usable())

    def _day(self) -> Column:
        if dict(self.rows.dtypes)["date"] != "string":
            return F.to_date("date")
        return F.when(
            F.col("date").rlike(_DATE_PATTERN),
            F.expr("try_cast(left(date, 10) AS date)"),
        )


def read_synthetic(
    spark: SparkSession, path: str, spec: WindowSpec = DEFAULT_WINDOW
) -> StoredSamples:
    """Read a sample file, raising on an unsupported format or a missing required column.

    If there is no ``sample_id`` column, it is derived by hashing the product, date and draw, or
    the file path and row index when there is no ``draw`` column.
    """
    _validate_format(path)
    files.require_exists(spark, path, SYNTHETIC_SAMPLES.name)
    raw_df = spark.read.parquet(files.escape_glob(path))
    SYNTHETIC_SAMPLES.check(_explode_draws(raw_df).columns)
    # Widening float columns in the Parquet reader is much faster than casting row by row.
    widened_types = dict.fromkeys(_STORED_COLUMN_NAMES.values(), "array<double>")
    schema = ", ".join(
        f"`{name}` {widened_types.get(name, dtype)}" for name, dtype in raw_df.dtypes
    )
    df = _explode_draws(spark.read.schema(schema).parquet(files.escape_glob(path)))
    if "sample_id" not in df.columns:
        metadata_cols = ("_metadata.file_path", "_metadata.row_index")
        key_cols = (
            (*PRODUCT_DATE_KEYS, "draw") if "draw" in df.columns else metadata_cols
        )
        df = df.withColumn("sample_id", F.xxhash64(*key_cols))
    return StoredSamples(df, spec)


def write_synthetic(samples: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``samples`` in their current layout and return one row per draw."""
    _validate_format(path)
    SYNTHETIC_SAMPLES.check(_explode_draws(samples).columns)
    return _explode_draws(write_parquet(samples, path))


def _explode_draws(df: DataFrame) -> DataFrame:
    packed_cols = {"n_draws", "synthetic_weeks"}
    if "synthetic_sales" in df.columns or not packed_cols <= set(df.columns):
        return df
    # Keep a row with no weeks as a single malformed draw instead of dropping it.
    draws_df = df.selectExpr("*", "explode(sequence(1, greatest(n_draws, 1))) AS draw")
    week = F.expr("get(synthetic_weeks, draw - 1)").cast("array<double>")
    return draws_df.withColumn("synthetic_sales", week).drop(*packed_cols)


def _validate_format(path: str) -> None:
    if not is_parquet(path):
        raise ValueError(
            f"unknown sample format, expected a .parquet file or folder: {path}"
        )
