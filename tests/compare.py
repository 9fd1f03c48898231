"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_values_equal(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def column_to_matrix(table: pa.Table, column: str) -> np.ndarray:
    """Convert an array column to a NumPy matrix."""
    return np.array(table[column].to_pylist(), dtype=float)


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_values_equal(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_values_equal(actual.flatten(), expected.flatten(), name)
        return
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type}, expected {expected.type}"
    values = [array.to_numpy(zero_copy_only=False) for array in (actual, expected)]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-11, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)
