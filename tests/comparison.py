"""Helpers for comparing results with DuckDB output and plain Python values."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from genotally import schemas


def duckdb_tables(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                p for p in pairs if p[0][name] != p[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples."""
    selected = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected.orderBy(*range(1, len(selected.columns) + 1)).collect()
    ]
