"""Helpers for comparing Spark results with reference queries in DuckDB SQL."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from airledger.sources.export import EXPORT_TABLES


def connect_to_export(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    connection.execute("set timezone = 'UTC'")
    for name in EXPORT_TABLES:
        path = Path(export_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {name} as select * from read_parquet('{files}')"
            )
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    schema = pa.schema([(column.name, column.type) for column in actual.schema])
    float_cols = [column.name for column in schema if pa.types.is_floating(column.type)]
    exact_cols = [name for name in schema.names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    if not actual.select(exact_cols).equals(expected.select(exact_cols)):
        for actual_row, expected_row in zip(
            actual.select(exact_cols).to_pylist(),
            expected.select(exact_cols).to_pylist(),
        ):
            assert actual_row == expected_row, f"{actual_row} != {expected_row}"
    pd.testing.assert_frame_equal(
        actual.select(float_cols).to_pandas(),
        expected.select(float_cols).to_pandas(),
        rtol=1e-9,
        atol=1e-7,
    )
