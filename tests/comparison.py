"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by the non-double columns, which both engines compute exactly."""
    key_mask = [not pa.types.is_float64(field.type) for field in table.schema]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value, is_key in zip(row, key_mask) if is_key
        ],
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        for name, left, right in zip(actual.column_names, actual_row, expected_row):
            both_floats = isinstance(left, float) and isinstance(right, float)
            assert left == right or (
                both_floats and np.isclose(left, right, rtol=1e-9, atol=1e-12)
            ), (name, actual_row, expected_row)
