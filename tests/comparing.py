"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from rollcall.sources.archive import TABLES


def connect(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection


def run_sql(statement, data_dir):
    return connect(data_dir).sql(statement).to_arrow_table()


def _sort_table(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in sort_fields)
    connection = duckdb.connect()
    connection.register("compared", table)
    return connection.sql(f"FROM compared ORDER BY {order_by}").to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
                assert row[name] == expected_row[name], (name, row, expected_row)


def assert_rows(table, expected):
    """Assert that a DataFrame or Arrow table has exactly the expected rows (tuples or dicts)."""
    actual = table if isinstance(table, pa.Table) else table.toArrow()
    columns = actual.column_names
    expected_rows = [
        (
            {name: row[name] for name in columns}
            if isinstance(row, dict)
            else dict(zip(columns, row, strict=True))
        )
        for row in expected
    ]
    assert_same_table(
        actual, pa.Table.from_pylist(expected_rows, _sort_table(actual).schema)
    )
