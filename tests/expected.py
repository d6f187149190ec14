"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from linemill.sources.tables import SCHEMAS


def run_reference_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows > 0
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        approx_row = (
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert actual_row == tuple(approx_row)
