"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _to_naive_utc(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically. Floats are compared last so that rounding errors don't affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order and converting timestamps to naive UTC."""
    return _to_tuples(_to_naive_utc(df.toArrow()))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists of tuples contain the same rows, including duplicates, in any order."""
    actual = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = sort_rows(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return _to_naive_utc(connection.sql(sql).to_arrow_table())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the SQL query's result."""
    actual = _to_naive_utc(df.toArrow())
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0, "these tables give the query nothing to get right"
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
