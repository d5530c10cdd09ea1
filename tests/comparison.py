"""Helpers for comparing DataFrames with each other, with literal rows and with DuckDB query results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and comparing doubles to nine digits."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, _sorted_rows(expected))


def assert_same_rows(actual: pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles to nine digits."""
    assert actual.num_rows == len(
        expected
    ), f"{actual.num_rows} rows, starting {_sorted_rows(actual)[:20]}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), sorted(expected, key=_sort_key), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    def to_sortable(value: object) -> object:
        if isinstance(value, datetime):
            return value.timestamp()
        return repr(value) if isinstance(value, list | dict) else value

    return tuple((value is not None, to_sortable(value)) for value in row)


def _values_match(actual: object, expected: object) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return isinstance(actual, tuple) and all(map(_values_match, actual, expected))
