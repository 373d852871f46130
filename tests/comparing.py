"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from slotwise.queries.sql import build_sql
from slotwise.sources.schemas import RAW_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``source``."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(source, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def fetch_sql_rows(source: str, query_name: str) -> list[dict]:
    """Run the named SQL query and return its rows as dicts."""
    with connect_duckdb(source) as connection:
        result = connection.sql(build_sql(query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_sql(actual_df: DataFrame, source: str, query_name: str) -> None:
    """Assert that column names, types and rows match the named query, ignoring row order."""
    with connect_duckdb(source) as connection:
        result = connection.sql(build_sql(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert actual_df.dtypes == list(
            zip(result.columns, expected_types, strict=True)
        )
        assert_same_rows(actual_df.collect(), result.fetchall())


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert multiset equality, with a float tolerance for differences in summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b) for a, b in pairs
        ), f"{tuple(actual_row)} is not {tuple(expected_row)}"


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = ["" if _is_non_nan_float(value) else repr(value) for value in row]
    return exact_values, [value for value in row if _is_non_nan_float(value)]


def _values_match(actual: object, expected: object) -> bool:
    if _is_non_nan_float(actual) and _is_non_nan_float(expected):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return repr(actual) == repr(expected)


def _is_non_nan_float(value: object) -> bool:
    return isinstance(value, float) and not math.isnan(value)
