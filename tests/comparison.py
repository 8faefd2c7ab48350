"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-7
ABSOLUTE_TOLERANCE = 1e-7


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        location = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{location}'")
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        is_match = len(left) == len(right) and all(map(_is_close, left, right))
        assert (
            is_match
        ), f"found {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_rows(expected))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        within_tolerance = math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
        return within_tolerance or (math.isnan(left) and math.isnan(right))
    return left == right


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that rounding differences cannot change the order."""
    exact_values = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]
