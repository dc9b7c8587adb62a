"""Helpers for comparing Spark results with each other and with the DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import namedtuple
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from leadyield.crosscheck import build_statement
from leadyield.sources.schemas import SCHEMAS


def run_sql(source: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def fetch_sql_rows(
    source: str, name: str, columns: str = "*", where: str = "true"
) -> list[tuple]:
    """Run the named reference SQL statement and return its rows as named tuples."""
    column_names, rows = run_sql(
        source, f"SELECT {columns} FROM ({build_statement(name)}) WHERE {where}"
    )
    return list(map(namedtuple("Expected", column_names)._make, rows))


def assert_matches_sql(actual_df: DataFrame, source: str, name: str) -> None:
    """Assert that a DataFrame's columns and rows match the named reference SQL statement."""
    expected_columns, expected_rows = run_sql(source, build_statement(name))
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates. Only floats use a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
