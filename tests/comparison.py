"""Helpers for comparing query results with independently computed reference results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tests.builders import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with floats last, so that rounding errors do not change the row order."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [value is None for value in row], [
        value for value in values if value is not None
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, value types and rows as the SQL query's result."""
    expected_columns, expected = run_sql(sql, data_dir)
    actual = collect_rows(df)
    assert df.columns == expected_columns, f"{df.columns} are not {expected_columns}"
    assert_same_rows(actual, expected)
    row_types = [{tuple(map(type, row)) for row in rows} for rows in (actual, expected)]
    assert row_types[0] == row_types[1], f"{row_types[0]} are not {row_types[1]}"
