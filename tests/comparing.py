"""Helpers for order-independent comparison of Spark and DuckDB query results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trendloom.duckdb_sql import expand
from trendloom.sources.schemas import SOURCE_SCHEMAS


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query on the source tables, expanding ``${name}`` to that library SQL file."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(expand(sql)).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame | pa.Table, source_dir: str, query_name: str
) -> None:
    """Assert that ``actual`` matches the result of the named SQL file."""
    assert_results_equal(actual, run_sql(source_dir, f"FROM ${{{query_name}}}"))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (1,) if value is None else (2,) if value != value else (0, value)
        for value in row
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected
