"""Test helpers for comparing results and querying input tables with DuckDB."""

from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@cache
def _get_connection(source_dir: str):
    connection = duckdb.connect()
    for table_path in Path(source_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def sql(source_dir: str, query: str):
    """Query the input tables and return a DuckDB relation."""
    return _get_connection(source_dir).sql(query)


def query_as_dicts(source_dir: str, query: str) -> list[dict]:
    relation = sql(source_dir, query)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        floats = [round(value, 6) for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=tolerance, abs=tolerance)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, source_dir: str, query: str, tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    expected = sql(source_dir, query)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, types)
    ), f"{actual.dtypes} is not {expected.columns}, {types}"
    assert_same_rows(actual, expected.fetchall(), tolerance)


def data_file_mtimes(directory: str) -> dict[str, int]:
    """Map each data file under a directory to its modification time, excluding journals and marker files."""
    mtimes = {
        path.relative_to(directory): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*")
    }
    return {
        str(path): mtime
        for path, mtime in mtimes.items()
        if not any(part[0] in "._" for part in path.parts)
    }
