"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillcast.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(key: str, df: DataFrame) -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def is_close(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        same_fields = actual.keys() == expected.keys()
        return same_fields and all(
            is_close(actual[name], expected[name]) for name in actual
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def _sort_key(row: dict) -> tuple:
    """Sort by exact values first so that floating-point error does not change the row order."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, (float, list))
    ]
    return exact_values, [
        round(value, 4) for value in values if isinstance(value, float)
    ]
