"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet file in a directory."""
    conn = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return conn


def assert_matches_sql(df, data_dir, sql):
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        assert df.columns == list(expected.columns)
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sorted_rows(rows):
    normalized = [
        tuple(map(_normalize_value, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(normalized, key=_sort_key)


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row):
    non_float_key = repr([0.0 if isinstance(value, float) else value for value in row])
    return non_float_key, [
        (math.isnan(value), round(value, 7))
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
