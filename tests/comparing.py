"""Helpers for collecting and comparing query results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def values(df, column):
    return [value for (value,) in collect_sorted_tuples(df, column)]


def read_table_rows(data_dir, *table_names):
    tables = [pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names]
    return [row for table in tables for row in table.to_pylist()]


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the Parquet tables in `data_dir` and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row)
        assert all(map(_same_value, row, expected_row)), f"{row} != {expected_row}"


def data_files(folder):
    """Return the relative paths of the data files. Spark generates new names on every write."""
    return {
        str(path.relative_to(folder.path)) for path in Path(folder.path).rglob("part-*")
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _same_value(value, expected):
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(value) is type(expected) and value == expected


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
