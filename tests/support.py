"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from datetime import datetime
from pathlib import Path

import duckdb

from forgelake.sources.inputs import input_path
from forgelake.sources.schemas import INPUT_TABLES


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps as naive UTC datetimes."""
    return _table_to_tuples(df.toArrow())


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query against the input tables and return its rows as tuples."""
    return _table_to_tuples(_query_arrow_table(sql, data_dir))


def assert_matches_sql(df, sql, data_dir):
    expected = _query_arrow_table(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, _table_to_tuples(expected))


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def get_file_mtimes(location):
    """Map the relative path of each non-hidden file under ``location`` to its modification time."""
    root = Path(location.path)
    files = (
        path for path in root.rglob("*") if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df):
    """Execute the query and return its final physical plan as a string."""
    df.collect()
    return get_physical_plan(df)


def _query_arrow_table(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{input_path(data_dir, table_name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def _table_to_tuples(table):
    columns = (column.to_pylist() for column in table.columns)
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def _sort_key(row):
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
