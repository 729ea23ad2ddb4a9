"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from wellcast.plans.statements import load_job_sql


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(
        df.collect(), [tuple(row.values()) for row in expected.to_pylist()]
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, allowing for floating-point rounding in sums."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            tuple(actual_row), tuple(expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return a == b


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def run_reference_sql(job, data_dir):
    """Run a job's reference SQL in DuckDB and return a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(load_job_sql(job)).to_arrow_table().to_pandas()
