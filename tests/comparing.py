"""Helpers for comparing Spark results with their SQL specifications and inspecting query plans."""

import json
import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa

from kerbwatt import specs
from kerbwatt.sources.raw import SCHEMAS


def run_sql(statement, data_dir):
    """Run a DuckDB statement against a directory of raw tables and return an Arrow table."""
    releases = sorted(Path(data_dir).glob("releases/*.json"))
    manifest = json.loads(releases[-1].read_text())["tables"] if releases else {}
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            folder = (
                manifest[table]["folder"] if table in manifest else f"{table}.parquet"
            )
            path = Path(data_dir, folder)
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(statement))


@cache
def run_spec(spec, data_dir):
    """Run a SQL specification and return the expected result."""
    return run_sql(specs.build_statement(spec), data_dir)


def _sorted_rows(table):
    def sort_key(row):
        exact = [(x is None, x) for x, is_float in zip(row, float_mask) if not is_float]
        approx = [
            (x is None, round(x or 0, 5))
            for x, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, approx

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_meets_spec(df, spec, data_dir):
    """Assert that a DataFrame matches the named specification run against ``data_dir``."""
    assert_tables_equal(df.toArrow(), run_spec(spec, str(data_dir)))


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df):
    """Execute a DataFrame and return the physical plan that Spark used."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Return the output of :func:`get_executed_plan` without the initial AQE plan."""
    return get_executed_plan(df).split("\n+- == Initial Plan ==")[0]


def count_scanned_rows(df):
    """Count the rows output by a DataFrame's scans. Adaptive query execution must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_indexed_columns(spark, database, table):
    """Map each indexed column to whether its index is unique, according to JDBC metadata."""
    with database._transaction(spark) as connection:
        names = database.schema.upper(), table.upper()
        indexes = connection.getMetaData().getIndexInfo(None, *names, False, True)
        is_unique = {}
        while indexes.next():
            is_unique[indexes.getString("COLUMN_NAME")] = not indexes.getBoolean(
                "NON_UNIQUE"
            )
        return is_unique
