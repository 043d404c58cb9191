"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from catalogrec.schemas import RAW_TABLE_SCHEMAS
from catalogrec.sources.tables import create_local_df


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def run_duckdb_query(folder, query):
    """Return the DuckDB relation for a SQL query over the raw tables in a folder."""
    connection = duckdb.connect()
    for name in RAW_TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection.sql(query)


def fetch_duckdb_rows(folder, query):
    return run_duckdb_query(folder, query).fetchall()


def read_rows_per_file(table_path, *columns):
    """Read the given columns as one list of tuples per part file, preserving file and row order."""
    parts = (
        pq.read_table(part, columns=list(columns))
        for part in sorted(table_path.glob("part-*"))
    )
    return [[tuple(row.values()) for row in part.to_pylist()] for part in parts]


def assert_stored_in_order(table_path, *columns, descending=False):
    """Assert that the table has multiple distinct keys and is sorted across files, nulls last."""
    keys = [
        [(value is not None if descending else value is None, value) for value in row]
        for file_rows in read_rows_per_file(table_path, *columns)
        for row in file_rows
    ]
    assert keys[0] != keys[-1] and keys == sorted(keys, reverse=descending)


def count_scanned_rows(df):
    """Execute a single-table query and return the number of rows scanned. AQE must be disabled."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def shuffle_files_below(spark, limit):
    """Assert that new shuffle files left by the `with` block total fewer than `limit` bytes."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    assert total_bytes < limit


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def assert_matches_sql(df, folder, query):
    expected = run_duckdb_query(folder, query)
    assert df.columns == list(expected.columns)
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(df, expected):
    """Assert that `df` has exactly the expected rows in any order, comparing floats to nine digits."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
