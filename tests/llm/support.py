"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from catalogrec.llm.corpus import TABLE_SCHEMAS
from tests.support import assert_same_rows, create_df


def documents(spark, rows):
    return create_df(spark, rows, "doc_id long, text string")


def generate_random_words(count, seed):
    """Return random lowercase words that are unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def generate_random_text(count, seed):
    return " ".join(generate_random_words(count, seed))


def add_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clutter") for name in names})


def collect_by_id(df, *columns):
    """Collect a dict mapping the first column to the given column, or to a tuple of several."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    plan = get_physical_plan(df)
    assert not any(
        marker in plan for marker in ("Python", "Pandas", "InArrow", "ExistingRDD")
    )


def write_corpus(folder, **tables):
    """Write every corpus table to Parquet from row tuples. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def read_table_rows(folder, name):
    table = pq.read_table(Path(folder) / f"{name}.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_matches_sql(df, folder, query):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.register(name, pq.read_table(Path(folder) / f"{name}.parquet"))
    expected = connection.sql(query)
    assert df.columns == list(expected.columns)
    assert_same_rows(df, expected.fetchall())
