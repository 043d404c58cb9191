"""Compare every deterministic batch query with its reference SQL on edge-case data."""

import inspect
from importlib import import_module

import pytest

from tests.support import assert_matches_sql


def find_queries_with_sql(*packages):
    for package in packages:
        statements = vars(import_module(f"catalogrec.{package}.sql"))
        queries = import_module(f"catalogrec.{package}.queries")
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if not name.startswith("_") and name.upper() in statements:
                if query.__module__ == queries.__name__:
                    yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(
    ("query", "statement"),
    list(find_queries_with_sql("catalog", "playlists", "sound", "recommend")),
)
def test_query_matches_reference_sql(spark, odd_folder, query, statement):
    assert_matches_sql(query(spark, odd_folder), odd_folder, statement)
