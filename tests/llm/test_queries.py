import inspect

import pytest

from catalogrec.llm import queries, sql
from catalogrec.session import map_concurrently
from tests.llm.support import assert_matches_sql, read_table_rows, write_corpus

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}
STATEMENTS = {
    name: getattr(sql, name.upper()) for name in QUERIES if hasattr(sql, name.upper())
}


@pytest.fixture(scope="module")
def odd_corpus(small_folder, tmp_path_factory):
    docs, pages = (
        read_table_rows(small_folder, name) for name in ("documents", "pages")
    )
    texts = [None, "", " \t", "Few words", "few\nWORDS", "- é…\n" * 50]
    texts += [docs[0][1], docs[1][1].upper()]
    docs += [(10_000 + i, text, None, None, None) for i, text in enumerate(texts)]
    extra_pages = [
        (None, None),
        ("no scheme", ""),
        ("HTTP://Example.ORG/en/1?x", pages[0][2]),
    ]
    pages += [(10_000 + i, *page) for i, page in enumerate(extra_pages)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=docs, pages=pages)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, odd_corpus, name):
    assert_matches_sql(QUERIES[name](spark, odd_corpus), odd_corpus, STATEMENTS[name])


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    folder = write_corpus(tmp_path)
    counts = {name: query(spark, folder).count() for name, query in QUERIES.items()}
    assert counts == dict.fromkeys(QUERIES, 0)


def test_queries_return_one_row_for_all_null_row(spark, tmp_path):
    column_counts = {"documents": 5, "pages": 3, "benchmark": 2, "labels": 3}
    folder = write_corpus(
        tmp_path,
        **{name: [[None] * n_columns] for name, n_columns in column_counts.items()},
    )
    counts = map_concurrently(
        spark, lambda name: len(QUERIES[name](spark, folder).collect()), QUERIES
    )
    assert counts == dict.fromkeys(QUERIES, 1)
