"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

import pytest

from catalogrec.llm import bloom, decontamination, queries
from catalogrec.llm.decontamination import drop_contaminated, find_contamination
from catalogrec.operators import joins
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

QUESTION_TEMPLATE = (
    "{0} carries {3} {5} of ripe apples to the market, where {1} buys {4} {5} from the basket. "
    "How much fruit does {2} still carry home after {6} has left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "Tom", "12", "5", "kg", "Ann"
)
VARIANT_QUESTION = QUESTION_TEMPLATE.format(
    "Mary Jo", "Li", "Mary Jo", "1,250.5", "seven", "pounds", "Li"
)
ESSAY = generate_random_text(100, seed="essay")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, ESSAY),
    (3, "Name the largest moon here"),
    (4, "Why not?"),
    (5, None),
]


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def wrap_in_random_text(passage, words=30):
    return f"{generate_random_text(words, seed=1)}. {passage} {generate_random_text(30, seed=2)}"


@pytest.mark.parametrize("huge_benchmark", [False, True], ids=["broadcast", "shuffled"])
def test_detects_copies_and_consistent_variants(spark, monkeypatch, huge_benchmark):
    if huge_benchmark:
        monkeypatch.setattr(bloom, "MOST_BLOCKS", 1)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    cases = [
        (ORIGINAL_QUESTION, [1], False),
        (ORIGINAL_QUESTION.upper().replace(" ", " |\n"), [1], False),
        (ORIGINAL_QUESTION.title(), [1], False),
        (VARIANT_QUESTION, [1], True),
        (
            QUESTION_TEMPLATE.format(
                "Tom", "Ann", "Tom", "9", "2", "lbs", "Ann"
            ).lower(),
            [1],
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Bob", "Sue", "Bob", "9", "2", "lbs", "Sue"),
            [1],
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Bob", "Sue", "Jim", "9", "2", "lbs", "Eve"),
            [],
            False,
        ),
        (
            QUESTION_TEMPLATE.format("Bob", "Bob", "Bob", "9", "2", "lbs", "Bob"),
            [],
            False,
        ),
        (" ".join(ESSAY.split()[40:53]), [2], False),
        (" ".join(ESSAY.split()[40:52]), [], False),
        (f"{ESSAY} and name the largest moon here", [2, 3], False),
        ("name the largest moon there, why not?", [], False),
    ]
    docs = documents(
        spark,
        [
            (doc_id, wrap_in_random_text(text))
            for doc_id, (text, *_) in enumerate(cases)
        ],
    )
    result = find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS))
    expected = {
        doc_id: (bool(item_ids), item_ids, is_variant)
        for doc_id, (_, item_ids, is_variant) in enumerate(cases)
    }
    assert (
        collect_by_id(result, "contaminated", "item_ids", "reparameterized") == expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    split_item_rows = [(4, "Name the"), (5, "largest moon here")]
    clean = [(1, None), (2, ""), (3, "?!"), *split_item_rows, (6, "other"), (None, "x")]
    contaminated = [
        (6, ORIGINAL_QUESTION),
        (6, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (7, wrap_in_random_text(ORIGINAL_QUESTION, words=300_000)),
    ]
    conflicting_cols = ("key", "_key", "hash", "item_id", "coverage")
    docs = add_conflicting_columns(
        documents(spark, clean + contaminated).coalesce(1), *conflicting_cols
    )
    items = add_conflicting_columns(
        benchmark(
            spark, [*BENCHMARK_ITEMS, (9, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION)]
        ),
        "item",
        "key",
    )
    assert_same_rows(
        find_contamination(docs, items),
        [(doc_id, False, [], 0.0, False) for doc_id, _ in clean]
        + [(doc_id, True, [1], 1.0, False) for doc_id, _ in contaminated],
    )
    assert_same_rows(
        drop_contaminated(docs, items), [(*row, *["clutter"] * 5) for row in clean]
    )


def test_common_phrase_counts_toward_match_without_join_explosion(spark, monkeypatch):
    phrase = "which of the following is the best way to get"
    match_counts = []
    items = [
        (item_id, f"{phrase} {generate_random_text(20, item_id)}")
        for item_id in range(100, 150)
    ]
    texts = [
        " ".join(items[0][1].split()[:13]),
        *(f"{phrase} there" for _ in range(200)),
    ]

    def spy_matches(*args, original=decontamination._matches):
        matches = original(*args)
        match_counts.append(matches.count())
        return matches

    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    result = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert collect_by_id(result.filter("contaminated"), "item_ids") == {0: [100]}
    assert match_counts[0] < len(texts)


def test_empty_benchmark_flags_no_documents(spark):
    docs = documents(spark, [(1, ORIGINAL_QUESTION), (2, None)])
    result = find_contamination(docs, benchmark(spark, []))
    assert collect_by_id(result, "contaminated") == {1: False, 2: False}


def test_contamination_query_matches_substring_search(spark, medium_folder):
    items = [
        (item_id, text.upper())
        for item_id, text in read_table_rows(medium_folder, "benchmark")
    ]
    expected = {
        doc_id: [item_id for item_id, item in items if item in text.upper()]
        for doc_id, text, *_ in read_table_rows(medium_folder, "documents")
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.benchmark_contamination(spark, medium_folder), "item_ids")
        == expected
    )
