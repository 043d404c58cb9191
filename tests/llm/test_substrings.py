import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from catalogrec.llm import substrings
from catalogrec.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    documents,
    generate_random_text,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(texts, window_size):
    doc_words = [text.split() for text in texts]
    doc_windows = [
        list(zip(*(words[offset:] for offset in range(window_size))))
        for words in doc_words
    ]
    counts = Counter(window for windows in doc_windows for window in windows)
    for words, windows in zip(doc_words, doc_windows):
        starts = [i for i, window in enumerate(windows) if counts[window] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield len(words), removed_indices, [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["usual sketch", "crowded sketch"]
)
def test_substring_dedup_matches_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(substrings, "SKETCH_ROWS", 1)
        monkeypatch.setattr(substrings, "COUNTERS_PER_WINDOW", 1)
    rng = random.Random(0)
    shared_passage = generate_random_text(9, seed=1)
    texts = [" ".join(rng.choices("abcdA", k=rng.randint(0, 60))) for _ in range(300)]
    texts = [
        f"{text} {shared_passage}" if i % 3 == 0 else text
        for i, text in enumerate(texts)
    ]
    result = remove_repeated_passages(
        documents(spark, enumerate(texts)), 7, block_bytes=3000
    )
    actual = {row[0]: row[1:] for row in result.collect()}
    for doc_id, (n_words, removed_indices, remaining_words) in enumerate(
        brute_force_substring_dedup(texts, 7)
    ):
        assert actual[doc_id][:2] == (n_words, len(removed_indices))
        assert {
            i for span in actual[doc_id][2] for i in range(*span)
        } == removed_indices
        assert actual[doc_id][3].split() == remaining_words
    assert get_physical_plan(result).count("ReusedExchange") == 2


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(300_000, seed=1)
    cases = [
        ((1, None), (1, 0, 0, "")),
        ((2, " \n"), (2, 0, 0, " \n")),
        ((3, "a b"), (3, 2, 0, "a b")),
        ((4, "a b"), (4, 2, 0, "a b")),
        ((5, "r s t"), (5, 3, 3, "")),
        ((5, "r s t"), (5, 3, 3, "")),
        ((5, "R s t"), (5, 3, 0, "R s t")),
        ((None, " é\n\nr\ts  t 🎵\n"), (None, 5, 3, " é\n\n🎵\n")),
        ((None, "r\u00a0s t u"), (None, 3, 0, "r\u00a0s t u")),
        ((6, "x x x x y"), (6, 5, 4, "y")),
        ((7, f"{long_text} r s t"), (7, 300_003, 3, f"{long_text} ")),
    ]
    rows, expected = zip(*cases)
    docs = add_conflicting_columns(documents(spark, rows), "block", "shard", "n_words")
    cleaned = remove_repeated_passages(docs, 3, block_bytes=1 << 20)
    assert_same_rows(cleaned.drop("removed"), expected)


def test_heavily_duplicated_rows_are_collapsed_before_block_assignment(spark):
    docs = documents(
        spark, [*[(None, "a b c d")] * 500, *[(1, "a b")] * 3, (2, "b c d e")]
    )
    assert substrings._with_copy_counts(docs, block_bytes=4000)[0].count() == 5
    expected = [*[(None, 4, 4, "")] * 500, *[(1, 2, 0, "a b")] * 3, (2, 4, 3, "e")]
    assert_same_rows(
        remove_repeated_passages(docs, 3, block_bytes=4000).drop("removed"), expected
    )


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    addresses = np.random.default_rng(0).integers(
        1 << 32, size=(20, 5000), dtype=np.uint32
    )
    addresses[1, :100] = addresses[0, :100]
    columns = {
        "shard": [0] * 20,
        "block": range(20),
        "addresses": list(map(bytes, addresses)),
    }
    bitmaps = substrings._merge_sketches(pa.table(columns))["repeated"].to_pylist()
    candidate_mask = np.array(
        [np.unpackbits(np.frombuffer(bitmap, np.uint8)) for bitmap in bitmaps]
    )
    assert candidate_mask[:2, :100].all() and candidate_mask[2:].mean() < 0.015
