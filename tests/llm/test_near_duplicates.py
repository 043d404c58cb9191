import random
from itertools import combinations

import pytest

from catalogrec.llm import near_duplicates
from catalogrec.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from catalogrec.llm.sketches import NearDuplicateSettings
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_random_text,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_clusters(texts, threshold_percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    }


def generate_near_duplicates(num_docs, num_words, seed):
    """Generate texts by mutating a few words of earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    variants = [generate_random_words(num_words, seed)]
    while len(variants) < num_docs:
        mutated = list(rng.choice(variants))
        for _ in range(rng.randint(1, 1 + num_words // 40)):
            mutated[rng.randrange(num_words)] = f"changed{rng.random()}"
        variants.append(mutated)
    return [" ".join(variant) for variant in variants]


@pytest.fixture
def placed(monkeypatch):
    """Record the number of members assigned to tiles in each comparison pass."""
    counts = []

    def spy_in_tiles(postings, settings, original=near_duplicates._in_tiles):
        members = original(postings, settings)
        counts.append(members.count())
        return members

    monkeypatch.setattr(near_duplicates, "_in_tiles", spy_in_tiles)
    return counts


@pytest.mark.parametrize(
    "settings",
    [
        NearDuplicateSettings(percent=85),
        NearDuplicateSettings(percent=80, block_shingles=5000),
    ],
    ids=["whole lists", "thinned lists in small tiles"],
)
def test_groups_match_brute_force(spark, settings):
    passage = generate_random_text(60, seed="passage")
    texts = [
        *generate_near_duplicates(120, 150, seed=1),
        *generate_near_duplicates(60, 40, seed=2),
        *generate_near_duplicates(50, 900, seed=3),
        *(
            f"{generate_random_text(seed % 14, seed)} {passage}"
            for seed in range(100, 220)
        ),
        *[generate_random_text(30, seed=4)] * 100,
    ]
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(documents(spark, enumerate(texts)), settings)
    expected = brute_force_clusters(texts, settings.percent)
    assert collect_by_id(groups, "n_shingles", "component_id", "kept") == expected
    assert 20 < sum(kept for *_, kept in expected.values()) < 250


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    words = generate_random_words(25, seed=1)
    long_doc_words = generate_random_words(50_000, seed=2)
    cases = [
        ((1, None), (1, 0, 1, 1, True)),
        ((2, ""), (2, 0, 2, 1, True)),
        ((3, " \n"), (3, 0, 3, 1, True)),
        ((4, "Two Words"), (4, 1, 4, 4, True)),
        ((4, "Two Words"), (4, 1, 4, 4, False)),
        ((5, "two\twords "), (5, 1, 4, 4, False)),
        ((None, "TWO WORDS"), (None, 1, 4, 4, False)),
        ((4, "É"), (4, 1, 4, 1, True)),
        ((None, "é"), (None, 1, None, 1, True)),
        ((6, " ".join(words[:24])), (6, 20, 6, 2, True)),
        ((7, " ".join(words[:20])), (7, 16, 6, 2, False)),
        ((8, " ".join(words[4:])), (8, 17, 8, 1, True)),
        ((9, " ".join(long_doc_words)), (9, 49_996, 9, 2, True)),
        ((10, " ".join(long_doc_words[5000:])), (10, 44_996, 9, 2, False)),
        ((11, " ".join(long_doc_words[:30_000])), (11, 29_996, 11, 1, True)),
    ]
    rows, expected = zip(*cases)
    docs = add_conflicting_columns(
        documents(spark, rows), "key", "node", "row", "kept", "component_id"
    )
    assert_same_rows(find_near_duplicate_groups(docs), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (1, "c"),
        (None, "d"),
        (3, None),
        (4, None),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "_key", "kept")
    )
    assert_same_rows(deduplicated, [(*row, "clutter", "clutter") for row in rows[2:]])


def test_avoids_all_pairs_comparison_for_large_clusters_and_common_passages(
    spark, placed
):
    words = generate_random_words(200, seed=1)
    passage = generate_random_text(80, seed=2)
    size = 1500
    variants = [
        " ".join([*words[: i % 200], str(i), *words[i % 200 :]]) for i in range(size)
    ]
    passage_texts = [
        f"{generate_random_text(14, seed=i + 10)} {passage}" for i in range(size)
    ]
    docs = documents(spark, enumerate(variants + passage_texts))
    groups = find_near_duplicate_groups(
        docs, NearDuplicateSettings(block_shingles=12_000)
    )
    assert collect_by_id(groups, "component_id") == {
        i: i * (i >= size) for i in range(2 * size)
    }
    assert sum(placed) < 10 * size


def test_rejects_sketch_too_small_for_target_false_negative_rate():
    with pytest.raises(ValueError, match="too small"):
        NearDuplicateSettings(percent=50, sketch_size=16)
