"""Test itemset operators against brute-force results, with skewed groups and items."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from catalogrec.operators.frequent_pairs import find_frequent_pairs
from catalogrec.operators.itemsets import mine_frequent_itemsets
from catalogrec.operators.rules import generate_association_rules, match_rules
from catalogrec.operators.similar_sets import find_near_duplicates
from catalogrec.storage.scratch import materialize
from tests.support import assert_same_rows, create_df

ITEMS = ["", "é", "Z", *(f"item{number}" for number in range(57))]


def create_membership_df(spark, groups):
    rows = [(name, item) for name, items in groups.items() for item in items]
    return materialize(create_df(spark, rows, "group string, item string"))


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = [60, 45, 45, 30, 20, 20] + [rng.randint(1, 5) for _ in range(120)]
    groups = {
        f"g{n}": set(rng.sample(ITEMS[: max(size, 40)], size))
        for n, size in enumerate(sizes)
    }
    for name in list(groups)[::3]:
        groups[name].add("hit")
    return groups | {"lonely": {"hermit"}}


@pytest.mark.parametrize(
    "task_entries", [1, 10_000], ids=["split branches", "whole branches"]
)
def test_frequent_itemsets_match_brute_force(spark, groups, task_entries):
    groups = {name: items for name, items in groups.items() if len(items) < 10}
    groups |= {f"album{n}": {"a", "b", "c", "d", ITEMS[n]} for n in range(3)}
    counts = Counter(
        subset
        for items in groups.values()
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 3]
    assert_same_rows(
        mine_frequent_itemsets(create_membership_df(spark, groups), 3, task_entries),
        expected,
    )


def test_splitting_dense_input_preserves_all_itemsets(spark):
    rng = random.Random(3)
    groups = {
        f"g{n}": {item for item in ITEMS[:15] if rng.random() < 0.9} for n in range(30)
    }
    item_groups = {
        item: {name for name in groups if item in groups[name]} for item in ITEMS[:15]
    }
    subsets = (
        subset
        for size in range(1, 16)
        for subset in combinations(sorted(item_groups), size)
    )
    counts = {
        subset: len(set.intersection(*map(item_groups.get, subset)))
        for subset in subsets
    }
    actual = mine_frequent_itemsets(create_membership_df(spark, groups), 12).collect()
    assert len(actual) > 10_000
    assert sorted((tuple(items), freq) for items, freq in actual) == sorted(
        (subset, count) for subset, count in counts.items() if count >= 12
    )


def test_itemsets_of_identical_baskets_are_spread_across_partitions(spark):
    itemsets_df = mine_frequent_itemsets(
        create_membership_df(spark, {name: ITEMS[:20] for name in "abc"}), 3
    )
    partition_sizes = [
        count
        for _, count in itemsets_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2**20 - 1 and max(partition_sizes) < 2**20 / 4


@pytest.mark.parametrize(
    "bitmap_items", [10, 1000], ids=["rare items removed", "all items"]
)
def test_frequent_pairs_match_brute_force(spark, groups, bitmap_items):
    rows = [
        (name, sorted(items)) for name, items in (groups | {"empty": set()}).items()
    ]
    item_counts = Counter(item for _, items in rows for item in items)
    pair_counts = Counter(pair for _, items in rows for pair in combinations(items, 2))
    pairs_df = find_frequent_pairs(
        create_df(spark, rows, "group string, items array<string>"), 5, bitmap_items
    )
    assert_same_rows(
        pairs_df.select("low", "high", "shared", "low_count", "high_count"),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 5
        ],
    )


def test_mines_basket_containing_all_frequent_items(spark):
    groups = {f"g{n}": {f"i{n}", f"i{n + 1}"} for n in range(1500)}
    groups["everything"] = {f"i{n}" for n in range(1501)}
    itemsets_df = mine_frequent_itemsets(create_membership_df(spark, groups), 2)
    assert Counter(len(row["items"]) for row in itemsets_df.collect()) == {
        1: 1501,
        2: 1500,
    }


def test_min_confidence_is_inclusive(spark):
    itemsets_df = create_df(
        spark,
        [(["a"], 5), (["b"], 6), (["a", "b"], 4)],
        "items array<string>, freq long",
    )
    rules_df = generate_association_rules(
        itemsets_df, group_count=12, min_confidence=0.8
    )
    assert_same_rows(rules_df, [(["a"], "b", 4, 0.8, 1.6)])


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["tiles", "broadcast"])
def test_rule_match_requires_full_antecedent(spark, broadcast_rows):
    baskets_df = create_df(
        spark, zip(map(list, ["a", "ab", "abc", "z"])), "items array<string>"
    )
    rules = [(["a", "b"], "c"), (["a", "b"], "d"), (["c"], "a"), (["y"], "a")]
    rules = create_df(spark, rules, "antecedent array<string>, consequent string")
    matches_df = match_rules(baskets_df, rules, broadcast_rows)
    assert_same_rows(
        matches_df.selectExpr("array_join(items, '')", "consequent", "int(fulfilled)"),
        [
            ("ab", "c", 0),
            ("ab", "d", 0),
            ("abc", "c", 1),
            ("abc", "d", 0),
            ("abc", "a", 1),
        ],
    )


@pytest.mark.parametrize("sorted_items", [9, 1000], ids=["large sets", "small sets"])
def test_near_duplicates_have_no_false_positives_or_missed_groups(spark, sorted_items):
    rng = random.Random(2)
    album = set("abcdefgh")
    groups = {
        f"dense{n}": set(rng.sample(ITEMS[:17], rng.randint(7, 11))) for n in range(150)
    }
    groups |= {f"crowd{n}": album | {f"extra{n}"} for n in range(40)}
    groups |= {f"fringe{n}": album | {f"x{n}", f"y{n}", f"z{n}"} for n in range(10)}
    groups |= {f"twin{n}": set("stuvwxyz") for n in range(3)} | {
        "border": set("qrstuvwxyz")
    }
    eligible = {name: items for name, items in groups.items() if len(items) >= 8}
    expected_pairs = {
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in permutations(eligible.items(), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    }
    actual = find_near_duplicates(
        create_membership_df(spark, groups), 0.8, 8, sorted_items
    ).collect()
    assert set(map(tuple, actual)) <= expected_pairs
    assert sorted(row["group"] for row in actual) == sorted(
        {left_id for left_id, _, _ in expected_pairs}
    )
