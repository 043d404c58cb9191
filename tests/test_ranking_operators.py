"""Test the ranking, row indexing and tiling operators, including how their plans handle skew."""

import random
from collections import Counter

from pyspark.sql.functions import desc, struct

from catalogrec.operators.joins import lookup_join
from catalogrec.operators.ranking import top_k_unseen, with_row_index, top_k
from catalogrec.operators.tiles import TileInput, tiles
from tests.support import assert_same_rows, create_df


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_top_k_applies_partial_group_limit_before_shuffle(spark, capsys):
    df = spark.range(1000).selectExpr("id % 2 AS parity", "id")
    top_df = top_k(df, "parity", [desc("id")], 2)
    assert_same_rows(top_df, [(0, 1, 998), (0, 2, 996), (1, 1, 999), (1, 2, 997)])
    assert "2, Partial" in get_final_plan(top_df, capsys)


def test_lookup_join_allows_adaptive_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    facts_df = session.range(60_000).selectExpr(
        "if(id % 3 = 0, id % 100, 0) AS key", "id"
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined_df, capsys)


def test_row_index_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    indexed_df = with_row_index(session.range(500), [desc("id")], "position")
    assert_same_rows(indexed_df, [(value, 499 - value) for value in range(500)])


def test_tiled_join_emits_each_matching_pair_once_with_bounded_tile_size(spark):
    keys = ["hot"] * 200 + ["a", "a", "b"]
    left_df = create_df(
        spark, [*enumerate(keys), (-1, "only left")], "one int, key string"
    )
    right_df = create_df(spark, enumerate(keys), "other int, key string")
    tiled = tiles(
        TileInput(left_df, "one", 20), TileInput(right_df, "other", 50), "key"
    )
    pairs = tiled.join().select("one", "other", struct(*tiled.keys)).collect()
    assert sorted((left_id, right_id) for left_id, right_id, _ in pairs) == [
        (left_id, right_id)
        for left_id, a in enumerate(keys)
        for right_id, b in enumerate(keys)
        if a == b
    ]
    assert max(Counter(tile for _, _, tile in pairs).values()) < 3 * 20 * 50


def test_top_k_unseen_scans_past_seen_items_for_each_user(spark):
    rankings = {"long": list(range(400)), "short": [3, 1000]}
    user_histories = {
        "new": ("long", []),
        "casual": ("long", random.Random(8).sample(range(400), 150)),
        "page full": ("long", range(63)),
        "nearly all": ("long", set(range(400)) - {5, 130, 131, 399}),
        "all": ("long", range(400)),
        "niche": ("short", [3, 4]),
        "no chart": ("missing", [1]),
    }
    user_rows = [(user, ranking) for user, (ranking, _) in user_histories.items()]
    candidate_rows = [
        (ranking, item) for ranking, items in rankings.items() for item in items
    ]
    seen_rows = [
        (user, item) for user, (_, items) in user_histories.items() for item in items
    ]
    result_df = top_k_unseen(
        create_df(spark, user_rows, "reader string, chart string"),
        create_df(spark, candidate_rows, "chart string, item int"),
        ["item"],
        create_df(spark, seen_rows, "reader string, item int"),
        5,
    )
    expected = [
        (user, rank, ranking, item)
        for user, (ranking, items) in user_histories.items()
        for rank, item in enumerate(
            sorted(set(rankings.get(ranking, [])) - set(items))[:5], start=1
        )
    ]
    assert_same_rows(result_df, expected)
