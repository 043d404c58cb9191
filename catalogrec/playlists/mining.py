"""Mine frequent track sets and association rules, then evaluate and apply the rules.

``basket_items`` is always the materialized output of ``baskets.members``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size, try_divide, when

from catalogrec.functions.numbers import min_count_for_fraction
from catalogrec.functions.text import join_array
from catalogrec.operators import itemsets
from catalogrec.operators.ranking import top_k
from catalogrec.operators.rules import (
    generate_association_rules,
    match_rules,
    collect_rule_items,
)
from catalogrec.storage.scratch import materialize


@dataclass(frozen=True)
class MiningSettings:
    """Minimum itemset support, as a fraction of all baskets, and minimum rule confidence."""

    min_support: float = 0.005
    min_confidence: float = 0.8


DEFAULT_MINING_SETTINGS = MiningSettings()


def basket_count(basket_items: DataFrame) -> int:
    """Count the playlists with at least one matched track."""
    return basket_items.select("group").distinct().count()


def mine_frequent_track_sets(
    basket_items: DataFrame, num_baskets: int, settings: MiningSettings
) -> DataFrame:
    """Mine track sets of any size that meet the minimum support over ``num_baskets`` baskets."""
    return itemsets.mine_frequent_itemsets(
        basket_items, min_count_for_fraction(settings.min_support, num_baskets)
    )


def mine_rules(
    basket_items: DataFrame, settings: MiningSettings = DEFAULT_MINING_SETTINGS
) -> DataFrame:
    """Mine track association rules and materialize the result."""
    num_baskets = basket_count(basket_items)
    frequent_itemsets = materialize(
        mine_frequent_track_sets(basket_items, num_baskets, settings)
    )
    return materialize(
        generate_association_rules(
            frequent_itemsets, num_baskets, settings.min_confidence
        )
    )


def format_itemsets(frequent_itemsets: DataFrame) -> DataFrame:
    """Convert frequent itemsets to their published schema."""
    return frequent_itemsets.select(
        join_array("items").alias("track_ids"), size("items").alias("set_size"), "freq"
    )


def format_rules(rules: DataFrame) -> DataFrame:
    """Convert association rules to their published schema."""
    return rules.withColumn("antecedent", join_array("antecedent"))


def evaluate_rules_on_holdout(
    entries: DataFrame,
    is_holdout: Column,
    settings: MiningSettings = DEFAULT_MINING_SETTINGS,
) -> DataFrame:
    """Mine rules on the training playlists and measure their confidence on the holdout set."""
    flagged = entries.select("group", "track_id", is_holdout.eqNullSafe(True))
    basket_items = materialize(flagged.toDF("group", "item", "test").distinct())
    is_test = col("test")
    rules = mine_rules(basket_items.filter(~is_test), settings)
    rule_key = ["antecedent", "consequent"]
    test_baskets = collect_rule_items(basket_items.filter(is_test), rules)
    test_counts = (
        match_rules(test_baskets.groupBy("items").count(), rules.select(*rule_key))
        .groupBy(*rule_key)
        .agg(
            F.sum("count").alias("test_baskets"),
            F.sum(when(col("fulfilled"), col("count"))).alias("test_hits"),
        )
    )
    return format_rules(rules.join(test_counts, rule_key, "left").fillna(0)).select(
        *rule_key,
        col("confidence").alias("train_confidence"),
        "test_baskets",
        "test_hits",
        try_divide("test_hits", "test_baskets").alias("test_confidence"),
    )


def suggest_tracks(basket_items: DataFrame, rules: DataFrame, k: int = 10) -> DataFrame:
    """Suggest up to ``k`` new tracks per ``group`` from materialized rules, ranked by confidence.

    Many playlists contain the same subset of the tracks that appear in rules, so the rules are
    applied once per distinct subset.
    """
    basket_itemsets = materialize(collect_rule_items(basket_items, rules))
    distinct_itemsets = basket_itemsets.select("items").distinct()
    candidates = (
        match_rules(
            distinct_itemsets, rules.select("antecedent", "consequent", "confidence")
        )
        .filter(~col("fulfilled"))
        .groupBy("items", col("consequent").alias("track_id"))
        .agg(F.max("confidence").alias("confidence"))
    )
    top_candidates = materialize(
        top_k(candidates, "items", [desc("confidence"), "track_id"], k)
    )
    return basket_itemsets.join(top_candidates, "items").select(
        "group", "rank", "track_id", "confidence"
    )
