"""Generate association rules and match them against baskets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline,
    size,
    sort_array,
    struct,
)

from catalogrec.operators.tiles import TileInput, tiles
from catalogrec.session import task_count
from catalogrec.storage.scratch import materialize_with_count, materialize

MAX_BROADCAST_ANTECEDENTS = 50_000


def generate_association_rules(
    itemsets: DataFrame, group_count: int, min_confidence: float
) -> DataFrame:
    """Generate rules with a single-item consequent from materialized frequent itemsets."""
    candidate_rules = (
        itemsets.filter(size("items") > 1)
        .select("*", explode("items").alias("consequent"))
        .select(
            expr("array_remove(items, consequent) AS antecedent"), "consequent", "freq"
        )
    )
    item_freqs = itemsets.filter(size("items") == 1).select(col("items")[0], "freq")
    confidence = col("freq") / col("antecedent_freq")
    lift = confidence / (col("consequent_freq") / group_count)
    return (
        candidate_rules.join(
            itemsets.toDF("antecedent", "antecedent_freq"), "antecedent"
        )
        .filter(confidence >= min_confidence)
        .join(item_freqs.toDF("consequent", "consequent_freq"), "consequent")
        .select(
            *candidate_rules.columns, confidence.alias("confidence"), lift.alias("lift")
        )
    )


def collect_rule_items(members: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect sorted ``items`` per ``group``, keeping only the few in the materialized ``rules``."""
    rule_items = rules.select(
        explode(array_append("antecedent", col("consequent"))).alias("item")
    )
    matched_members = members.join(
        materialize(rule_items.distinct()), "item"
    ).repartition("group")
    return matched_members.groupBy("group").agg(
        sort_array(collect_list("item")).alias("items")
    )


def match_rules(
    baskets: DataFrame,
    rules: DataFrame,
    broadcast_rows: int = MAX_BROADCAST_ANTECEDENTS,
) -> DataFrame:
    """Join each basket to the rules whose antecedent is a subset of its ``items``.

    One antecedent item serves as the join key, and rules that share an antecedent are evaluated
    together. ``fulfilled`` indicates whether the basket also contains the consequent.
    """
    outcome_cols = [name for name in rules.columns if name != "antecedent"]
    rule_index, antecedent_count = materialize_with_count(
        rules.groupBy("antecedent")
        .agg(collect_list(struct(*outcome_cols)).alias("outcomes"))
        .withColumn(
            "trigger", expr("antecedent[pmod(hash(antecedent), size(antecedent))]")
        )
    )
    if antecedent_count <= broadcast_rows:
        probes = baskets.repartition(task_count(baskets.sparkSession), "items")
        candidates = probes.withColumn("trigger", explode("items")).join(
            broadcast(rule_index), "trigger"
        )
    else:
        probes = materialize(baskets).withColumn("trigger", explode("items"))
        candidates = tiles(
            TileInput(probes, "items"), TileInput(rule_index, "antecedent"), "trigger"
        ).join()
    return (
        candidates.filter(
            expr("forall(antecedent, item -> array_contains(items, item))")
        )
        .select(*baskets.columns, "antecedent", inline("outcomes"))
        .withColumn("fulfilled", array_contains("items", col("consequent")))
    )
