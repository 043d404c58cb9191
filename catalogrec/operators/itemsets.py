"""Frequent itemset mining by pattern growth, partitioned by each itemset's least frequent items.

A branch is the conditional database of a ``prefix``: the baskets containing it, projected onto more
frequent ``items``, with duplicate baskets merged into a ``weight``. Items are encoded as integers.
A branch too large for one task is first split by extending its prefix. A small branch with many
frequent items, such as an album, has exponentially many itemsets, so it is partitioned across tasks.

MLlib's FP-Growth cannot split the baskets of one item, and a single basket containing most of the
frequent items makes its tree deep enough to crash the executor.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)
from pyspark.sql.types import ArrayType

from catalogrec.operators.branches import (
    PARTITION_SCHEMA,
    split_branch,
    mine_partition_itemsets,
)
from catalogrec.operators.joins import broadcast_if_small, lookup_join, union_all
from catalogrec.schemas import LONG, build_schema
from catalogrec.session import task_count
from catalogrec.storage.scratch import materialize_with_count, materialize_with_metrics

ENTRIES_PER_TASK = 2_000_000
PARTITIONS_PER_TASK = 4


def mine_frequent_itemsets(
    group_items: DataFrame, min_count: int, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Return the sorted ``items`` and ``freq`` of each itemset in at least ``min_count`` groups.

    ``group_items`` is a materialized table of distinct ``group`` and ``item`` pairs. Groups are
    collected only after filtering to frequent items, of which there are at most the mean group
    size divided by the minimum support.
    """
    frequent_items = (
        group_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    encoded_items = frequent_items.withColumn("code", monotonically_increasing_id())
    item_lookup = broadcast_if_small(*materialize_with_count(encoded_items))
    pending = (
        group_items.join(item_lookup, "item")
        .repartition(task_count(group_items.sparkSession), "group")
        .groupBy("group")
        .agg(expr("sort_array(collect_list(struct(count, code))).code AS items"))
        .selectExpr("cast(array() AS array<long>) AS prefix", "items", "1L AS weight")
    )
    entry_count = coalesce(F.sum(size("items")), lit(0))
    small_branches, itemsets = [], []
    while True:
        branches, (total_entries,) = materialize_with_metrics(
            _expand_branches(pending), entry_count
        )
        if total_entries <= entries_per_task:
            break
        branch_sizes = branches.groupBy("prefix").agg(
            F.sum("weight").alias("freq"), entry_count.alias("load")
        )
        oversized, oversized_count = materialize_with_count(
            branch_sizes.filter(col("load") > entries_per_task)
        )
        if not oversized_count:
            break
        small_branches.append(branches.join(oversized, "prefix", "left_anti"))
        itemsets.append(_decode_prefixes(oversized, item_lookup))
        pending = _prune_infrequent_items(
            branches.join(oversized, "prefix", "left_semi"), min_count
        )
    return union_all(
        [
            *itemsets,
            _finished(union_all([*small_branches, branches]), item_lookup, min_count),
        ]
    )


def _expand_branches(branches: DataFrame) -> DataFrame:
    return (
        branches.selectExpr("*", "posexplode(items) AS (position, item)")
        .groupBy(
            expr("concat(prefix, array(item)) AS prefix"),
            expr("slice(items, position + 2, size(items)) AS items"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _prune_infrequent_items(branches: DataFrame, min_count: int) -> DataFrame:
    """Keep items that are frequent within their branch, which makes most baskets duplicates."""
    frequent_items = (
        branches.select("prefix", "weight", explode("items").alias("item"))
        .groupBy("prefix", "item")
        .agg(F.sum("weight").alias("freq"))
        .filter(col("freq") >= min_count)
        .groupBy("prefix")
        .agg(collect_list("item").alias("frequent"))
    )
    filtered_items = expr(
        "filter(items, item -> array_contains(frequent, item)) AS items"
    )
    return lookup_join(branches, frequent_items, "prefix").select(
        "prefix", filtered_items, "weight"
    )


def _decode_prefixes(branches: DataFrame, item_lookup: DataFrame) -> DataFrame:
    return (
        branches.select("prefix", "freq", explode("prefix").alias("code"))
        .join(item_lookup, "code")
        .groupBy("prefix", "freq")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "freq")
    )


def _finished(branches: DataFrame, item_lookup: DataFrame, min_count: int) -> DataFrame:
    num_tasks = task_count(branches.sparkSession)

    def partition_branch(branch: pa.Table) -> pa.Table:
        return split_branch(branch, min_count, PARTITIONS_PER_TASK * num_tasks)

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from mine_partition_itemsets(pa.concat_batches(list(batches)), min_count)

    partitions = (
        branches.repartition(num_tasks, "prefix")
        .groupBy("prefix")
        .applyInArrow(partition_branch, PARTITION_SCHEMA)
    )
    decoded = partitions.join(item_lookup, "code").drop("code", "count")
    itemset_schema = build_schema(
        items=ArrayType(item_lookup.schema["item"].dataType), freq=LONG
    )
    return (
        decoded.repartition(num_tasks, "part")
        .groupBy("part")
        .applyInArrow(mine_partition, itemset_schema)
    )
