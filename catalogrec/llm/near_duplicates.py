"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997; Cohen and Kaplan, 2007).

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no more work.
2. Prefix filtering indexes each node by its rarest sketch values. Matching sketches overlap enough
   that they must share a posting list, while boilerplate is too frequent to be indexed.
3. The nodes in each posting list are compared with a pivot, the node with the fewest unshared
   values. This connects most of a large near-duplicate group in linear time.
4. In lists that still span several components, nodes outside the largest component are compared
   with all others, so no match is missed. Oversized lists are first pruned of nodes that provably
   have no match in them, such as short texts that only share one common passage.

Comparisons run in tiles of bounded size. Candidate pairs are filtered on the union sketch and
verified on the full shingle sets. Only edges that connect two components are emitted.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from catalogrec.llm.arrays import map_groups
from catalogrec.llm.corpus import document_key, text_bytes, unique_column_name
from catalogrec.llm.sketches import (
    NearDuplicateSettings,
    confirmed_links,
    hash_all_shingles,
    plausible_partners,
    sketch_texts,
)
from catalogrec.operators.components import connected_components
from catalogrec.operators.joins import lookup_join, anti_join, semi_join
from catalogrec.schemas import BINARY, LONG, LONG_ARRAY, build_schema
from catalogrec.session import task_count
from catalogrec.storage.scratch import materialize_with_count, materialize, tidy

TILE = ("list", "row_block", "column_block")
CANDIDATES = build_schema(
    **dict.fromkeys(TILE, LONG), node=LONG, component=LONG, partners=LONG_ARRAY
)
LINKS = build_schema(one=LONG, other=LONG)

# Minimum weight of a text in shingles, which also bounds the number of nodes per block.
LEAST_WEIGHT = 640


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` and ``kept`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle; a null or blank text has none and never matches. Texts are never
    truncated. Each group is identified by its smallest id, and exactly one row with that id is
    kept, even if rows are duplicated. Null ids sort last. Other columns are ignored, and empty
    input gives empty output.
    """
    return _cluster_documents(docs, settings).select(
        "key.doc_id", "n_shingles", "component_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row kept by ``find_near_duplicate_groups`` once, with all its columns."""
    key_col = unique_column_name(docs, "_key")
    kept_keys = (
        _cluster_documents(docs, settings)
        .filter("kept")
        .select(col("key").alias(key_col))
    )
    representatives = docs.withColumn(key_col, document_key()).join(
        kept_keys, key_col, "left_semi"
    )
    return representatives.dropDuplicates([key_col]).drop(key_col)


@tidy
def _cluster_documents(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_bytes())
    schema = build_schema(
        key=texts.schema["key"].dataType,
        n_shingles=LONG,
        fingerprint=BINARY,
        sketch=LONG_ARRAY,
    )
    sketches = texts.mapInArrow(partial(sketch_texts, settings), schema)
    rows = materialize(sketches.withColumn("row", monotonically_increasing_id()))
    first_row = F.min(struct(col("row").alias("node"), "key", "n_shingles", "sketch"))
    nodes = materialize(
        rows.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(first_row.alias("first"))
        .select("fingerprint", "first.*")
    )
    indexed_nodes = materialize(
        nodes.drop("fingerprint").join(_select_prefix_values(nodes, settings), "node")
    )
    candidates = materialize(
        indexed_nodes.join(texts, "key").dropDuplicates(["key"]).drop("key")
    )
    labels = _with_component_ids(
        nodes.select("node", "fingerprint"), _find_components(candidates, settings)
    )
    members = lookup_join(rows.drop("sketch"), labels, "fingerprint", "left")
    return _with_representatives(
        materialize(members.withColumn("component", coalesce("component", "row")))
    )


def _select_prefix_values(
    nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each node's posting list keys (``lists``) and its count of ``unshared`` values.

    Two sketches that share ``n`` values still share one after each drops its ``n - 1`` most
    frequent. Values found in only one sketch get no posting list, so most nodes are not indexed.
    """
    entries = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    shared_values = entries.groupBy("value").count().filter(col("count") > 1)
    prefix_length = F.size("values") - _min_sketch_overlap(settings) + 1
    sketch_length = least("n_shingles", lit(settings.sketch_size))
    return (
        lookup_join(entries, shared_values, "value")
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_list(struct("count", "value")))["value"].alias("values")
        )
        .filter(prefix_length > 0)
        .select(
            "node",
            sort_array(F.slice("values", 1, prefix_length.cast("int"))).alias("lists"),
            (sketch_length - F.size("values")).alias("unshared"),
        )
    )


def _min_sketch_overlap(settings: NearDuplicateSettings) -> Column:
    """Return the minimum number of sketch values a node must share with a near duplicate."""
    percent = settings.percent
    size = settings.sketch_size
    full_set_bound = expr(f"(n_shingles * {percent} + 99) div 100")
    truncated_bound = expr(f"{size} - (n_shingles * {100 - percent}) div {percent}")
    return least(
        full_set_bound, greatest(truncated_bound, lit(settings.least_shared(size)))
    )


def _find_components(
    candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each matched ``node`` with the ``group_id`` of its connected component."""
    postings = candidates.select(
        "node", "n_shingles", "unshared", explode("lists").alias("list")
    )
    pivot_node = F.min(struct("unshared", "node"))["node"]
    pivots = postings.groupBy("list").agg(pivot_node.alias("pivot"))
    postings = materialize(lookup_join(postings.drop("unshared"), pivots, "list"))
    is_pivot = col("node") == col("pivot")

    pivot_postings = postings.withColumns(
        {"list": col("pivot"), "component": col("node"), "probes": is_pivot}
    )
    without_lists = candidates.withColumn("lists", array().cast(LONG_ARRAY))
    pivot_edges = _find_similar_pairs(
        materialize(pivot_postings.drop("pivot").distinct()), without_lists, settings
    )
    components = connected_components(pivot_edges).select("node", "group_id")

    unresolved = _get_unresolved_postings(
        _with_component_ids(postings.filter(~is_pivot).drop("pivot"), components)
    )
    pruned = _prune_postings(materialize(unresolved), candidates, settings)
    return connected_components(
        _find_similar_pairs(pruned, candidates, settings).union(components)
    )


def _get_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep lists that span several components, setting ``probes`` on nodes outside the largest."""
    postings = materialize(postings)
    largest_components = (
        postings.groupBy("list", "component")
        .count()
        .groupBy("list")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("parts"),
        )
        .filter(col("parts") > 1)
    )
    is_probe = col("component") != col("largest.component")
    return lookup_join(postings, largest_components, "list").select(
        *postings.columns, is_probe.alias("probes")
    )


def _prune_postings(
    postings: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop nodes with too many unique shingles from posting lists that exceed one block.

    A sketch only approximates that count, so it is computed on the full shingle sets. A matching
    pair has a combined difference budget, and ``slack`` is the part that one node leaves unused.
    """
    is_oversized = col("count") > settings.block_shingles // LEAST_WEIGHT
    oversized, num_oversized = materialize_with_count(
        postings.groupBy("list").count().filter(is_oversized)
    )
    if not num_oversized:
        return postings
    members = semi_join(postings, oversized, "list")
    unique_counts = (
        semi_join(candidates.select("node", "text"), members, "node")
        .repartition(task_count(postings.sparkSession), "node")
        .mapInArrow(
            partial(hash_all_shingles, settings),
            build_schema(node=LONG, shingles=LONG_ARRAY),
        )
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    num_unique = coalesce("own", lit(0))
    budget = (100 - settings.percent) * col("n_shingles")
    eligible = materialize(
        members.join(unique_counts, "node", "left")
        .filter(100 * num_unique <= budget)
        .withColumn("slack", budget - (100 + settings.percent) * num_unique)
    )
    max_slack = eligible.groupBy("list").agg(F.max("slack").alias("most_slack"))
    retained = lookup_join(eligible, max_slack, "list").filter(
        "slack + most_slack >= 0"
    )
    return materialize(
        anti_join(postings, oversized, "list").union(retained.select(*postings.columns))
    )


def _find_similar_pairs(
    postings: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare probe nodes with all nodes in their posting lists and return the verified pairs."""
    sketches = candidates.select("node", "sketch", "lists")
    members = lookup_join(_in_tiles(postings, settings), sketches, "node")
    earlier_lists = F.filter("lists", lambda value: value < col("list"))
    min_overlaps = np.array(
        list(map(settings.least_shared, range(2 * settings.sketch_size + 1)))
    )
    sketch_matches = map_groups(
        members.withColumn("earlier", earlier_lists).drop("lists"),
        TILE,
        partial(plausible_partners, settings, min_overlaps),
        CANDIDATES,
    )
    with_texts = lookup_join(sketch_matches, candidates.select("node", "text"), "node")
    return materialize(
        map_groups(with_texts, TILE, partial(confirmed_links, settings), LINKS)
    )


def _in_tiles(postings: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Split each list into blocks, probe blocks first, and pair each probe block with all blocks."""
    weight = greatest("n_shingles", lit(LEAST_WEIGHT))

    def count_blocks(condition: Column) -> Column:
        num_blocks = ceil(
            F.sum(when(condition, weight).otherwise(0)) / settings.block_shingles
        )
        return least(num_blocks, count_if(condition))

    is_probe = col("probes")
    probe_blocks = col("probing")
    other_blocks = col("resting")
    block_counts = (
        postings.groupBy("list")
        .agg(
            count_blocks(is_probe).alias("probing"),
            count_blocks(~is_probe).alias("resting"),
            count("*").alias("members"),
        )
        .filter((col("members") > 1) & (probe_blocks > 0))
    )
    node_hash = xxhash64("node")
    block = when(is_probe, pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(node_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1
    )
    return (
        lookup_join(postings, block_counts, "list")
        .select("*", block.alias("block"), explode(paired_blocks).alias("partner"))
        .withColumn("row_block", least("block", "partner"))
        .withColumn("column_block", greatest("block", "partner"))
        .select(*TILE, "block", "node", "component", "n_shingles")
    )


def _with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to the node id for isolated nodes."""
    joined = nodes.join(components.select("node", "group_id"), "node", "left")
    return joined.select(
        *nodes.columns, coalesce("group_id", "node").alias("component")
    )


def _with_representatives(members: DataFrame) -> DataFrame:
    sort_key = struct(col("key.doc_id").isNull(), "key", "row")
    representatives = members.groupBy("component").agg(
        F.min(sort_key).alias("survivor"), count("*").alias("group_size")
    )
    return lookup_join(members, representatives, "component").select(
        "key",
        "n_shingles",
        col("survivor.key.doc_id").alias("component_id"),
        "group_size",
        (col("row") == col("survivor.row")).alias("kept"),
    )
