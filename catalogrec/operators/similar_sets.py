"""Find one near-duplicate per set without collecting any set into a single row.

Two similar sets share one of their rarest items (prefix and position filters, Xiao et al., 2008),
and differ in few bits of a small sketch (bitmap filter, Sandes et al., 2020).

Exact duplicates are matched by fingerprint and reduced to one representative. Every other set is
first compared with one leader per bucket, which resolves large near-duplicate clusters in linear
time. Only unmatched sets are then compared with the rest of their buckets, so no match is missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    struct,
)

from catalogrec.operators.joins import lookup_join, semi_join, union_all
from catalogrec.operators.ranking import top_k
from catalogrec.operators.tiles import TileInput, tiles
from catalogrec.storage.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

MAX_SORTED_ITEMS = 65_536


def find_near_duplicates(
    members: DataFrame,
    min_jaccard: float,
    min_size: int = 1,
    max_sorted_items: int = MAX_SORTED_ITEMS,
) -> DataFrame:
    """Return each ``group`` that has a near-duplicate, one such ``other`` group and their ``jaccard``.

    ``members`` is a materialized table of distinct (``group``, ``item``) pairs. No task sorts a set
    larger than ``max_sorted_items``.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    sets, (max_size,) = materialize_with_metrics(
        _mark_exact_duplicates(members, min_size), F.max("size")
    )
    distinct_sets = sets.filter("original").selectExpr(
        "group", "size", "sketch", "isnull(twin) alone"
    )
    item_freqs = materialize(members.groupBy("item").agg(F.count("*").alias("holders")))
    member_freqs = members.join(distinct_sets, "group").join(
        item_freqs.filter(col("holders") > 1), "item"
    )
    prefixes = _build_prefixes(
        member_freqs.filter(col("size") <= max_sorted_items), min_jaccard
    )
    if (max_size or 0) > max_sorted_items:
        large_prefixes = _build_large_set_prefixes(
            member_freqs.filter(col("size") > max_sorted_items), min_jaccard
        )
        prefixes = prefixes.unionByName(large_prefixes)
    bucket = struct("item", "size", "rest").alias("bucket")
    prefixes = materialize(prefixes.select("group", "sketch", "alone", bucket))

    probes = materialize(_find_candidate_buckets(prefixes, min_jaccard))
    leader_matches = materialize(
        _verify_candidates(probes.select("*", "leader.*"), members, min_jaccard)
    )
    exact_matches = sets.filter("twin IS NOT NULL").selectExpr(
        "group", "twin AS other", "1D AS jaccard"
    )
    matches = [exact_matches, leader_matches]
    unmatched, count = materialize_with_count(
        probes.filter(col("sets") > 1).join(leader_matches, "group", "left_anti")
    )
    if count:
        candidates = prefixes.selectExpr(
            "bucket", "group AS other", "sketch AS other_sketch"
        )
        candidates = semi_join(candidates, unmatched, "bucket")
        pairs = tiles(
            TileInput(unmatched, "group"), TileInput(candidates, "other"), "bucket"
        ).join()
        matches.append(
            _verify_candidates(
                pairs.filter("other != leader.other"), members, min_jaccard
            )
        )
    return union_all(matches)


def _mark_exact_duplicates(members: DataFrame, min_size: int) -> DataFrame:
    """Return each group's ``size``, exact duplicate (``twin``) if any, and representative flag."""
    fingerprint_cols = ["size", "first_hash", "second_hash"]
    sets = members.groupBy("group").agg(
        F.count("*").alias("size"),
        expr("bit_xor(xxhash64(0, item)) AS first_hash"),
        expr("bit_xor(xxhash64(1, item)) AS second_hash"),
        expr("bit_xor(shiftleft(1L, pmod(hash(item), 64))) AS sketch"),
    )
    sets = sets.filter(col("size") >= min_size)
    group_id_bounds = sets.groupBy(*fingerprint_cols, "sketch").agg(
        F.min("group").alias("low"), F.max("group").alias("high")
    )
    return lookup_join(sets, group_id_bounds, [*fingerprint_cols, "sketch"]).selectExpr(
        "group",
        "size",
        "sketch",
        "group = low AS original",
        "CASE WHEN group != low THEN low WHEN group != high THEN high END AS twin",
    )


def _build_prefixes(
    member_freqs: DataFrame, min_jaccard: float, weight: Column | None = None
) -> DataFrame:
    """Return each set's prefix: the items that could be the rarest it shares with a near-duplicate.

    ``rest`` counts the set's items that are at least as frequent, an upper bound on that overlap.
    """
    freq_window = Window.partitionBy("group").orderBy(desc("holders"))
    max_overlap = F.sum(lit(1) if weight is None else weight).over(freq_window)
    return member_freqs.withColumn("rest", max_overlap).filter(
        col("rest") / col("size") >= min_jaccard
    )


def _build_large_set_prefixes(member_freqs: DataFrame, min_jaccard: float) -> DataFrame:
    """Build prefixes by sorting one row per distinct item frequency instead of one per item."""
    keys = ["group", "size", "holders"]
    prefix_freqs = _build_prefixes(
        member_freqs.groupBy(*keys).count(), min_jaccard, weight=col("count")
    )
    return lookup_join(member_freqs, prefix_freqs.drop("count"), keys)


def _find_candidate_buckets(prefixes: DataFrame, min_jaccard: float) -> DataFrame:
    """For each set with no exact duplicate, return the buckets that may contain a near-duplicate."""
    buckets = prefixes.groupBy("bucket").agg(
        expr("min(struct(group AS other, sketch AS other_sketch)) AS leader"),
        F.count("*").alias("sets"),
    )
    max_overlap = least("rest", "bucket.rest")
    return (
        prefixes.filter("alone")
        .select("group", "sketch", "bucket.*")
        .join(buckets, col("item") == col("bucket.item"))
        .filter(
            max_overlap / (col("size") + col("bucket.size") - max_overlap)
            >= min_jaccard
        )
        .filter("sets > 1 OR leader.other != group")
        .select("group", "size", "sketch", *buckets.columns)
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return each group's best candidate with an exact Jaccard index of at least ``min_jaccard``."""
    total_size = col("size") + col("bucket.size")
    hamming_distance = expr("bit_count(sketch ^ other_sketch)")
    filtered_candidates = (
        candidates.filter(col("group") != col("other"))
        .filter(
            (total_size - hamming_distance) / (total_size + hamming_distance)
            >= min_jaccard
        )
        .select("group", "other", total_size.alias("total"))
        .distinct()
    )
    verified_pairs = (
        materialize(filtered_candidates)
        .withColumn("holder", explode(array("group", "other")))
        .join(members.select("group", "item").toDF("holder", "item"), "holder")
        .groupBy("group", "other", "total")
        .agg(count_distinct("item").alias("united"))
        .selectExpr("group", "other", "(total - united) / united AS jaccard")
        .filter(col("jaccard") >= min_jaccard)
    )
    return top_k(verified_pairs, "group", [desc("jaccard"), "other"], 1).drop("rank")
