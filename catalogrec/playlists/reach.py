"""Approximate artist reach and song frequency using fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    to_json,
    when,
    xxhash64,
)

from catalogrec.playlists.baskets import SONG

# 2^13 HyperLogLog registers give a distinct count with a standard error of about 1.2%.
REGISTER_BITS = 13
SKETCHES_PER_MERGE = 256


def estimate_artist_reach(playlist: DataFrame) -> DataFrame:
    """Return the ``entries`` count and approximate distinct ``users`` for each artist name."""
    # Hash the ids first, since the HLL sketch ignores empty strings.
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    approx_user_count = hll_sketch_estimate(hll_sketch_agg(user_hash, REGISTER_BITS))
    valid_entries = playlist.filter(col("artistname").isNotNull())
    return valid_entries.groupBy("artistname").agg(
        count("*").alias("entries"), approx_user_count.alias("users")
    )


def most_listed_songs(playlist: DataFrame, min_fraction: float = 0.001) -> DataFrame:
    """Find the heavy-hitter songs among entries with non-null artist and track names.

    Returns every song with at least ``min_fraction`` of those entries, and none with less than
    half that fraction.

    Each partition keeps one frequent-items sketch, so the long tail of songs is never shuffled.
    The sketch is sized to keep the error in ``entries`` below ``min_fraction / 4`` of the total.
    """
    max_items_tracked = math.ceil(16 / min_fraction)
    k = math.ceil(2 / min_fraction)
    songs = playlist.dropna(subset=SONG).select(
        to_json(array(*SONG)).alias("song"),
        expr(f"spark_partition_id() div {SKETCHES_PER_MERGE} AS merge"),
    )
    sketches = songs.groupBy("merge").agg(
        count("*").alias("total"),
        expr(f"approx_top_k_accumulate(song, {max_items_tracked}) AS sketch"),
    )
    # Group by a constant, since Spark cannot combine an empty set of sketches.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged.selectExpr("total", f"inline(approx_top_k_estimate(sketch, {k}))")
        .filter(col("count") >= 0.75 * min_fraction * col("total"))
        .select(from_json("item", "array<string>").alias("names"), "count")
        .selectExpr(
            "names[0] AS artistname", "names[1] AS trackname", "count AS entries"
        )
    )
