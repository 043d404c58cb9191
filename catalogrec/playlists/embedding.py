"""Track embeddings learned solely from playlist co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from catalogrec.functions.vectors import divide_vector, length, mean_vector, to_vector
from catalogrec.operators.joins import force_shuffle_join
from catalogrec.operators.pca import principal_components
from catalogrec.session import overridden, task_count
from catalogrec.storage.scratch import materialize

# Must be disabled, or joins reshuffle inputs that are partitioned on a subset of the join keys.
ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def compute_track_embeddings(
    basket_items: DataFrame, dim: int = 16, min_baskets: int = 5, passes: int = 2
) -> DataFrame:
    """Compute a unit ``vector`` for each track that appears in at least ``min_baskets`` baskets.

    This is a spectral embedding by subspace iteration, so co-occurring tracks get similar vectors.
    Basket vectors are initialized pseudo-randomly. Track and basket vectors are then alternately
    set to the mean of their baskets and tracks respectively, which costs at most one row per
    basket item regardless of basket size. A final whitening step spreads the vectors out again.
    """
    track_counts = (
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    tracks = materialize(
        track_counts.withColumn("track", monotonically_increasing_id())
    )
    # A rare hash collision merges two baskets, which has a negligible effect on the embeddings.
    basket_tracks = basket_items.join(tracks, "item").select(
        xxhash64("group").alias("basket"), "track"
    )
    basket_tracks = materialize(basket_tracks)
    mean = mean_vector("vector", dim).alias("vector")
    initial_vector = to_vector(f"hash(basket, {i})" for i in range(dim))
    vectors = materialize(
        basket_tracks.withColumn("vector", initial_vector).groupBy("track").agg(mean)
    )
    num_blocks = task_count(basket_items.sparkSession)
    basket_tracks = basket_tracks.withColumn(
        "block", pmod("basket", lit(num_blocks)).cast("int")
    )
    track_blocks = materialize(basket_tracks.select("track", "block").distinct())
    with overridden(basket_items.sparkSession, ALL_KEYS_SETTING, "false"):
        for _ in range(passes):
            vectors = materialize(
                _propagate_vectors(
                    vectors, basket_tracks, track_blocks, num_blocks, dim
                )
            )
    components = principal_components(vectors, "vector", dim)
    whitened = components.standardized("vector", dim, centred=True)
    vectors = vectors.join(tracks, "track").withColumn("vector", whitened)
    # A zero vector cannot be normalized, so fall back to a constant unit vector.
    unit_vector = when(
        col("length") > 0, divide_vector("vector", "length", dim)
    ).otherwise(array_repeat(lit(dim**-0.5), dim))
    return vectors.withColumn("length", length("vector", dim)).select(
        col("item").alias("track_id"),
        col("count").alias("basket_count"),
        unit_vector.alias("vector"),
    )


def _propagate_vectors(
    vectors: DataFrame,
    basket_tracks: DataFrame,
    track_blocks: DataFrame,
    num_blocks: int,
    dim: int,
) -> DataFrame:
    """Run one iteration: average track vectors per basket, then basket vectors per track.

    Basket vectors are computed and consumed within their ``block`` partition and never shuffled.
    Each track vector is shuffled once to each of its blocks in ``track_blocks``, and each block
    returns one partial mean for the track.
    """
    mean = mean_vector("vector", dim).alias("vector")
    basket_tracks = basket_tracks.repartitionById(num_blocks, "block")
    replicated_vectors = track_blocks.join(vectors, "track").repartitionById(
        num_blocks, "block"
    )
    joined = basket_tracks.join(
        force_shuffle_join(replicated_vectors), ["block", "track"]
    )
    basket_vectors = force_shuffle_join(joined.groupBy("block", "basket").agg(mean))
    return (
        basket_tracks.join(basket_vectors, ["block", "basket"])
        .groupBy("track")
        .agg(mean)
    )
