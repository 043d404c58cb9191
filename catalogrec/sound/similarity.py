"""Pairwise distances and nearest neighbours. ``tracks`` has ``track_id`` and ``vector`` columns."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from catalogrec.catalog.tables import CatalogFolder
from catalogrec.operators.distances import to_matrix
from catalogrec.operators.joins import BROADCAST_ROWS
from catalogrec.operators.neighbours import (
    KnnSettings,
    distance_table,
    distance_table_by_query,
    knn_join,
    find_pairs_within_radius,
)
from catalogrec.operators.pair_order import closest_first
from catalogrec.operators.ranking import with_row_index, top_k
from catalogrec.schemas import DOUBLE, INT, STRING, build_schema
from catalogrec.session import task_count
from catalogrec.sound.audio import (
    POPULARITY_THRESHOLD,
    filter_popular_tracks,
    build_scaled_vectors,
)
from catalogrec.storage.keyed_table import KeyedTable
from catalogrec.storage.publish import partition_by_range_bounds, sort_by_range_bounds
from catalogrec.storage.scratch import materialize

NEIGHBOURS = build_schema(
    ori_track_id=STRING, rank=INT, sea_track_id=STRING, norm=DOUBLE
)

PAIR = ("ori_track_id", "sea_track_id")
# Sort orders for stored distance tables.
BY_NORM = ("norm", "ori_track_id")
BY_ORIGIN = ("ori_track_id", "norm")
# Each task sorts one file, which should fit in its memory.
PAIRS_PER_FILE = 2_000_000
# Number of tracks sampled to estimate the range partition bounds of the output files.
PROBE_TRACKS = 512
# Larger tiles reduce vector replication; several tiles per task balance the load.
LARGEST_TILE_ROWS = 4096
TILES_PER_TASK = 4
# Write options for distances. IDs stay dictionary-encoded only if all fit in the dictionary page and
# the first data page has repeats. Norms rarely repeat, but share high-order bytes when sorted.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 << 20),
    "parquet.page.size": str(4 << 20),
    "parquet.page.row.count.limit": "100000",
    "parquet.enable.dictionary#norm": "false",
}

TEN_NEAREST = KnnSettings(k=10, skip_own_id=True)
# Approximate search, with 95% recall@10 on 190,000 tracks.
TEN_NEARBY = KnnSettings(k=10, skip_own_id=True, reach=0.35)


def compute_pairwise_distances(
    tracks: DataFrame, size: int, sort_keys: Sequence[str] = BY_NORM
) -> DataFrame:
    """Return sorted distances (``norm``) between stored rows of different tracks, in both directions."""
    tracks = tracks.select("track_id", "vector").filter(isnotnull("track_id"))
    count = tracks.count()
    if tuple(sort_keys) == BY_NORM and 0 < count <= BROADCAST_ROWS:
        return _sort_encoded_pairs(tracks, size, count)
    num_files = max(
        task_count(tracks.sparkSession), math.ceil(count**2 / PAIRS_PER_FILE)
    )
    if tuple(sort_keys) == BY_NORM:
        return _sort_and_mirror_pairs(tracks, size, count, num_files)
    if tuple(sort_keys) == BY_ORIGIN:
        pairs = distance_table_by_query(tracks, size, num_files)
        return pairs.toDF(*PAIR, "norm").sortWithinPartitions(*sort_keys)
    pairs = distance_table(tracks, size, row_count=count)
    return sort_by_range_bounds(
        pairs.toDF(*PAIR, "norm"), sort_keys, _file_bounds(tracks, sort_keys, num_files)
    )


def _sort_encoded_pairs(tracks: DataFrame, size: int, count: int) -> DataFrame:
    """Sort pairs without shuffling IDs or norms. ``tracks`` must be small enough to broadcast."""
    num_shards = math.sqrt(TILES_PER_TASK * task_count(tracks.sparkSession))
    tile_rows = min(math.ceil(count / math.ceil(num_shards)), LARGEST_TILE_ROWS)
    tracks = materialize(with_row_index(tracks, ["track_id", "vector"], "position"))
    points = tracks.select("position", "vector")
    pairs = distance_table(points, size, tile_rows, count, numbered=True)
    return closest_first(pairs, tracks, size, tile_rows).toDF(*PAIR, "norm")


def _sort_and_mirror_pairs(
    tracks: DataFrame, size: int, count: int, num_files: int
) -> DataFrame:
    """Shuffle one direction of each pair, then add the reverse and sort within each partition.

    The two directions can fall in different partitions only when their norm equals a range bound,
    so those pairs are shuffled in both directions.
    """
    bounds = _file_bounds(tracks, BY_NORM, num_files)
    pairs = distance_table(tracks, size, row_count=count).toDF(*PAIR, "norm")
    origin, target = map(col, PAIR)
    is_boundary = col("norm").isin([norm for norm, _ in bounds])
    partitioned_pairs = partition_by_range_bounds(
        pairs.filter((origin < target) | is_boundary), BY_NORM, bounds
    )
    mirror_flags = when(is_boundary, lit([False])).otherwise(lit([False, True]))
    pairs = partitioned_pairs.withColumn("mirrored", explode(mirror_flags)).select(
        when(col("mirrored"), target).otherwise(origin).alias("ori_track_id"),
        when(col("mirrored"), origin).otherwise(target).alias("sea_track_id"),
        "norm",
    )
    return pairs.sortWithinPartitions(*BY_NORM)


def _file_bounds(
    tracks: DataFrame, sort_keys: Sequence[str], num_files: int
) -> list[tuple]:
    sample = (
        tracks.orderBy(xxhash64("track_id", "vector")).limit(PROBE_TRACKS).toArrow()
    )
    if not len(sample):
        return []
    sample = sample.sort_by("track_id")
    ids = sample["track_id"].to_pylist()
    points = to_matrix(sample["vector"])
    pairs = {
        "ori_track_id": np.repeat(np.arange(len(ids)), len(ids)),
        "norm": np.concatenate(
            [np.linalg.norm(points - point, axis=1) for point in points]
        ),
    }
    sorted_indices = np.lexsort([pairs[name] for name in reversed(sort_keys)])
    bounds = (
        {"ori_track_id": ids[pairs["ori_track_id"][i]], "norm": float(pairs["norm"][i])}
        for i in sorted_indices[
            np.arange(1, num_files) * len(sorted_indices) // num_files
        ]
    )
    return [tuple(bound[name] for name in sort_keys) for bound in bounds]


def rank_similar_tracks(distances: DataFrame, track_ids: Sequence[str]) -> DataFrame:
    """For each of ``track_ids``, rank all other tracks by their minimum stored distance."""
    min_distances = (
        distances.filter(col("ori_track_id").isin(list(track_ids)))
        .groupBy("ori_track_id", "sea_track_id")
        .agg(F.min("norm").alias("norm"))
    )
    rank = row_number().over(
        Window.partitionBy("ori_track_id").orderBy("norm", "sea_track_id")
    )
    return min_distances.withColumn("rank", rank).select(*NEIGHBOURS.names)


def find_nearest_neighbours(
    tracks: DataFrame,
    candidates: DataFrame | None = None,
    search: KnnSettings = TEN_NEAREST,
) -> DataFrame:
    """Find each track's nearest neighbours in ``candidates``, which defaults to ``tracks``."""
    targets = tracks if candidates is None else candidates
    neighbours = knn_join(
        *(df.select("track_id", "vector") for df in (tracks, targets)), search
    )
    return neighbours.toDF(*NEIGHBOURS.names)


def find_nearest_popular_tracks(
    vectors: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Find the nearest popular track to each track whose popularity is null or at most ``threshold``."""
    long_tail = vectors.filter(isnull("popularity") | (col("popularity") <= threshold))
    neighbours = find_nearest_neighbours(
        long_tail, filter_popular_tracks(vectors, threshold), KnnSettings(k=1)
    )
    return neighbours.drop("rank").toDF("track_id", "hit_track_id", "norm")


def find_near_identical_pairs(tracks: DataFrame, radius: float = 0.1) -> DataFrame:
    """Return one row per unordered track pair whose distance is less than ``radius``."""
    pairs = find_pairs_within_radius(tracks.select("track_id", "vector"), radius)
    return pairs.toDF("track_id_a", "track_id_b", "norm")


def open_neighbour_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed neighbour table, where an upsert replaces a track's entire neighbour list."""
    return KeyedTable(spark, path, NEIGHBOURS, ["ori_track_id"])


def open_popular_neighbour_table(catalog: CatalogFolder, path: str) -> KeyedTable:
    """Open the neighbour table for popular tracks, rebuilding it if its source tables changed."""
    table = open_neighbour_table(catalog.spark, path)
    input_paths = catalog.paths("tracks", "audio_features")
    table.start_from(
        lambda: find_nearest_neighbours(
            filter_popular_tracks(build_scaled_vectors(catalog))
        ),
        input_paths,
    )
    return table


def refresh_neighbours(
    table: KeyedTable, tracks: DataFrame, search: KnnSettings = TEN_NEAREST
) -> None:
    """Incrementally update the neighbour lists to match ``tracks``, assuming vectors are unchanged.

    Only tracks that are new or have lost a neighbour need a full search. The rest are compared with
    the added tracks only, and their lists are rewritten if an added track enters the top k.
    """
    stored = table.read()
    tracks = materialize(tracks.select("track_id", "vector"))
    stored_ids = stored.filter(col("rank") == 1).select(
        col("ori_track_id").alias("track_id")
    )
    added_tracks = materialize(tracks.join(stored_ids, "track_id", "left_anti"))
    removed_ids = materialize(stored_ids.join(tracks, "track_id", "left_anti"))
    stale_ids = stored.join(removed_ids.toDF("sea_track_id"), "sea_track_id").select(
        "ori_track_id"
    )
    intact_tracks = materialize(
        tracks.join(stored_ids, "track_id").join(
            stale_ids.toDF("track_id"), "track_id", "left_anti"
        )
    )

    recomputed = find_nearest_neighbours(
        tracks.join(intact_tracks, "track_id", "left_anti"), tracks, search
    )
    retained = stored.join(
        intact_tracks.select("track_id").toDF("ori_track_id"), "ori_track_id"
    )
    candidates = retained.withColumn("new", lit(False)).unionByName(
        find_nearest_neighbours(intact_tracks, added_tracks, search).withColumn(
            "new", lit(True)
        )
    )
    merged = top_k(
        candidates.drop("rank"), "ori_track_id", ["norm", "sea_track_id"], search.k
    )
    flagged = merged.withColumn(
        "new", expr("bool_or(new) OVER (PARTITION BY ori_track_id)")
    )
    upserts = recomputed.unionByName(flagged.filter("new").drop("new"))
    # Clear keys explicitly: a recomputed list can be empty, leaving no row to replace the old list.
    table.commit(
        table.next_version(), upserts, cleared=stale_ids.union(removed_ids).distinct()
    )
