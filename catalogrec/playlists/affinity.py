"""Track, artist and genre co-occurrence, and near-duplicate playlist detection.

``entries`` is the output of ``baskets.match_playlist_entries``, and ``basket_items`` is the
materialized output of ``baskets.members``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from catalogrec.functions.numbers import min_count_for_fraction
from catalogrec.operators.cooccurrence import top_partners
from catalogrec.operators.frequent_pairs import find_frequent_pairs
from catalogrec.operators.ranking import with_sortable_code
from catalogrec.operators.similar_sets import find_near_duplicates
from catalogrec.playlists import baskets
from catalogrec.storage.scratch import materialize_with_count, materialize


def co_listed_tracks(
    basket_items: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each track's top ``k`` tracks by Jaccard similarity of their playlist sets."""
    neighbours = top_partners(basket_items, k, min_shared)
    return neighbours.withColumnsRenamed(
        {"item": "track_id", "other": "other_track_id"}
    )


def related_artists(
    playlist: DataFrame, credited_names: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's top ``k`` artists by Jaccard similarity of their playlist sets.

    Featured artists are included. Songs are mapped to integer artist codes before the join with
    the much larger table of playlist entries.
    """
    credits = credited_names.select("track_id", "artist_id").distinct()
    artist_codes = with_sortable_code(
        credited_names.select("artist_id").distinct(), ["artist_id"]
    )
    songs = credited_names.drop("artist_id").join(
        credits.join(artist_codes, "artist_id"), "track_id"
    )
    songs = songs.selectExpr("artist_name", "track_name", "code AS track_id").distinct()
    basket_artists = materialize(
        baskets.members(baskets.match_playlist_entries(playlist, songs))
    )
    return (
        top_partners(basket_artists, k, min_shared)
        .join(artist_codes.toDF("artist_id", "item"), "item")
        .join(artist_codes.toDF("other_artist_id", "other"), "other")
        .select("artist_id", "rank", "other_artist_id", "shared", "jaccard")
    )


def genre_pair_lift(
    entries: DataFrame, track_genres: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Compute lift (observed over expected playlist co-occurrence) for frequent genre pairs.

    ``track_genres`` has the columns ``track_id`` and ``genre``. The collected genre sets are
    bounded by the number of distinct genres, regardless of playlist length.
    """
    genre_sets, num_baskets = materialize_with_count(
        entries.join(materialize(track_genres), "track_id", "left")
        .groupBy("group")
        .agg(collect_set("genre").alias("items"))
    )
    expected_count = col("low_count") / num_baskets * col("high_count")
    return find_frequent_pairs(
        genre_sets, min_count_for_fraction(min_support, num_baskets)
    ).select(
        col("low").alias("genre_a"),
        col("high").alias("genre_b"),
        "shared",
        (col("shared") / expected_count).alias("lift"),
    )


def find_near_duplicate_playlists(
    basket_items: DataFrame,
    playlist: DataFrame,
    min_jaccard: float = 0.8,
    min_tracks: int = 8,
) -> DataFrame:
    """Return each playlist that has near-duplicates, paired with one of them."""
    names = baskets.playlist_names(playlist)
    other_key_columns = [f"other_{column}" for column in baskets.PLAYLIST_KEY]
    return (
        find_near_duplicates(basket_items, min_jaccard, min_tracks)
        .join(names, "group")
        .join(names.toDF("other", *other_key_columns), "other")
        .select(*baskets.PLAYLIST_KEY, *other_key_columns, "jaccard")
    )
