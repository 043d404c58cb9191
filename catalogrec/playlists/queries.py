"""Playlist queries over a folder of raw tables.

Queries with the same ``output`` folder reuse the stages persisted there, so playlists are matched
only once. If ``output`` is omitted, results are persisted to a new subfolder of the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from catalogrec.catalog.tables import open_raw_catalog, get_track_genres
from catalogrec.plans.playlist_mining import PlaylistStages
from catalogrec.playlists import affinity, baskets, embedding, matching, mining, reach
from catalogrec.sources.tables import read_table
from catalogrec.storage.scratch import output_folder, working_folder

# User ids are hexadecimal, so these trailing digits put 3/16 of users in the holdout set.
HELD_OUT_DIGITS = ("0", "1", "2")


def track_artist_names(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Persist the lookup table of track and artist names used to match playlist entries."""
    return _build_stages(spark, folder, output_folder(spark, output)).credited_names


def playlist_baskets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Persist the set of matched catalogue tracks for each playlist."""
    return _build_stages(spark, folder, output_folder(spark, output)).baskets


def frequent_track_sets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Persist the frequent track sets with at least 0.5% support."""
    return _build_stages(spark, folder, output_folder(spark, output)).sets


def track_association_rules(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Persist the track association rules mined from playlists."""
    return _build_stages(spark, folder, output_folder(spark, output)).rules


def rule_holdout_check(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Evaluate association rules using a train/holdout split by user."""
    is_holdout = substring("user_id", -1, 1).isin(*HELD_OUT_DIGITS)
    return mining.evaluate_rules_on_holdout(
        _build_stages(spark, folder, output).entries, is_holdout
    )


def rule_based_playlist_suggestions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Suggest up to ten new tracks per playlist using association rules."""
    stages = _build_stages(spark, folder, output)
    suggestions = mining.suggest_tracks(
        stages.members, mining.mine_rules(stages.members)
    )
    names = baskets.playlist_names(stages.catalog["playlist"])
    return names.join(suggestions, "group").drop("group")


def playlist_track_embedding(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute 16-dimensional track embeddings from playlist co-occurrence."""
    stages = _build_stages(spark, folder, output)
    return stages.track_codes.decoded(
        embedding.compute_track_embeddings(stages.coded_members)
    )


def playlist_name_resolution(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report whether each playlist song matches one track, multiple tracks or none."""
    stages = _build_stages(spark, folder, output)
    return matching.resolve_song_names(
        stages.catalog["playlist"], stages.credited_names
    )


def normalized_playlist_matches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match songs that differ from the catalogue only in case, whitespace or Unicode form."""
    stages = _build_stages(spark, folder, output)
    return matching.find_normalized_matches(
        stages.catalog["playlist"], stages.credited_names
    )


def fuzzy_playlist_matches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the best fuzzy match for songs with an edition note, featured artist or typo."""
    stages = _build_stages(spark, folder, output)
    return matching.find_fuzzy_matches(
        stages.catalog["playlist"], stages.credited_names
    )


def imported_playlist_matches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return every user-entered or imported song with its best matching track, if any."""
    imports = read_table(spark, folder, "playlist_imports")
    return matching.find_best_matches(
        imports, _build_stages(spark, folder, output).credited_names
    )


def co_listed_tracks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each track's top ten co-occurring tracks, ranked by Jaccard similarity."""
    stages = _build_stages(spark, folder, output)
    neighbours = stages.track_codes.decoded(
        affinity.co_listed_tracks(stages.coded_members)
    )
    return stages.track_codes.decoded(neighbours, "other_track_id")


def related_artists(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each artist's top ten co-occurring artists, ranked by Jaccard similarity."""
    stages = _build_stages(spark, folder, output)
    return affinity.related_artists(stages.catalog["playlist"], stages.credited_names)


def genre_pair_lift(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute lift (observed over expected playlist co-occurrence) for frequent genre pairs."""
    stages = _build_stages(spark, folder, output)
    return affinity.genre_pair_lift(stages.entries, get_track_genres(stages.catalog))


def near_copy_playlists_approx(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find near-duplicate playlists, which inflate association rule metrics."""
    stages = _build_stages(spark, folder, output)
    return affinity.find_near_duplicate_playlists(
        stages.coded_members, stages.catalog["playlist"]
    )


def artist_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who have each artist in a playlist."""
    return reach.estimate_artist_reach(read_table(spark, folder, "playlist"))


def most_listed_songs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent playlist songs, including those missing from the catalogue."""
    return reach.most_listed_songs(read_table(spark, folder, "playlist"))


def _build_stages(
    spark: SparkSession, folder: str, output: str | None
) -> PlaylistStages:
    return PlaylistStages(
        open_raw_catalog(spark, folder, output), working_folder(spark, output)
    )
