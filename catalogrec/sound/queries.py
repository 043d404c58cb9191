"""Audio feature and similarity queries over a folder of raw tables.

Queries that persist results write to ``output``, defaulting to a new subfolder of the shared folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from catalogrec.catalog import exports, rankings
from catalogrec.catalog.tables import open_raw_catalog, get_popular_tracks
from catalogrec.session import run_concurrently
from catalogrec.sound import audio, models, similarity
from catalogrec.sources.tables import read_table
from catalogrec.storage.files import join_path
from catalogrec.storage.publish import publish
from catalogrec.storage.scratch import materialize, output_folder


def scaled_audio_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scaled audio features of every track."""
    return audio.vectors_to_columns(_load_audio_vectors(spark, folder))


def genre_audio_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean audio features of each genre."""
    return audio.genre_profiles(open_raw_catalog(spark, folder))


def audio_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of each audio feature to detect outliers before they distort distances."""
    return audio.audio_quantiles(read_table(spark, folder, "audio_features"))


def sound_pair_distances(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute and publish pairwise audio distances between popular tracks."""
    popular_tracks = materialize(
        audio.filter_popular_tracks(_load_audio_vectors(spark, folder))
    )
    pairs = similarity.compute_pairwise_distances(
        popular_tracks, audio.AUDIO_VECTOR_SIZE
    )
    target = output_folder(spark, output)
    return publish(
        pairs, target, "sound_pair_distances", options=similarity.PARQUET_OPTIONS
    )


def nearest_tracks_by_sound(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest popular tracks to each popular track by audio distance."""
    return similarity.find_nearest_neighbours(
        audio.filter_popular_tracks(_load_audio_vectors(spark, folder))
    )


def nearest_tracks_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find ten approximate nearest neighbours for every track in the catalogue."""
    return similarity.find_nearest_neighbours(
        _load_audio_vectors(spark, folder), search=similarity.TEN_NEARBY
    )


def long_tail_nearest_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest popular track to each long-tail track by audio distance."""
    return similarity.find_nearest_popular_tracks(_load_audio_vectors(spark, folder))


def near_identical_sound_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all track pairs with near-identical audio features, such as re-releases."""
    return similarity.find_near_identical_pairs(_load_audio_vectors(spark, folder))


def refresh_nearest_tracks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored nearest neighbours after exports change the set of popular tracks."""
    path = join_path(output_folder(spark, output), "current_neighbours")
    catalog = open_raw_catalog(spark, folder)
    lines = read_table(spark, folder, "track_export_lines")
    table, vectors, updates = run_concurrently(
        spark,
        lambda: similarity.open_popular_neighbour_table(catalog, path),
        lambda: audio.build_scaled_vectors(catalog),
        lambda: exports.get_valid_updates(lines),
    )
    tracks = exports.upsert_tracks(
        catalog["tracks"], exports.get_latest_updates(updates)
    )
    popular_tracks = get_popular_tracks(tracks, audio.POPULARITY_THRESHOLD)
    similarity.refresh_neighbours(
        table, vectors.join(popular_tracks, "track_id", "left_semi")
    )
    return table.read()


def sound_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the catalogue into twelve clusters by audio features, for browsing by mood."""
    return models.sound_clusters(_load_audio_vectors(spark, folder))


def artist_genre_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict genres from audio for unlabelled artists; IDs ending in a digit form the holdout set."""
    is_holdout = col("artist_id").rlike(r"[0-9]\z")
    return models.predict_genres(
        open_raw_catalog(spark, folder), _load_audio_vectors(spark, folder), is_holdout
    )


def _load_audio_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return audio.build_scaled_vectors(open_raw_catalog(spark, folder))
