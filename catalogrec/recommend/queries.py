"""Recommendation queries over a folder of raw tables.

Queries given an ``output`` folder share its persisted stages with the playlist queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogrec.catalog.tables import open_raw_catalog, get_track_genres
from catalogrec.plans.playlist_mining import PlaylistStages
from catalogrec.playlists.baskets import match_playlist_entries, user_tracks
from catalogrec.playlists.codes import Codes, track_codes, build_user_codes
from catalogrec.schemas import USER_TRACK_KEY
from catalogrec.session import run_concurrently
from catalogrec.sound.audio import build_scaled_vectors
from catalogrec.sources.tables import read_table
from catalogrec.storage.scratch import (
    eager_shuffle_cleanup,
    materialize,
    working_folder,
)

# 22 June 2021, 00:00 UTC.
TRAINING_END_MS = 1_624_320_000_000


def _build_stages(
    spark: SparkSession, folder: str, output: str | None
) -> PlaylistStages:
    return PlaylistStages(
        open_raw_catalog(spark, folder, output), working_folder(spark, output)
    )


def _load_encoded_tracks_and_genres(stages: PlaylistStages) -> list[DataFrame]:
    spark = stages.catalog.spark
    genres = stages.track_codes.encoded(get_track_genres(stages.catalog))
    return run_concurrently(
        spark, lambda: stages.coded_user_tracks, lambda: materialize(genres)
    )


def _encode_interactions(
    stages: PlaylistStages, ratings: DataFrame
) -> tuple[Codes, DataFrame, DataFrame]:
    """Return ID encodings that include log-only IDs, plus the encoded playlist entries and ratings."""
    catalog = stages.catalog
    ratings = materialize(ratings.select(*USER_TRACK_KEY, "score", "event_ms"))
    users = build_user_codes(
        catalog["playlist"].select("user_id").union(ratings.select("user_id"))
    )
    tracks = track_codes(
        catalog["tracks"].select("id").union(ratings.select("track_id"))
    )
    playlist = users.encoded(catalog["playlist"])
    names = tracks.encoded(stages.credited_names)
    entries = materialize(match_playlist_entries(playlist, names).drop("playlistname"))
    codes = Codes(users, tracks)
    return codes, entries, codes.encoded(ratings)
