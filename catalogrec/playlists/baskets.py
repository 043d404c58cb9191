"""Build baskets (sets of catalogue tracks) from the artist and track names in playlists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    isnull,
    lit,
    lpad,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from catalogrec.catalog.tables import Catalog, get_distinct_links, names
from catalogrec.functions.text import join_array

PLAYLIST_KEY = ["user_id", "playlistname"]
SONG = ["artistname", "trackname"]
NAME_TABLES = ("tracks", "artists", "r_track_artist")


def track_artist_names(catalog: Catalog) -> DataFrame:
    """Return the distinct combinations of each track's names and its credited artists' names."""
    return (
        get_distinct_links(catalog, "r_track_artist")
        .join(names(catalog, "artist"), "artist_id")
        .join(names(catalog, "track"), "track_id")
        .select("artist_id", "artist_name", "track_id", "track_name")
    )


def build_song_lookup(credited_names: DataFrame) -> DataFrame:
    """Build a lookup table from the playlist name columns to ``track_id``."""
    return credited_names.select("artist_name", "track_name", "track_id").toDF(
        *SONG, "track_id"
    )


def match_playlist_entries(playlist: DataFrame, credited_names: DataFrame) -> DataFrame:
    """Join each playlist entry to every ``track_id`` with exactly the same artist and track name.

    The result identifies playlists by both ``PLAYLIST_KEY`` and ``group``. Column pruning keeps
    whichever is unused out of the shuffle.
    """
    matches = playlist.select("*", _basket_id()).join(
        build_song_lookup(credited_names), SONG
    )
    return matches.select(*PLAYLIST_KEY, "group", "track_id")


def baskets(entries: DataFrame) -> DataFrame:
    """Return one row per playlist with its distinct track ids as a delimited string.

    Use ``members`` for analysis.
    """
    track_sets = entries.groupBy(*PLAYLIST_KEY).agg(
        sort_array(collect_set("track_id")).alias("ids")
    )
    return track_sets.select(
        *PLAYLIST_KEY,
        join_array("ids").alias("track_ids"),
        size("ids").alias("track_count")
    )


def playlist_names(playlist: DataFrame) -> DataFrame:
    """Return each playlist's basket id (``group``), user id and name."""
    return playlist.select(*PLAYLIST_KEY).distinct().select(_basket_id(), *PLAYLIST_KEY)


def members(entries: DataFrame, item: str = "track_id") -> DataFrame:
    """Return baskets in long format, with one row per playlist (``group``) and ``item``.

    This avoids having to fit a whole basket in a single task.
    """
    return entries.select("group", col(item).alias("item")).distinct()


def user_tracks(entries: DataFrame) -> DataFrame:
    """Return distinct user-track pairs across all playlists, excluding null user ids."""
    return (
        entries.filter(col("user_id").isNotNull())
        .select("user_id", "track_id")
        .distinct()
    )


def _basket_id() -> Column:
    """Hash the user id and playlist name into a 128-bit surrogate key, aliased as ``group``.

    Null is treated as a regular key value. The hash is a quarter of the size of the natural key,
    and wide enough to make the risk of collisions negligible.
    """
    hashes = (xxhash64(lit(salt), isnull("user_id"), *PLAYLIST_KEY) for salt in (0, 1))
    return unhex(concat(*(lpad(F.hex(hash64), 16, "0") for hash64 in hashes))).alias(
        "group"
    )
