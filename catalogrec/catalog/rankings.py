"""Popularity rankings of tracks, albums, artists and genres."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, when, year

from catalogrec.catalog.tables import Catalog, get_track_genres, get_popular_tracks
from catalogrec.functions.dates import (
    MAX_EPOCH_MS,
    month_start_ms,
    previous_month,
    to_utc_date,
    year_month,
)
from catalogrec.operators.joins import lookup_join
from catalogrec.operators.ranking import top_k
from catalogrec.storage.publish import Layout, ascending, descending, sort_order


@dataclass(frozen=True)
class RankingSettings:
    """Popularity threshold, start month for recent releases, and artist limit for rankings."""

    popularity_above: int = 10
    first_month: int = 202001
    singers: int = 200


DEFAULTS = RankingSettings()


def top_tracks(catalog: Catalog, settings: RankingSettings = DEFAULTS) -> DataFrame:
    """Return all track rows above the popularity threshold."""
    popular_tracks = catalog["tracks"].filter(
        col("popularity") > settings.popularity_above
    )
    return popular_tracks.select(
        "id", "name", "audio_feature_id", "popularity", "preview_url"
    )


def top_albums(catalog: Catalog, settings: RankingSettings = DEFAULTS) -> DataFrame:
    """Return all album rows above the popularity threshold, with their release month."""
    return _get_popular_albums(catalog["albums"], settings)


def annual_top_albums(
    catalog: Catalog, settings: RankingSettings = DEFAULTS
) -> DataFrame:
    """Return recent top albums, filtering directly on ``release_date`` for predicate pushdown."""
    is_recent = col("release_date").between(
        month_start_ms(settings.first_month), MAX_EPOCH_MS
    )
    return _get_popular_albums(catalog["albums"].filter(is_recent), settings)


def _get_popular_albums(albums: DataFrame, settings: RankingSettings) -> DataFrame:
    popular_albums = albums.filter(col("popularity") > settings.popularity_above)
    month = year_month(col("release_date")).alias("release_month")
    return popular_albums.select("id", "name", month, "popularity")


def annual_top_tracks(
    catalog: Catalog, settings: RankingSettings = DEFAULTS
) -> DataFrame:
    """Return the top tracks on recent top albums, repeated for each matching album-track link."""
    albums = annual_top_albums(catalog, settings).selectExpr(
        "id AS album_id", "name AS album_name", "release_month"
    )
    tracks = top_tracks(catalog, settings).selectExpr(
        "id AS track_id",
        "name AS track_name",
        "audio_feature_id",
        "popularity AS track_popularity",
    )
    return (
        catalog["r_albums_tracks"]
        .join(albums, "album_id")
        .join(tracks, "track_id")
        .select(
            "album_id",
            "track_id",
            "album_name",
            "track_name",
            "audio_feature_id",
            "track_popularity",
            "release_month",
        )
    )


def fave_singers(catalog: Catalog, settings: RankingSettings = DEFAULTS) -> DataFrame:
    """Return the most popular artists."""
    return _get_top_artists(catalog, "popularity", "followers", settings.singers)


def top_singers(catalog: Catalog, settings: RankingSettings = DEFAULTS) -> DataFrame:
    """Return the most followed artists."""
    return _get_top_artists(catalog, "followers", "popularity", settings.singers)


def _get_top_artists(
    catalog: Catalog, metric_col: str, tiebreak_col: str, limit: int
) -> DataFrame:
    sort_keys = (
        descending(metric_col)
        + ascending("id")
        + descending(tiebreak_col)
        + ascending("name")
    )
    return catalog["artists"].orderBy(*sort_order(sort_keys)).limit(limit)


def fave_genres(catalog: Catalog, settings: RankingSettings = DEFAULTS) -> DataFrame:
    """Aggregate artist count and popularity by genre, including duplicate rows and links."""
    artists = (
        catalog["artists"]
        .filter(col("id").isNotNull() & (col("popularity") > settings.popularity_above))
        .groupBy(col("id").alias("artist_id"))
        .agg(count("*").alias("weight"), F.sum("popularity").alias("points"))
    )
    return _aggregate_by_genre(
        lookup_join(catalog["r_artist_genre"], artists, "artist_id")
    )


def annual_fave_genres(
    catalog: Catalog, settings: RankingSettings = DEFAULTS
) -> DataFrame:
    """Aggregate the count and popularity of recent top albums by genre and release month.

    Every combination of album, credit, artist and genre rows is counted. Rows are pre-aggregated
    into weights, so duplicates across tables do not cause join fan-out.
    """
    albums = (
        annual_top_albums(catalog, settings)
        .groupBy(col("id").alias("album_id"), "release_month")
        .agg(count("*").alias("weight"), F.sum("popularity").alias("points"))
    )
    releases = (
        catalog["r_albums_artists"]
        .join(albums, "album_id")
        .groupBy("artist_id", "release_month")
        .agg(F.sum("weight").alias("weight"), F.sum("points").alias("points"))
    )
    artist_counts = catalog["artists"].groupBy(col("id").alias("artist_id")).count()
    artist_genres = (
        lookup_join(catalog["r_artist_genre"], artist_counts, "artist_id")
        .groupBy("artist_id", "genre_id")
        .agg(F.sum("count").alias("copies"))
    )
    weighted_df = releases.join(artist_genres, "artist_id").withColumns(
        {name: col(name) * col("copies") for name in ("weight", "points")}
    )
    return _aggregate_by_genre(weighted_df, "release_month")


def _aggregate_by_genre(weighted_df: DataFrame, *group_keys: str) -> DataFrame:
    return weighted_df.groupBy(col("genre_id").alias("genre"), *group_keys).agg(
        F.sum("points").alias("sum_popularity"),
        (F.sum("points") / F.sum("weight")).alias("avg_popularity"),
        F.sum("weight").alias("count"),
    )


class Ranking(NamedTuple):
    """Build function, output layout and input tables of a published ranking."""

    build: Callable[[Catalog, RankingSettings], DataFrame]
    layout: Layout
    inputs: tuple[str, ...]


RANKINGS = {
    "top_tracks": Ranking(top_tracks, descending("popularity"), ("tracks",)),
    "top_albums": Ranking(
        top_albums, descending("popularity", "release_month"), ("albums",)
    ),
    "annual_top_albums": Ranking(
        annual_top_albums, descending("release_month", "popularity"), ("albums",)
    ),
    "annual_top_tracks": Ranking(
        annual_top_tracks,
        descending("release_month", "track_popularity"),
        ("tracks", "albums", "r_albums_tracks"),
    ),
    "fave_singers": Ranking(fave_singers, descending("popularity"), ("artists",)),
    "top_singers": Ranking(top_singers, descending("followers"), ("artists",)),
    "fave_genres": Ranking(
        fave_genres,
        descending("count", "avg_popularity"),
        ("artists", "r_artist_genre"),
    ),
    "annual_fave_genres": Ranking(
        annual_fave_genres,
        descending("release_month", "count", "avg_popularity"),
        ("albums", "artists", "r_albums_artists", "r_artist_genre"),
    ),
}


def genre_monthly_trend(
    catalog: Catalog, settings: RankingSettings = DEFAULTS
) -> DataFrame:
    """Return each genre's share of monthly releases and its month-over-month change in count.

    The change is relative to the previous calendar month, so it is null for the first month.
    """
    counts = (
        annual_fave_genres(catalog, settings)
        .filter(col("genre").isNotNull())
        .select("genre", "release_month", "count")
    )
    month = col("release_month")
    # Both windows run over aggregated data, with only one row per genre and month.
    genre_window = Window.partitionBy("genre").orderBy(month)
    previous_count = when(
        lag(month).over(genre_window) == previous_month(month),
        lag("count").over(genre_window),
    ).when(previous_month(month) >= settings.first_month, 0)
    share = col("count") / F.sum("count").over(Window.partitionBy(month))
    return counts.withColumns(
        {"share": share, "previous_count": previous_count}
    ).withColumn("change", col("count") - col("previous_count"))


def get_genre_tracks(
    tracks: DataFrame, track_genres: DataFrame, settings: RankingSettings = DEFAULTS
) -> DataFrame:
    """Return ``genre``, ``track_id`` and ``popularity`` for tracks above the threshold."""
    return lookup_join(
        track_genres, get_popular_tracks(tracks, settings.popularity_above), "track_id"
    )


def rank_tracks_by_genre(
    catalog: Catalog, k: int = 10, settings: RankingSettings = DEFAULTS
) -> DataFrame:
    """Return the ``k`` most popular tracks per genre."""
    candidates = get_genre_tracks(
        catalog["tracks"], get_track_genres(catalog), settings
    )
    return top_k(candidates, "genre", [desc("popularity"), "track_id"], k)


def rank_tracks_by_year(
    catalog: Catalog, k: int = 100, settings: RankingSettings = DEFAULTS
) -> DataFrame:
    """Return the ``k`` most popular tracks per year, using each track's earliest album year."""
    album_years = (
        catalog["albums"]
        .select("id", year(to_utc_date(col("release_date"))).alias("release_year"))
        .dropna()
        .groupBy(col("id").alias("album_id"))
        .agg(F.min("release_year").alias("release_year"))
    )
    candidates = (
        lookup_join(catalog["r_albums_tracks"], album_years, "album_id")
        .groupBy("track_id")
        .agg(F.min("release_year").alias("release_year"))
        .join(
            get_popular_tracks(catalog["tracks"], settings.popularity_above), "track_id"
        )
    )
    return top_k(candidates, "release_year", [desc("popularity"), "track_id"], k)
