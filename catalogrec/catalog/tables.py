"""Access to the ten catalogue tables and the derived views shared across jobs."""

from collections.abc import Collection, Iterator, Mapping
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from catalogrec.catalog.cleaning import clean_table, cleaned_schema
from catalogrec.catalog.exports import get_track_table
from catalogrec.functions.text import concat_distinct
from catalogrec.schemas import RAW_CATALOG_SCHEMAS, STRING
from catalogrec.session import map_concurrently
from catalogrec.sources.tables import read_table, table_path
from catalogrec.storage.files import join_path
from catalogrec.storage.keyed_table import KeyedTable
from catalogrec.storage.publish import ascending, descending, publish

# Cleaned tables by name: a ``CatalogFolder``, or any dict containing the required tables.
Catalog = Mapping[str, DataFrame]

UPDATED_TRACKS = "current_tracks"
SORT_ORDERS = {
    "tracks": ascending("id") + descending("popularity"),
    "albums": ascending("id") + descending("popularity"),
    "artists": ascending("id") + descending("popularity", "followers"),
    "audio_features": ascending("id"),
    "playlist": ascending("user_id", "playlistname"),
}


class CatalogFolder(Mapping[str, DataFrame]):
    """A mapping of cleaned catalogue tables, read lazily from a folder.

    With ``raw=True`` the folder contains raw exported tables, which are cleaned on read;
    otherwise it contains the output of the load job.

    Incremental exports are merged into a copy of the tracks table under ``updates`` (default:
    ``folder``). Reads use that copy as long as the base tracks table is unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw: bool = False,
        updates: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.raw = raw
        self._updated = get_track_table(
            spark, join_path(updates or folder, UPDATED_TRACKS)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name == "tracks" and self.has_updates():
            return self._updated.read().drop("source_file")
        if self.raw:
            return clean_table(
                name,
                read_table(self.spark, self.folder, name, RAW_CATALOG_SCHEMAS[name]),
            )
        return read_table(self.spark, self.folder, name, cleaned_schema(name))

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_CATALOG_SCHEMAS)

    def __len__(self) -> int:
        return len(RAW_CATALOG_SCHEMAS)

    def paths(self, *table_names: str) -> list[str]:
        """Return the paths used to detect changes to the given tables."""
        paths = [table_path(self.folder, name) for name in table_names]
        if "tracks" in table_names and self.has_updates():
            paths.append(self._updated.latest_receipt())
        return paths

    def as_loaded(self) -> "CatalogFolder":
        """Return the base catalogue, without incremental updates."""
        base_catalog = copy(self)
        base_catalog._updated = None
        return base_catalog

    def has_updates(self) -> bool:
        """Return whether tracks are read from the updatable copy."""
        base_paths = [table_path(self.folder, "tracks")]
        return self._updated is not None and self._updated.is_based_on(base_paths)

    def updatable_tracks(self) -> KeyedTable:
        """Return the merge target for exports, reinitialising it if the base tracks changed."""
        base_catalog = self.as_loaded()
        null_source_file = lit(None).cast(STRING)
        self._updated.start_from(
            lambda: base_catalog["tracks"].withColumn("source_file", null_source_file),
            base_catalog.paths("tracks"),
        )
        return self._updated

    def store(
        self, folder: str, table_names: Collection[str] = RAW_CATALOG_SCHEMAS
    ) -> "CatalogFolder":
        """Write cleaned tables to ``folder`` in their standard layout, overwriting existing data."""
        map_concurrently(
            self.spark,
            lambda name: publish(self[name], folder, name, SORT_ORDERS.get(name, ())),
            table_names,
        )
        return CatalogFolder(self.spark, folder)


def open_raw_catalog(
    spark: SparkSession, folder: str, updates: str | None = None
) -> CatalogFolder:
    """Open raw tables as a cleaned catalogue, including any exports merged under ``updates``."""
    return CatalogFolder(spark, folder, raw=True, updates=updates)


def get_distinct_links(catalog: Catalog, table_name: str) -> DataFrame:
    """Return the distinct rows of a link table where both keys are non-null."""
    return catalog[table_name].dropna().distinct()


def names(catalog: Catalog, entity: str) -> DataFrame:
    """Return distinct (``<entity>_id``, ``<entity>_name``) pairs for tracks, albums or artists."""
    entity_df = catalog[f"{entity}s"].filter(col("id").isNotNull())
    return (
        entity_df.select("id", "name").toDF(f"{entity}_id", f"{entity}_name").distinct()
    )


def get_popular_tracks(tracks_df: DataFrame, popularity_threshold: int) -> DataFrame:
    """Return ``track_id`` and maximum ``popularity`` for tracks strictly above the threshold."""
    return (
        tracks_df.filter(
            col("id").isNotNull() & (col("popularity") > popularity_threshold)
        )
        .groupBy(col("id").alias("track_id"))
        .agg(F.max("popularity").alias("popularity"))
    )


def get_track_genres(catalog: Catalog) -> DataFrame:
    """Return distinct (``track_id``, ``genre``) pairs, joined through each credited artist."""
    return (
        catalog["r_track_artist"]
        .dropna()
        .join(get_distinct_links(catalog, "r_artist_genre"), "artist_id")
        .select("track_id", col("genre_id").alias("genre"))
        .distinct()
    )


def aggregate_artist_genres(artist_genres_df: DataFrame, output_col: str) -> DataFrame:
    """Concatenate each artist's distinct genres, giving an empty string if all are null."""
    valid_df = artist_genres_df.filter(col("artist_id").isNotNull())
    return valid_df.groupBy("artist_id").agg(
        concat_distinct("genre_id").alias(output_col)
    )
