"""Catalogue queries over a folder of raw tables.

Queries that save results write to ``output``, which defaults to a new subfolder of the shared
folder. Once exports are merged into an ``output`` folder, tables written there use the merged
tracks.
"""

from pyspark.sql import DataFrame, SparkSession

from catalogrec.catalog import cleaning, exports, graphs, quality, rankings
from catalogrec.catalog.tables import open_raw_catalog
from catalogrec.session import map_concurrently
from catalogrec.sources.tables import read_table
from catalogrec.storage.files import join_path
from catalogrec.storage.publish import ascending, publish
from catalogrec.storage.scratch import materialize, output_folder

EXAMPLE_SEARCHES = ("night", "silver river", "FOLK rain", "café", "zzzz")


def clean_tracks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the tracks with a valid numeric popularity."""
    return _store_cleaned(spark, folder, output, "tracks")


def clean_albums(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the albums with a valid numeric popularity and release date."""
    return _store_cleaned(spark, folder, output, "albums")


def clean_artists(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the artists with a valid numeric popularity and follower count."""
    return _store_cleaned(spark, folder, output, "artists")


def _store_cleaned(
    spark: SparkSession, folder: str, output: str | None, name: str
) -> DataFrame:
    return open_raw_catalog(spark, folder).store(output_folder(spark, output), [name])[
        name
    ]


def rejected_catalog_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows that fail validation and return their rule violations."""
    output_path = output_folder(spark, output)

    def quarantine(name: str) -> DataFrame:
        rejected = cleaning.get_rejected_rows(name, read_table(spark, folder, name))
        return publish(rejected, output_path, f"rejected_{name}")

    return cleaning.get_rule_violations(
        map_concurrently(spark, quarantine, cleaning.CLEANING_RULES)
    )


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned foreign keys after cleaning, which joins would silently drop."""
    return quality.count_orphans(open_raw_catalog(spark, folder))


def track_lookup(
    spark: SparkSession, folder: str, track_id: str | None = None
) -> DataFrame:
    """Return the raw rows for ``track_id``, defaulting to the most frequent id."""
    tracks = read_table(spark, folder, "tracks")
    lookup_id = quality.get_most_frequent_id(tracks) if track_id is None else track_id
    return quality.filter_by_id(tracks, lookup_id)


def read_track_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the incremental CSV track exports and quarantine malformed lines."""
    records = materialize(
        exports.parse_records(read_table(spark, folder, "track_export_lines"))
    )
    publish(
        exports.get_malformed_lines(records),
        output_folder(spark, output),
        "malformed_track_lines",
    )
    return records.drop("line")


def upsert_track_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the incremental exports into the cleaned tracks table, one export at a time."""
    table = open_raw_catalog(
        spark, folder, output_folder(spark, output)
    ).updatable_tracks()
    updates = exports.get_valid_updates(read_table(spark, folder, "track_export_lines"))
    exports.merge_exports(table, updates)
    return table.read()


def top_tracks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write tracks above the popularity threshold, most popular first."""
    return _store_ranking(spark, folder, output, "top_tracks")


def top_albums(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write albums above the popularity threshold, most popular first, then newest first."""
    return _store_ranking(spark, folder, output, "top_albums")


def annual_top_albums(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write popular albums released from 2020 onwards, sorted by release month."""
    return _store_ranking(spark, folder, output, "annual_top_albums")


def annual_top_tracks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write popular tracks on popular albums released from 2020 onwards."""
    return _store_ranking(spark, folder, output, "annual_top_tracks")


def fave_singers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the 200 most popular artists."""
    return _store_ranking(spark, folder, output, "fave_singers")


def top_singers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the 200 most followed artists."""
    return _store_ranking(spark, folder, output, "top_singers")


def fave_genres(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write genres ranked by artist count and average popularity."""
    return _store_ranking(spark, folder, output, "fave_genres")


def annual_fave_genres(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write monthly genre rankings by album count and average popularity, from 2020 onwards."""
    return _store_ranking(spark, folder, output, "annual_fave_genres")


def _store_ranking(
    spark: SparkSession, folder: str, output: str | None, name: str
) -> DataFrame:
    build, layout, _ = rankings.RANKINGS[name]
    ranking_df = build(open_raw_catalog(spark, folder, output), rankings.DEFAULTS)
    return publish(ranking_df, output_folder(spark, output), name, layout)


def genre_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each genre's share of monthly releases and its month-over-month change in count."""
    return rankings.genre_monthly_trend(open_raw_catalog(spark, folder))


def top_tracks_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most popular tracks per genre."""
    return rankings.rank_tracks_by_genre(open_raw_catalog(spark, folder))


def top_tracks_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most popular tracks per release year."""
    return rankings.rank_tracks_by_year(open_raw_catalog(spark, folder))


def artist_collaboration_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of artists linked by shared tracks."""
    return graphs.find_collaboration_groups(open_raw_catalog(spark, folder))


def artist_collaboration_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each artist's collaborator count and PageRank in the collaboration graph."""
    return graphs.compute_collaboration_rank(open_raw_catalog(spark, folder))


def same_recording_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of track ids that are releases of the same recording."""
    return graphs.find_recording_groups(open_raw_catalog(spark, folder))
