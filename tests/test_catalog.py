"""Edge-case tests for the catalogue's business rules, using small handcrafted datasets."""

import pyarrow.parquet as pq

from catalogrec.catalog import graphs, queries, rankings
from catalogrec.catalog.cleaning import clean_table, cleaned_schema, get_rejected_rows
from catalogrec.catalog.tables import open_raw_catalog
from catalogrec.playlists import baskets
from catalogrec.schemas import AUDIO_COLUMNS, RAW_CATALOG_SCHEMAS
from catalogrec.sound.audio import build_scaled_vectors
from catalogrec.sources.tables import create_local_df
from tests.support import assert_same_rows

NEW_YEAR_2020_MS = 1_577_836_800_000


def create_catalog(spark, **tables):
    """Build a cleaned catalogue from ``table=(column names, row, ...)``; other columns are null."""
    catalog = {}
    for name, (columns, *rows) in tables.items():
        schema = cleaned_schema(name)
        records = [dict(zip(columns.split(), row)) for row in rows]
        values = [[record.get(column) for column in schema.names] for record in records]
        catalog[name] = create_local_df(spark, values, schema)
    return catalog


def test_numeric_overflow_becomes_null_without_rejecting_row(spark):
    rows = [
        ("a", "1", "007", "5000000000"),
        ("b", "2", "9" * 11, "1"),
        ("c", "3", "5", None),
    ]
    raw_df = create_local_df(spark, rows, RAW_CATALOG_SCHEMAS["artists"])
    assert_same_rows(
        clean_table("artists", raw_df),
        [("a", "1", 7, 5_000_000_000), ("b", "2", None, 1)],
    )
    assert_same_rows(get_rejected_rows("artists", raw_df), rows[2:])


def test_annual_top_tracks_filters_by_popularity_and_release_date(spark):
    albums = [("new", 11, 0), ("unpopular", 10, 0), ("old", 11, -1)]
    catalog = create_catalog(
        spark,
        tracks=("id popularity", ("t", 11), ("u", 10)),
        albums=(
            "id popularity release_date",
            *((*a[:2], NEW_YEAR_2020_MS + a[2]) for a in albums),
        ),
        r_albums_tracks=(
            "album_id track_id",
            ("new", "u"),
            *((a[0], "t") for a in albums),
        ),
    )
    result_df = rankings.annual_top_tracks(catalog).select(
        "album_id", "track_id", "release_month"
    )
    assert_same_rows(result_df, [("new", "t", 202001)])


def test_annual_fave_genres_counts_album_once_per_artist_row(spark):
    catalog = create_catalog(
        spark,
        albums=("id popularity release_date", ("album", 50, NEW_YEAR_2020_MS)),
        artists=("id popularity", ("a", 0), ("b", 0), ("b", 0)),
        r_albums_artists=(
            "album_id artist_id",
            ("album", "a"),
            ("album", "b"),
            ("album", "c"),
        ),
        r_artist_genre=("artist_id genre_id", ("a", "pop"), ("b", "pop"), ("c", "pop")),
    )
    assert_same_rows(
        rankings.annual_fave_genres(catalog), [("pop", 202001, 150, 50.0, 3)]
    )


def test_ranking_breaks_ties_at_cutoff_by_smallest_id(spark):
    artists = [(None, 5), ("b", 5), ("B", 5), ("A", None)]
    catalog = create_catalog(spark, artists=("id popularity", *artists))
    singers_df = rankings.fave_singers(catalog, rankings.RankingSettings(singers=1))
    assert_same_rows(singers_df.select("id"), [("B",)])


def test_baskets_include_all_matching_tracks_and_allow_null_keys(spark):
    playlists = [("u", "mix"), ("v", "mix"), (None, "u"), ("u", None), ("u", "")]
    catalog = create_catalog(
        spark,
        tracks=("id name", ("t2", "Song"), ("t1", "Song"), ("t3", "song")),
        artists=("id name", ("a", "Band")),
        r_track_artist=("track_id artist_id", ("t1", "a"), ("t2", "a"), ("t3", "a")),
        playlist=(
            "user_id playlistname artistname trackname",
            *((*playlist, "Band", "Song") for playlist in playlists * 2),
        ),
    )
    entries_df = baskets.match_playlist_entries(
        catalog["playlist"], baskets.track_artist_names(catalog)
    )
    assert_same_rows(
        baskets.baskets(entries_df), [(*playlist, "t1|t2", 2) for playlist in playlists]
    )
    assert baskets.members(entries_df).count() == 2 * len(playlists)


def test_recording_groups_transitively_link_durations_within_two_seconds(spark):
    durations = {"a": 2000, "b": 4000, "c": 6000, "d": 8001, "e": -(2**31), "f": None}
    catalog = create_catalog(
        spark,
        tracks=(
            "id name duration",
            *(
                (track, " SONG" if track == "b" else "Song", ms)
                for track, ms in durations.items()
            ),
        ),
        r_track_artist=("track_id artist_id", *((track, "x") for track in durations)),
    )
    assert_same_rows(
        graphs.find_recording_groups(catalog), [(track, "a", 3) for track in "abc"]
    )


def test_zero_variance_audio_feature_is_scaled_to_zero(spark):
    feature_rows = [
        (feature_id, value, *[1] * 12)
        for feature_id, value in zip("abcc", [2.0, 4.0, 6.0, 9.0])
    ]
    catalog = create_catalog(
        spark,
        tracks=(
            "id audio_feature_id popularity",
            *((t, t, 1) for t in "abc"),
            ("a", None, 9),
        ),
        audio_features=(f"id {' '.join(AUDIO_COLUMNS)}", *feature_rows),
    )
    expected = [("a", 9, 1.0), ("b", 1, 2.0), ("c", 1, 3.0)]
    assert_same_rows(
        build_scaled_vectors(catalog),
        [(t, p, [v] + [0.0] * 12) for t, p, v in expected],
    )


def test_every_raw_row_is_written_sorted_or_quarantined(spark, odd_folder, tmp_path):
    queries.clean_tracks(spark, odd_folder, str(tmp_path))
    queries.rejected_catalog_rows(spark, odd_folder, str(tmp_path))
    stored = pq.read_table(tmp_path / "tracks.parquet").select(["id", "popularity"])
    rejected = pq.read_table(tmp_path / "rejected_tracks.parquet")
    assert stored == stored.sort_by([("id", "ascending"), ("popularity", "descending")])
    assert len(stored) + len(rejected) == len(
        pq.read_table(f"{odd_folder}/tracks.parquet")
    )


def test_malformed_export_lines_are_preserved_as_text(spark, odd_folder, tmp_path):
    records_df = queries.read_track_exports(spark, odd_folder, str(tmp_path))
    malformed_lines = pq.read_table(tmp_path / "malformed_track_lines.parquet")[
        "line"
    ].to_pylist()
    assert len(malformed_lines) == records_df.filter("status = 'malformed'").count()
    assert 'new-2,1,2,0,a,"open,,1,70,' in malformed_lines


def test_rankings_use_predicate_pushdown_and_column_pruning(
    spark, small_folder, tmp_path, capsys
):
    catalog = open_raw_catalog(spark, small_folder).store(
        str(tmp_path), ["artists", "r_artist_genre"]
    )
    rankings.fave_genres(catalog).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(popularity,10)" in plan
    assert "ReadSchema: struct<id:string,popularity:int>" in plan
