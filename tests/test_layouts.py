"""Test the sort order of output tables and the reports that jobs produce for them."""

import math

import pytest
from catalogrec.catalog.tables import open_raw_catalog
from catalogrec.plans import queries, sql
from catalogrec.plans.playlist_mining import (
    RULES_TABLE,
    SETS_TABLE,
    run_playlist_mining,
)
from catalogrec.playlists.sql import FREQUENT_TRACK_SETS, TRACK_ASSOCIATION_RULES
from catalogrec.sound import similarity
from catalogrec.sound.queries import sound_pair_distances
from tests.support import assert_stored_in_order, fetch_duckdb_rows, read_rows_per_file

RANKING_ORDERS = {
    "top_tracks": ("popularity",),
    "top_albums": ("popularity", "release_month"),
    "annual_top_albums": ("release_month", "popularity"),
    "annual_top_tracks": ("release_month", "track_popularity"),
    "fave_singers": ("popularity",),
    "top_singers": ("followers",),
    "fave_genres": ("count", "avg_popularity"),
    "annual_fave_genres": ("release_month", "count", "avg_popularity"),
}


@pytest.fixture(scope="module")
def rankings(spark, medium_folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rankings")
    queries.statistics_job(spark, medium_folder, str(output_dir))
    return output_dir / "statistics"


@pytest.mark.parametrize("name", RANKING_ORDERS)
def test_ranking_is_written_in_descending_order(rankings, name):
    assert_stored_in_order(
        rankings / f"{name}.parquet", *RANKING_ORDERS[name], descending=True
    )


def test_sound_distances_are_computed_once_and_written_to_balanced_files(
    spark, medium_folder, tmp_path, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def spy_distance_table(*args, original=similarity.distance_table, **kwargs):
        pairs_df = original(*args, **kwargs)
        return pairs_df.mapInArrow(count_rows, pairs_df.schema)

    monkeypatch.setattr(similarity, "distance_table", spy_distance_table)
    sound_pair_distances(spark, medium_folder, str(tmp_path))
    table_path = tmp_path / "sound_pair_distances.parquet"
    assert_stored_in_order(table_path, "norm", "ori_track_id")
    file_row_counts = list(map(len, read_rows_per_file(table_path, "norm")))
    assert row_counter.value == sum(file_row_counts) > 5 * max(file_row_counts)


def test_mining_reports_row_counts_and_top_twenty_rows(spark, small_folder, tmp_path):
    reports = run_playlist_mining(open_raw_catalog(spark, small_folder), str(tmp_path))
    statements = {
        SETS_TABLE: f"FROM ({FREQUENT_TRACK_SETS}) ORDER BY freq DESC, track_ids",
        RULES_TABLE: f"FROM ({TRACK_ASSOCIATION_RULES}) ORDER BY confidence DESC, 1, 2",
    }
    for name, statement in statements.items():
        expected = [row[:3] for row in fetch_duckdb_rows(small_folder, statement)]
        assert reports[name].row_count == len(expected) > 20
        assert [row[:3] for row in reports[name].preview] == expected[:20]
