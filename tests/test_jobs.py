"""End-to-end tests for batch jobs, covering their outputs and the stages skipped on a rerun."""

import csv
import json
import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from catalogrec import cli
from catalogrec.catalog import exports
from catalogrec.catalog import sql as catalog_sql
from catalogrec.catalog.queries import top_tracks, upsert_track_exports
from catalogrec.catalog.rankings import RANKINGS
from catalogrec.catalog.tables import open_raw_catalog
from catalogrec.plans import queries, sql
from catalogrec.plans.playlist_mining import RULES_TABLE, SETS_TABLE
from catalogrec.schemas import RAW_CATALOG_SCHEMAS
from catalogrec.sound.queries import refresh_nearest_tracks
from catalogrec.sound.similarity import (
    open_neighbour_table,
    find_nearest_neighbours,
    refresh_neighbours,
)
from catalogrec.sound.sql import REFRESH_NEAREST_TRACKS
from catalogrec.sources.tables import read_table
from tests.support import assert_matches_sql, create_df, fetch_duckdb_rows


@pytest.fixture
def computed(caplog):
    """Return a function that lists the stages computed since it was last called."""
    caplog.set_level(logging.INFO, "catalogrec")

    def pop_computed_stages():
        stage_names = [
            message.split()[1]
            for message in caplog.messages
            if message.startswith("computing")
        ]
        caplog.clear()
        return stage_names

    return pop_computed_stages


@pytest.fixture(scope="module")
def manifest(small_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, schema in RAW_CATALOG_SCHEMAS.items():
        rows = pq.read_table(f"{small_folder}/{name}.parquet").to_pylist()
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, schema.names)
            writer.writeheader()
            writer.writerows(
                {key: _replace_line_breaks(row[key]) for key in row} for row in rows
            )
    path = folder / "manifest.json"
    path.write_text(json.dumps({name: f"{name}.csv" for name in RAW_CATALOG_SCHEMAS}))
    return str(path)


def _replace_line_breaks(value):
    return (
        value.replace("\r", " ").replace("\n", " ") if isinstance(value, str) else value
    )


@pytest.fixture
def run_command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_load_and_statistics_commands(
    spark, small_folder, manifest, tmp_path, run_command
):
    catalog_dir, index_dir, rankings_dir = (
        tmp_path / name for name in ("catalog", "index", "rankings")
    )
    run_command(
        "load", manifest, catalog_dir, "--search", index_dir, "--search-format", "json"
    )
    cleaning_sql = {
        "tracks": catalog_sql.CLEAN_TRACKS,
        "albums": catalog_sql.CLEAN_ALBUMS,
    }
    for name, statement in cleaning_sql.items():
        stored_df = spark.read.parquet(f"{catalog_dir}/{name}.parquet").select(
            "id", "popularity"
        )
        assert_matches_sql(
            stored_df, small_folder, f"SELECT id, popularity FROM ({statement})"
        )
    documents = fetch_duckdb_rows(small_folder, catalog_sql.SEARCH_DOCUMENTS)
    assert spark.read.json(f"{index_dir}/search_documents").count() == len(documents)

    run_command("statistics", catalog_dir, rankings_dir, "--singers", 3)
    assert spark.read.parquet(f"{rankings_dir}/top_singers.parquet").count() == 3


def test_cli_sql_and_query_commands(
    spark, small_folder, manifest, tmp_path, run_command, capsys
):
    run_command(
        "sql",
        manifest,
        "SELECT count(*) AS genres, year_month(0L) AS month FROM genres",
    )
    assert "|480   |197001|" in capsys.readouterr().out
    run_command("query", "top_tracks", small_folder, "--output", tmp_path)
    stored_df = spark.read.parquet(f"{tmp_path}/results/top_tracks.parquet")
    assert_matches_sql(stored_df, small_folder, catalog_sql.TOP_TRACKS)


def test_statistics_job_report_matches_reference_sql(spark, odd_folder):
    assert_matches_sql(
        queries.statistics_job(spark, odd_folder), odd_folder, sql.STATISTICS_JOB
    )


def test_mining_recomputes_only_stages_downstream_of_changed_input(
    spark, small_folder, tmp_path, computed
):
    source_dir = shutil.copytree(
        small_folder, tmp_path / "tables", copy_function=shutil.copyfile
    )
    output_dir = str(tmp_path / "output")
    queries.playlist_mining_job(spark, str(source_dir), output_dir)
    assert "track_artist_names" in computed()

    playlist_path = Path(source_dir) / "playlist.parquet"
    pq.write_table(pq.read_table(playlist_path).slice(300), playlist_path)
    result_df = queries.playlist_mining_job(spark, str(source_dir), output_dir)
    assert_matches_sql(result_df, source_dir, sql.PLAYLIST_MINING_JOB)
    assert computed() == ["basket_members", "itemsets", SETS_TABLE, RULES_TABLE]


def test_changing_min_confidence_reuses_itemsets(
    spark, small_folder, tmp_path, computed, run_command
):
    tables = ["tracks", "artists", "r_track_artist", "playlist"]
    catalog = open_raw_catalog(spark, small_folder).store(
        str(tmp_path / "catalog"), tables
    )
    run_command("mine", catalog.folder, tmp_path / "mined", "--skip-sets")
    assert SETS_TABLE not in computed()
    run_command(
        "mine", catalog.folder, tmp_path / "mined", "--skip-sets", "--min-confidence", 1
    )
    assert computed() == [RULES_TABLE]
    run_command("mine", catalog.folder, tmp_path / "mined", "--skip-rules")
    assert computed() == [SETS_TABLE]


def test_merge_export_is_order_independent_and_idempotent(spark, odd_folder, tmp_path):
    table = open_raw_catalog(spark, odd_folder, str(tmp_path)).updatable_tracks()
    updates_df = exports.get_valid_updates(
        read_table(spark, odd_folder, "track_export_lines")
    )
    source_files = sorted(
        source_file
        for (source_file,) in updates_df.select("source_file").distinct().collect()
    )
    for source_file in [*reversed(source_files), source_files[2]]:
        exports.merge_export(
            table, updates_df.filter(updates_df["source_file"] == source_file)
        )
    assert_matches_sql(table.read(), odd_folder, catalog_sql.UPSERT_TRACK_EXPORTS)


def test_rankings_include_upserts_until_source_catalog_changes(
    spark, small_folder, odd_folder, tmp_path
):
    output_dir = str(tmp_path)
    merged_sql = sql.with_merged_tracks(catalog_sql.TOP_TRACKS)
    upsert_track_exports(spark, small_folder, output_dir)
    assert fetch_duckdb_rows(
        small_folder, f"({merged_sql}) EXCEPT ({catalog_sql.TOP_TRACKS})"
    )
    assert_matches_sql(
        top_tracks(spark, small_folder, output_dir), small_folder, merged_sql
    )

    assert_matches_sql(
        top_tracks(spark, odd_folder, output_dir), odd_folder, catalog_sql.TOP_TRACKS
    )
    rebuilt_df = upsert_track_exports(spark, odd_folder, output_dir)
    assert_matches_sql(rebuilt_df, odd_folder, catalog_sql.UPSERT_TRACK_EXPORTS)


@pytest.mark.parametrize("left", [1, 0])
def test_refresh_deletes_lists_with_no_remaining_neighbours(spark, tmp_path, left):
    rows = [("a", [0.0]), ("b", [1.0]), ("c", [3.0])]
    schema = "track_id string, vector array<double>"
    table = open_neighbour_table(spark, str(tmp_path))
    table.commit(0, find_nearest_neighbours(create_df(spark, rows, schema)))
    for _ in range(2):
        refresh_neighbours(table, create_df(spark, rows[:left], schema))
        assert table.read().collect() == []
    assert table.changed_by(2) == []


def test_neighbour_refresh_is_incremental_and_idempotent(
    spark, medium_folder, tmp_path
):
    for _ in range(2):
        result_df = refresh_nearest_tracks(spark, medium_folder, str(tmp_path))
        assert_matches_sql(result_df, medium_folder, REFRESH_NEAREST_TRACKS)
    table = open_neighbour_table(spark, str(tmp_path / "current_neighbours"))
    assert 0 < table.written_by(1).count() < result_df.count()
    assert table.written_by(2).isEmpty()
