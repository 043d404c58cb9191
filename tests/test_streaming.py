"""Test that final streaming results are independent of arrival order, restarts and replays."""

import random
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from catalogrec.schemas import LOG_RECORD_SCHEMA
from catalogrec.streaming import queries, sql
from tests.odd_tables import EDGE_CASE_LOG_LINES
from tests.support import assert_same_rows, fetch_duckdb_rows


@pytest.fixture
def folder(odd_folder, tmp_path):
    """Copy the edge-case tables to a temporary directory, excluding the application log."""
    ignore_log = shutil.ignore_patterns("app_log.*")
    return shutil.copytree(odd_folder, tmp_path / "tables", ignore=ignore_log)


def append_log_file(data_dir, records):
    """Append records to the application log in `data_dir` as a new Parquet file."""
    log_dir = data_dir / "app_log.parquet"
    log_dir.mkdir(exist_ok=True)
    pq.write_table(records, log_dir / f"{len(list(log_dir.iterdir()))}.parquet")


def make_log_records(lines):
    rows = [
        {
            "record_offset": offset,
            "received_at": datetime(2021, 6, 1),
            "record_value": line,
        }
        for offset, line in enumerate(lines)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(LOG_RECORD_SCHEMA))


def delete_last_commit(output_dir):
    """Delete commit markers to simulate a crash between writing and committing a batch."""
    markers = list(output_dir.glob("**/commits/*0*"))
    assert markers
    for marker in markers:
        marker.unlink()


def test_log_filter_forwards_raw_payloads_and_rejects_marker_only_lines(
    spark, tmp_path
):
    append_log_file(tmp_path, make_log_records(EDGE_CASE_LOG_LINES[:9]))
    queries.user_log_filter_job(spark, str(tmp_path), str(tmp_path))
    payloads = {4: b"", 5: b"", 6: b"b", 8: b"u|t|5|0001"}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/user_log_feed.parquet"),
        [(offset, b"logProcessor", payload) for offset, payload in payloads.items()],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/user_log_rejects.parquet").select(
        "record_value"
    )
    assert_same_rows(rejected_df, [(b"UserLog:",), (b"UserLog:UserLog:",)])


def test_late_rating_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*minutes):
        # These log lines are synthetic.
        lines = [
            f"UserLog:u|t{minute % 60}|3|{minute * 60_000}".encode()
            for minute in minutes
        ]
        append_log_file(tmp_path, make_log_records(lines))
        sessions = queries.rating_sessions_stream(
            spark, str(tmp_path), str(tmp_path)
        ).collect()
        return sorted(
            (start // 60_000, end // 60_000, *counts)
            for _, start, end, *counts in sessions
        )

    assert ingest_and_get_sessions(0, 60, 91) == [
        (0, 0, 1, 1),
        (60, 60, 1, 1),
        (91, 91, 1, 1),
    ]
    assert ingest_and_get_sessions(30, 60) == [(0, 60, 3, 2), (91, 91, 1, 1)]
    assert ingest_and_get_sessions(30) == [(0, 60, 3, 2), (91, 91, 1, 1)]


def test_recommendations_are_removed_when_only_seed_track_is_downrated(
    spark, odd_folder, folder, tmp_path
):
    track_id = fetch_duckdb_rows(odd_folder, sql.NEAREST_TRACKS_BY_SOUND)[0][0]
    row_counts = []
    for event_ms, score in enumerate([5, 1]):
        # This log line is synthetic.
        append_log_file(
            folder,
            make_log_records([f"UserLog:u|{track_id}|{score}|{event_ms}".encode()]),
        )
        recommendations_df = queries.online_recommendations_stream(
            spark, str(folder), str(tmp_path)
        )
        row_counts.append(recommendations_df.count())
    assert row_counts == [10, 0]


def test_daily_estimates_survive_restart_and_ignore_duplicates(
    spark, large_folder, tmp_path
):
    log_table = pq.read_table(f"{large_folder}/app_log.parquet")
    for records in (log_table[::2], log_table):
        append_log_file(tmp_path, records)
        estimates_df = queries.daily_active_users_approx_stream(
            spark, str(tmp_path), str(tmp_path)
        )
    exact_counts = fetch_duckdb_rows(
        large_folder,
        "SELECT epoch_ms(event_ms)::DATE, count(DISTINCT user_id), count(DISTINCT track_id) "
        f"FROM ({sql.RATING_EVENTS_STREAM}) GROUP BY ALL",
    )
    assert {day: counts for day, *counts in estimates_df.collect()} == {
        day: pytest.approx(counts, rel=0.05) for day, *counts in exact_counts
    }
