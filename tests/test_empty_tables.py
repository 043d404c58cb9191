"""Test that queries which fit a model or compute input statistics handle empty tables."""

import pyarrow.parquet as pq
import pytest

from catalogrec.cli import get_all_queries
from catalogrec.schemas import RAW_TABLE_SCHEMAS

MEASURING_QUERIES = [
    "artist_collaboration_rank",
    "co_listed_tracks",
    "frequent_track_sets",
    "near_identical_sound_pairs",
    "nearest_tracks_approx",
    "playlist_track_embedding",
    "rating_sessions_stream",
    "sound_clusters",
    "track_lookup",
]


@pytest.fixture(scope="module")
def empty_folder(small_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in RAW_TABLE_SCHEMAS:
        schema = pq.read_schema(f"{small_folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", MEASURING_QUERIES)
def test_empty_input_returns_empty_result(spark, empty_folder, name):
    assert get_all_queries()[name](spark, empty_folder).collect() == []
