"""Test that playlist jobs shuffle each track ID only a few times, not once per playlist entry."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import to_arrow_schema

from catalogrec.playlists import affinity, codes
from catalogrec.playlists import queries as playlists
from catalogrec.playlists.baskets import match_playlist_entries
from catalogrec.playlists.embedding import compute_track_embeddings
from catalogrec.schemas import AUDIO_COLUMNS, RAW_TABLE_SCHEMAS
from catalogrec.session import overridden
from catalogrec.storage.scratch import materialize
from tests.support import assert_same_rows, create_df, shuffle_files_below

USERS, TRACKS, TRACKS_PER_USER = 150, 12, 10
# Larger than a shuffle compression block, so compression cannot mask repeated IDs.
ID_BYTES = 40_000


@pytest.fixture(scope="module")
def long_ids(tmp_path_factory):
    # All IDs and names are synthetic.
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("long_ids")
    ids = {f"song {n}": rng.randbytes(ID_BYTES // 2).hex() for n in range(TRACKS)}
    tables = {
        "tracks": [
            dict(id=ids[s], name=s, audio_feature_id=s, popularity="70") for s in ids
        ],
        "artists": [dict(id=s, name=s, popularity="70", followers="1") for s in ids],
        "audio_features": [
            dict.fromkeys(AUDIO_COLUMNS, n) | {"id": s} for n, s in enumerate(ids)
        ],
        "r_track_artist": [dict(track_id=ids[s], artist_id=s) for s in ids],
        "r_artist_genre": [dict(genre_id="pop", artist_id=s) for s in ids],
        "playlist": [
            dict(
                user_id=f"user {user}",
                playlistname="mix",
                artistname=song,
                trackname=song,
            )
            for user in range(USERS)
            for song in rng.sample(list(ids), TRACKS_PER_USER)
        ],
    }
    for name, schema in RAW_TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_with_shuffle_limit(spark, query, data_dir):
    with shuffle_files_below(spark, USERS * TRACKS_PER_USER * ID_BYTES // 2):
        return query(spark, data_dir).collect()


def test_user_encoding_resolves_hash_collisions(spark, monkeypatch):
    def collide_when_unsalted(salt, original_hash=codes._user_hash):
        return original_hash(salt) if salt else length("user_id").cast("long")

    monkeypatch.setattr(codes, "_user_hash", collide_when_unsalted)
    df = create_df(
        spark, [("a", 1), ("b", 2), ("b", 3), (None, 4)], "user_id string, entry int"
    )
    user_codes = codes.build_user_codes(df.select("user_id"))
    assert_same_rows(user_codes.encoded(df).where("user_id IS NULL"), [(None, 4)])
    assert_same_rows(
        user_codes.decoded(user_codes.encoded(df)), [("a", 1), ("b", 2), ("b", 3)]
    )


def test_basket_vectors_are_not_shuffled(spark):
    num_baskets, dimensions, passes = 20_000, 16, 2
    df = spark.range(2 * num_baskets).selectExpr(
        "id div 2 AS group", "pmod(hash(id), 300) AS item"
    )
    membership_df = materialize(df.distinct())
    with shuffle_files_below(spark, num_baskets * dimensions * 8 * passes):
        assert (
            len(
                compute_track_embeddings(
                    membership_df, dimensions, passes=passes
                ).collect()
            )
            == 300
        )


def test_basket_id_is_not_shuffled_per_track(spark):
    # The IDs are synthetic.
    basket_ids = [random.Random(seed).randbytes(ID_BYTES) for seed in range(20)]
    rows = [(basket, track) for basket in basket_ids for track in range(TRACKS)]
    membership_df = materialize(
        create_df(spark, rows, "group binary, item long").coalesce(1)
    )
    with shuffle_files_below(spark, len(rows) * ID_BYTES // 2):
        assert len(affinity.co_listed_tracks(membership_df).collect()) == TRACKS * 10


def test_null_and_empty_playlist_keys_are_distinct_and_entries_are_deduplicated(spark):
    songs = [("band", "one", "a"), ("band", "two", "b"), ("band", None, "c")]
    names_df = create_df(
        spark, songs, "artist_name string, track_name string, track_id string"
    )
    playlist_keys = [(None, None), (None, ""), ("", None), ("", "")]
    rows = [(*key, *song[:2]) for key in playlist_keys for song in songs] + [
        ("u", "", "band", "one")
    ]
    schema = "user_id string, playlistname string, artistname string, trackname string"
    entries_df = match_playlist_entries(create_df(spark, rows * 2, schema), names_df)
    membership_df = materialize(
        entries_df.selectExpr("group", "track_id AS item").distinct()
    )
    result_df = affinity.co_listed_tracks(membership_df)
    assert_same_rows(result_df, [("a", 1, "b", 4, 0.8), ("b", 1, "a", 4, 0.8)])


def test_near_duplicate_search_uses_encoded_ids(spark, long_ids):
    rows = run_with_shuffle_limit(spark, playlists.near_copy_playlists_approx, long_ids)
    assert len(rows) == USERS


def test_tracks_are_joined_to_artists_before_playlist_entries(spark, long_ids):
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        rows = run_with_shuffle_limit(spark, playlists.related_artists, long_ids)
    assert len(rows) == TRACKS * 10
