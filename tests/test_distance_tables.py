"""Test that pairwise distance tables are complete and sorted without shuffling every row."""

import math
import random
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from catalogrec.operators.neighbours import distance_table
from catalogrec.schemas import AUDIO_COLUMNS, RAW_TABLE_SCHEMAS
from catalogrec.sound import similarity
from catalogrec.sound.queries import sound_pair_distances
from catalogrec.storage.publish import publish
from catalogrec.storage.restart import StageCheckpoints
from tests.support import (
    assert_same_rows,
    assert_stored_in_order,
    create_df,
    shuffle_files_below,
    read_rows_per_file,
)

TRACKS_SCHEMA = "track_id string, vector array<double>"
HITS = 800


def generate_random_points(count):
    rng = random.Random(0)
    return [
        (rng.randbytes(32).hex(), [rng.random(), rng.random()]) for _ in range(count)
    ]


def all_pairs(points):
    return [
        (a, b, math.dist(x, y)) for (a, x), (b, y) in permutations(points, 2) if a != b
    ]


def test_symmetric_pairs_are_shuffled_as_one_narrow_row(spark, tmp_path):
    points = generate_random_points(200)
    with shuffle_files_below(spark, 12 * len(points) ** 2):
        pairs_df = similarity.compute_pairwise_distances(
            create_df(spark, points, TRACKS_SCHEMA), 2
        )
        stored_df = publish(pairs_df, str(tmp_path), "pairs")
    assert_same_rows(stored_df, all_pairs(points))
    assert_stored_in_order(tmp_path / "pairs.parquet", *similarity.BY_NORM)


def test_tied_distances_are_split_across_sorted_files(spark, tmp_path):
    points = [(f"t{i % 50}", [float(i % 2), 0.0]) for i in range(60)]
    stored_df = publish(
        similarity.compute_pairwise_distances(
            create_df(spark, points, TRACKS_SCHEMA), 2
        ),
        str(tmp_path),
        "pairs",
    )
    assert_same_rows(stored_df, all_pairs(points))
    assert_stored_in_order(tmp_path / "pairs.parquet", *similarity.BY_NORM)
    file_row_counts = list(
        map(len, read_rows_per_file(tmp_path / "pairs.parquet", "norm"))
    )
    assert sum(file_row_counts) > 5 * max(file_row_counts)


def test_sorting_by_origin_avoids_shuffling_distances(spark, tmp_path):
    points = generate_random_points(200)
    points += [(track, [0.5, 0.5]) for track, _ in points[:20]]
    with shuffle_files_below(spark, 8 * len(points) ** 2):
        pairs_df = similarity.compute_pairwise_distances(
            create_df(spark, points, TRACKS_SCHEMA), 2, similarity.BY_ORIGIN
        )
        stored_df = publish(pairs_df, str(tmp_path), "pairs")
    assert_same_rows(stored_df, all_pairs(points))
    assert_stored_in_order(tmp_path / "pairs.parquet", *similarity.BY_ORIGIN)


@pytest.fixture(scope="module")
def hits_folder(tmp_path_factory):
    # All IDs and audio feature values are synthetic.
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("hits")
    ids = [rng.randbytes(11).hex() for _ in range(HITS)]
    tables = {
        "tracks": [
            dict(id=track, audio_feature_id=track, popularity="70") for track in ids
        ],
        "artists": [dict(id="artist", popularity="70", followers="5000")],
        "audio_features": [
            {name: rng.randrange(1000) for name in AUDIO_COLUMNS} | {"id": track}
            for track in ids
        ],
        "r_track_artist": [dict(track_id=track, artist_id="artist") for track in ids],
        "r_artist_genre": [dict(genre_id="pop", artist_id="artist")],
    }
    for name, records in tables.items():
        arrow_table = pa.Table.from_pylist(
            records, to_arrow_schema(RAW_TABLE_SCHEMAS[name])
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def get_table_size_bytes(table_path):
    return sum(part.stat().st_size for part in table_path.glob("part-*"))


def test_sound_distances_stay_within_shuffle_and_storage_limits(
    spark, hits_folder, tmp_path
):
    with shuffle_files_below(spark, 4 * HITS**2):
        assert sound_pair_distances(
            spark, hits_folder, str(tmp_path)
        ).count() == HITS * (HITS - 1)
    assert (
        get_table_size_bytes(tmp_path / "sound_pair_distances.parquet") < 6.5 * HITS**2
    )


@pytest.mark.parametrize("broadcast_rows", [0, similarity.BROADCAST_ROWS])
def test_sorting_preserves_all_pairs_and_exact_norms(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(similarity, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    ids = [None, "", "é", "\uffff", "\U0001f3b5", *(f"t{i}" for i in range(30))]
    vectors = [[rng.gauss() for _ in range(13)] for _ in range(40)]
    tracks_df = create_df(
        spark, [(track, rng.choice(vectors)) for track in ids * 2] * 2, TRACKS_SCHEMA
    )
    stored_df = publish(
        similarity.compute_pairwise_distances(tracks_df, 13), str(tmp_path), "pairs"
    )
    assert sorted(stored_df.collect()) == sorted(
        distance_table(tracks_df, 13).collect()
    )
    assert_stored_in_order(tmp_path / "pairs.parquet", *similarity.BY_NORM)


def test_tied_distances_for_one_track_are_split_across_files(spark, tmp_path):
    points = [(f"t{min(i, 20)}", [1.0, 2.0]) for i in range(100)]
    stored_df = publish(
        similarity.compute_pairwise_distances(
            create_df(spark, points, TRACKS_SCHEMA), 2
        ),
        str(tmp_path),
        "pairs",
    )
    assert_same_rows(stored_df, all_pairs(points))
    assert_stored_in_order(tmp_path / "pairs.parquet", *similarity.BY_NORM)
    file_row_counts = list(
        map(len, read_rows_per_file(tmp_path / "pairs.parquet", "norm"))
    )
    assert sum(file_row_counts) > 5 * max(file_row_counts)


@pytest.mark.parametrize("ids", [[None], ["t"], ["t", "t", None]])
def test_fewer_than_two_tracks_have_no_distances(spark, ids):
    tracks_df = create_df(spark, [(track, [1.0, 2.0]) for track in ids], TRACKS_SCHEMA)
    assert similarity.compute_pairwise_distances(tracks_df, 2).collect() == []


def test_high_cardinality_track_ids_are_dictionary_encoded(spark, tmp_path):
    num_rows, num_tracks = 1_000_000, 60_000
    id_exprs = [
        f"md5(string(pmod(hash(id, '{name}'), {num_tracks}))) AS {name}"
        for name in similarity.PAIR
    ]
    pairs_df = spark.range(num_rows, numPartitions=1).selectExpr(
        *id_exprs, "sqrt(id div 2) AS norm"
    )
    checkpoints = StageCheckpoints(spark, str(tmp_path))
    assert checkpoints.table(
        "pairs", lambda: pairs_df, [], options=similarity.PARQUET_OPTIONS
    ).head()
    assert get_table_size_bytes(tmp_path / "pairs.parquet") < 12 * num_rows
