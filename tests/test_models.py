"""Validate models and approximate algorithms using holdout accuracy or exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from catalogrec.playlists import queries as playlists
from catalogrec.playlists.matching import find_fuzzy_matches
from catalogrec.playlists.reach import most_listed_songs
from catalogrec.playlists.sql import (
    BASKET_TRACKS,
    NEAR_DUPLICATE_PAIRS,
    TRACK_ARTIST_NAMES,
)
from catalogrec.schemas import AUDIO_COLUMNS
from catalogrec.sound import queries as sound
from catalogrec.sound.models import sound_clusters
from catalogrec.sound.sql import SOUND_VECTORS
from catalogrec.streaming.sql import RATING_EVENTS_STREAM
from tests.support import assert_same_rows, create_df, fetch_duckdb_rows


def group_into_sets(pairs):
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return sets


def create_recommendations_df(spark, *tracks):
    rows = [("u", rank, track) for rank, track in enumerate(tracks, start=1)]
    return create_df(spark, rows, "user_id string, rank int, track_id string")


def collect_ranked_lists(df):
    """Return each user's tracks by rank, asserting consecutive ranks and non-increasing scores."""
    scores_by_user = defaultdict(dict)
    for user, rank, track, score, *_ in sorted(df.collect()):
        assert score <= min(scores_by_user[user].values(), default=math.inf)
        scores_by_user[user][track] = score
        assert rank == len(scores_by_user[user])
    return scores_by_user


def test_genre_prediction_beats_majority_class_baseline(spark, large_folder):
    labels = "SELECT artist_id, genre_id FROM r_artist_genre WHERE genre_id IS NOT NULL"
    labels = group_into_sets(fetch_duckdb_rows(large_folder, labels))
    rows = sound.artist_genre_prediction(spark, large_folder).collect()
    assert all((role == "holdout") == (artist in labels) for artist, role, _ in rows)
    holdout_predictions = {
        artist: genre for artist, role, genre in rows if role == "holdout"
    }
    baseline_correct = max(
        Counter(
            genre for artist in holdout_predictions for genre in labels[artist]
        ).values()
    )
    assert (
        sum(genre in labels[artist] for artist, genre in holdout_predictions.items())
        > 2 * baseline_correct
    )


def test_clusters_converge_with_inertia_close_to_reference_kmeans(spark, medium_folder):
    vectors = {
        track: vector
        for track, _, vector in fetch_duckdb_rows(medium_folder, SOUND_VECTORS)
    }
    rows = sound.sound_clusters(spark, medium_folder).collect()
    tracks, clusters, norms = map(np.array, zip(*rows))
    assert sorted(tracks) == sorted(vectors) and set(clusters) == set(range(12))
    points = np.array([vectors[track] for track in tracks])

    def compute_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    assert norms == pytest.approx(
        compute_centroid_distances(clusters)[np.arange(len(points)), clusters]
    )
    assert (
        np.mean(compute_centroid_distances(clusters).argmin(axis=1) == clusters) > 0.97
    )
    labels = np.arange(len(points)) % 12
    for _ in range(50):
        labels = compute_centroid_distances(labels).argmin(axis=1)
    assert (
        np.square(norms).sum()
        < 1.1 * np.square(compute_centroid_distances(labels).min(axis=1)).sum()
    )


def test_fewer_distinct_vectors_than_clusters_get_one_cluster_each(spark):
    rows = [(f"t{i}", [float(i % 3)] * 13) for i in range(30)]
    assignments = sound_clusters(
        create_df(spark, rows, "track_id string, vector array<double>")
    ).collect()
    assert sorted(Counter(row["cluster"] for row in assignments).values()) == [
        10,
        10,
        10,
    ]
    assert {row["norm"] for row in assignments} == {0.0}


def test_approximate_nearest_neighbours_have_high_recall(spark, large_folder):
    tracks, _, points = zip(*fetch_duckdb_rows(large_folder, SOUND_VECTORS))
    points = np.array(points)
    neighbours_pdf = sound.nearest_tracks_approx(spark, large_folder).toPandas()
    assert neighbours_pdf["ori_track_id"].value_counts().to_dict() == dict.fromkeys(
        tracks, 10
    )
    kth_distances = {
        track: np.partition(np.linalg.norm(points - point, axis=1), 10)[10]
        for track, point in zip(tracks[::20], points[::20])
    }
    sample_pdf = neighbours_pdf[neighbours_pdf["ori_track_id"].isin(kth_distances)]
    assert (
        sample_pdf["norm"] <= sample_pdf["ori_track_id"].map(kth_distances) + 1e-9
    ).mean() > 0.9


def test_co_occurring_tracks_have_similar_embeddings(spark, medium_folder):
    members = fetch_duckdb_rows(
        medium_folder, f"SELECT track_id, basket FROM ({BASKET_TRACKS})"
    )
    baskets_by_track = group_into_sets(members)
    rows = playlists.playlist_track_embedding(spark, medium_folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (track, len(baskets))
        for track, baskets in baskets_by_track.items()
        if len(baskets) >= 5
    )
    vectors = np.array([row["vector"] for row in rows])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    co_occurrences = np.array(
        [
            [len(baskets_by_track[a] & baskets_by_track[b]) for b, _, _ in rows]
            for a, _, _ in rows
        ]
    )
    similarities = vectors @ vectors.T
    off_diagonal = ~np.eye(len(rows), dtype=bool)
    assert (
        similarities[off_diagonal & (co_occurrences >= 3)].mean()
        > similarities[off_diagonal].mean() + 0.3
    )


def test_each_near_duplicate_playlist_is_reported_once(spark, medium_folder):
    exact_pairs = set(fetch_duckdb_rows(medium_folder, NEAR_DUPLICATE_PAIRS))
    rows = playlists.near_copy_playlists_approx(spark, medium_folder).collect()
    assert set(map(tuple, rows)) <= exact_pairs
    assert Counter(row[:2] for row in rows) == Counter(
        {pair[:2] for pair in exact_pairs}
    )


def test_fuzzy_matching_tolerates_editions_featured_artists_and_single_typos(spark):
    # The names and typos are synthetic.
    catalog = [
        ("Mira Vale", "Silver River", "river"),
        ("Mira Vale", "Silver River - Live", "live river"),
        ("Mira Vale", "Nocturne No. 1", "nocturne"),
        ("Mira Vale", "Rain", "rain"),
        ("The Ovals", "Café Don't Close", "cafe"),
        (None, "Silver River", "nameless"),
        ("Mira Vale", "Broken Heart", "heart"),
        ("Mira Vale", "Symphony Part I", "symphony"),
        ("Mira Vale & The Ovals", "Other Song", "band"),
    ]
    expected = {
        ("The Ovals feat. Tom", "Cafe Dont Close"): ("cafe", "spelling"),
        ("Mira Vale", "silver river (Live)"): ("live river", "spelling"),
        ("Mira Vale", "Silver River - 2011 Remaster"): ("river", "added_note"),
        ("Mira Vale", "Silver River - Live - Single Version"): (
            "live river",
            "added_note",
        ),
        ("Mira Vale", "Silver River - Mono (Radio Edit)"): ("river", "other_edition"),
        ("Mira Vale", "Silver Rivre"): ("river", "typo"),
        ("Mira Vale", "Siver River [Live]"): ("river", "typo"),
        ("Mirra Vale", "Silver River"): ("river", "typo"),
        ("Mira Vale", "Symphomy Part I"): ("symphony", "typo"),
        ("Mira Vale & Tom", "Broken Heart"): ("heart", "spelling"),
        ("Mira Vale & The Ovals, Tom", "Other Song"): ("band", "spelling"),
    }
    negative_cases = [
        ("Mira Vale", title)
        for title in ("Rain", "RAIN ", "Pain", "Nocturne No. 2", None)
    ]
    negative_cases += [("Mira Vale", "Broken Earth"), ("Mira Vale", "Symphony Part II")]
    negative_cases += [
        (artist, "Silver River")
        for artist in ("The Ovals", "Mira Vale & The Ovals", None)
    ]
    matches_df = find_fuzzy_matches(
        create_df(
            spark, [*expected, *negative_cases], "artistname string, trackname string"
        ),
        create_df(
            spark, catalog, "artist_name string, track_name string, track_id string"
        ),
    )
    expected_rows = [
        (*song, track, 1, method) for song, (track, method) in expected.items()
    ]
    assert_same_rows(matches_df.drop("artist_name", "track_name"), expected_rows)


def test_import_reports_every_song_and_matches_most_inexact_entries(
    spark, medium_folder
):
    song_counts = Counter(
        fetch_duckdb_rows(
            medium_folder, "SELECT artistname, trackname FROM playlist_imports"
        )
    )
    catalog_songs = {
        row[1::2] for row in fetch_duckdb_rows(medium_folder, TRACK_ARTIST_NAMES)
    }
    rows = playlists.imported_playlist_matches(spark, medium_folder).collect()
    assert (
        len(rows) == len(song_counts)
        and {row[:2]: row["entries"] for row in rows} == song_counts
    )
    exact_matches = {
        song for song in song_counts if song in catalog_songs and None not in song
    }
    assert {row[:2] for row in rows if row["method"] == "exact"} == exact_matches
    assert all(
        (row["track_id"] is None) == (row["method"] == "unmatched") for row in rows
    )
    inexact_rows = [row for row in rows if row[:2] not in exact_matches]
    assert (
        sum(row["entries"] * (1 if row["track_id"] else -1) for row in inexact_rows) > 0
    )


def test_artist_reach_is_close_to_the_exact_count(spark, large_folder):
    exact_counts_sql = "SELECT artistname, count(*), count(DISTINCT user_id) FROM playlist GROUP BY ALL"
    rows = playlists.artist_reach_approx(spark, large_folder).collect()
    assert {name: (entries, users) for name, entries, users in rows} == {
        name: (entries, pytest.approx(users, rel=0.05, abs=1))
        for name, entries, users in fetch_duckdb_rows(large_folder, exact_counts_sql)
        if name is not None
    }


def test_most_listed_song_estimates_stay_within_error_bounds(spark, large_folder):
    song_counts = Counter(
        fetch_duckdb_rows(large_folder, "SELECT artistname, trackname FROM playlist")
    )
    song_counts = Counter(
        {song: count for song, count in song_counts.items() if None not in song}
    )
    rows = playlists.most_listed_songs_approx(spark, large_folder).collect()
    estimates = {row[:2]: row["entries"] for row in rows}
    threshold = song_counts.total() / 1000
    assert {song for song, count in song_counts.items() if count >= threshold} <= set(
        estimates
    )
    for song, estimate in estimates.items():
        assert (
            song_counts[song] >= threshold / 2
            and abs(estimate - song_counts[song]) <= threshold / 4
        )


def test_most_listed_songs_is_empty_when_track_names_are_null(spark):
    playlist_df = create_df(spark, [("a", None)], "artistname string, trackname string")
    assert most_listed_songs(playlist_df).isEmpty()


def test_audio_quantiles_stay_within_rank_error_bounds(spark, large_folder):
    statement = f"SELECT {', '.join(AUDIO_COLUMNS)} FROM audio_features"
    values = np.array(fetch_duckdb_rows(large_folder, statement), float)
    columns = {
        name: column[np.isfinite(column)]
        for name, column in zip(AUDIO_COLUMNS, values.T)
    }
    rows = sound.audio_quantiles_approx(spark, large_folder).collect()
    assert len(rows) == 13 * 7
    for feature, percentile, count, estimate in rows:
        column = columns[feature]
        assert count == len(column) and estimate in column
        min_rank = (column < estimate).mean()
        max_rank = (column <= estimate).mean()
        assert min_rank - 0.001 <= percentile / 100 <= max_rank + 0.001
