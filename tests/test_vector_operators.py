"""Test distance joins and k-d tree partitioning against brute force, with duplicates and outliers."""

import math
from dataclasses import replace
from itertools import combinations, permutations

import numpy as np
import pytest

from catalogrec.operators.cells import fit_kd_tree
from catalogrec.operators.neighbours import (
    KnnSettings,
    distance_table,
    knn_join,
    find_pairs_within_radius,
)
from tests.support import assert_same_rows, create_df

SEARCH_METHODS = {
    "broadcast": KnnSettings(4),
    "cells": KnnSettings(4, cell_rows=6, broadcast_rows=0),
}


def create_vectors_df(spark, points):
    return create_df(spark, points, "id string, vector array<double>")


def brute_force_knn(queries, targets, k, excluded):
    distances_by_query = {}
    for query, query_vector in queries:
        for target, target_vector in targets:
            if (query, target) not in excluded:
                distances = distances_by_query.setdefault(query, {})
                distances[target] = min(
                    math.dist(query_vector, target_vector),
                    distances.get(target, math.inf),
                )
    return [
        (query, rank, target, distances[target])
        for query, distances in distances_by_query.items()
        for rank, target in enumerate(
            sorted(distances, key=lambda t: (distances[t], t))[:k], start=1
        )
    ]


@pytest.fixture(scope="module")
def points():
    """Generate points, a third of them identical, with one outlier and a large constant dimension."""
    vectors = np.random.default_rng(5).normal(size=(300, 4))
    vectors[::3] = vectors[0]
    vectors[:, 2] = vectors[:, 2] > 0
    vectors[:, 3] = 1e9
    vectors[7, 0] = 500
    return [(f"p{i}", vector) for i, vector in enumerate(vectors.tolist())]


@pytest.mark.parametrize("search", SEARCH_METHODS.values(), ids=SEARCH_METHODS)
def test_knn_join_matches_brute_force(spark, points, search):
    df = create_vectors_df(spark, points)
    expected = brute_force_knn(
        points, points, search.k, {(name, name) for name, _ in points}
    )
    assert_same_rows(knn_join(df, df, replace(search, skip_own_id=True)), expected)


@pytest.mark.parametrize("search", SEARCH_METHODS.values(), ids=SEARCH_METHODS)
def test_knn_join_deduplicates_ids_with_multiple_vectors(spark, points, search):
    points = [(f"p{i % 70}", vector) for i, (_, vector) in enumerate(points[:120])]
    df = create_vectors_df(spark, points)
    expected = brute_force_knn(
        points, points, search.k, {(name, name) for name, _ in points}
    )
    search = replace(search, skip_own_id=True, repeated_ids=True)
    assert_same_rows(knn_join(df, df, search), expected)


@pytest.mark.parametrize("search", SEARCH_METHODS.values(), ids=SEARCH_METHODS)
def test_knn_join_replaces_excluded_targets_with_next_nearest(spark, points, search):
    queries, targets = points[:20], points[20:150]
    excluded = {("p1", name) for name, _ in targets} | {
        ("p2", name) for name, _ in targets[2:]
    }
    excluded |= {
        (query, target)
        for query, _, target, _ in brute_force_knn(queries, targets, 7, ())
    }
    excluded_df = create_df(spark, excluded, "user string, track string")
    search = replace(search, usual_exclusions=7)
    matches_df = knn_join(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, targets),
        search,
        excluded_df,
    )
    assert_same_rows(matches_df, brute_force_knn(queries, targets, search.k, excluded))


def test_approximate_knn_returns_k_neighbours_within_error_bound(spark, points):
    df = create_vectors_df(spark, points)
    search = replace(SEARCH_METHODS["cells"], skip_own_id=True, reach=0.5)
    exact = brute_force_knn(
        points, points, search.k, {(name, name) for name, _ in points}
    )
    actual = {
        (query, rank): distance
        for query, rank, _, distance in knn_join(df, df, search).collect()
    }
    assert all(
        actual[query, rank] <= 2 * distance + 1e-9 for query, rank, _, distance in exact
    )


def test_approximate_knn_is_independent_of_partitioning_and_broadcast_threshold(
    spark, points
):
    search = KnnSettings(4, skip_own_id=True, reach=0.2, cell_rows=30)
    results = []
    for num_partitions, broadcast_rows in ((1, 0), (7, 10_000)):
        df = create_vectors_df(spark, points).repartition(num_partitions)
        matches_df = knn_join(df, df, replace(search, broadcast_rows=broadcast_rows))
        results.append(sorted(row[:3] for row in matches_df.collect()))
    exact = brute_force_knn(
        points, points, search.k, {(name, name) for name, _ in points}
    )
    assert results[0] == results[1] != sorted(row[:3] for row in exact)


def test_kd_tree_balances_cells_and_prunes_empty_space(spark):
    vectors = np.random.default_rng(7).random((800, 2))
    vectors[::2, 0] += 100
    tree = fit_kd_tree(
        create_vectors_df(spark, [("", vector) for vector in vectors.tolist()]),
        cell_rows=100,
    )
    cell_sizes = np.unique(tree.homes(vectors), return_counts=True)[1]
    assert len(cell_sizes) == 8 and cell_sizes.max() < 115
    assert len(tree.around(np.array([[50.0, 0.5]]), np.array([40.0]))[0]) == 0


def test_pairs_within_radius_match_brute_force(spark, points):
    expected = [
        (left_id, right_id, math.dist(a, b))
        for (left_id, a), (right_id, b) in combinations(sorted(points), 2)
        if math.dist(a, b) < 0.3
    ]
    assert_same_rows(
        find_pairs_within_radius(create_vectors_df(spark, points), 0.3, cell_rows=10),
        expected,
    )


def test_radius_search_covers_cells_below_fitted_levels(spark, points):
    tree = fit_kd_tree(create_vectors_df(spark, points), cell_rows=4, fitted_levels=2)
    vectors = np.array([vector for _, vector in points])
    query_indices, visited_cells, _ = tree.around(vectors, np.full(len(vectors), 0.4))
    cell_ids = tree.homes(vectors)
    query_cell_pairs = set(zip(query_indices, visited_cells))
    neighbour_pairs = np.argwhere(
        np.linalg.norm(vectors[:, None] - vectors, axis=2) <= 0.4
    )
    assert len(set(cell_ids)) > 4
    assert all((i, cell_ids[j]) in query_cell_pairs for i, j in neighbour_pairs)


def test_distance_table_emits_each_ordered_pair_with_different_ids_once(spark, points):
    points = points[:25] + [points[1], ("p1", points[2][1])]
    expected = [
        (a, b, math.dist(x, y)) for (a, x), (b, y) in permutations(points, 2) if a != b
    ]
    assert_same_rows(
        distance_table(create_vectors_df(spark, points), 4, tile_rows=8), expected
    )
