"""Test connected components and PageRank against brute force on graphs with long chains and hubs."""

import random
from itertools import pairwise, permutations

import numpy as np
import pytest

from catalogrec.catalog.graphs import compute_collaboration_rank
from catalogrec.operators.components import connected_components
from tests.support import assert_same_rows, create_df


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that no single task processes the whole graph."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize("task_links", [10, 1000])
def test_connected_components_handles_long_chains_across_partitions(
    spark, many_partitions, task_links
):
    rng = random.Random(3)
    nodes = [f"n{i:04d}" for i in range(502)]
    rng.shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:500]
    pair = nodes[500:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), pair, pair[::-1]]
    edges += [("loop", "loop"), ("dangling", None)]
    rng.shuffle(edges)
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, pair)
        for node in component
    ]
    result_df = connected_components(
        create_df(spark, edges, "a string, b string"), task_links
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("ensemble", [4, 60], ids=["direct links", "pools"])
def test_collaboration_rank_converges_to_exact_pagerank(spark, ensemble):
    rng = random.Random(4)
    num_artists = 120
    groups = [list(range(ensemble)), [119], *([40, leaf] for leaf in range(41, 80))]
    groups += [rng.sample(range(30, 110), rng.randint(2, 3)) for _ in range(50)]
    weights = np.zeros((num_artists, num_artists))
    for group in groups:
        for edge in permutations(group, 2):
            weights[edge] += 1
    expected_degrees = np.count_nonzero(weights, axis=0)
    weights[:, weights.sum(axis=0) == 0] = 1
    transition_matrix = weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        np.eye(num_artists) - 0.85 * transition_matrix,
        np.full(num_artists, 0.15 / num_artists),
    )

    artist_ids = [f"a{i:03d}" for i in range(num_artists)]
    credits = [
        (f"t{track}", artist_ids[i])
        for track, group in enumerate(groups)
        for i in group
    ]
    credits += [
        *credits[:30],
        ("t0", "unknown"),
        ("t0", None),
        (None, "a117"),
        (None, "a118"),
    ]
    catalog = {
        "artists": create_df(
            spark, zip([*artist_ids, *artist_ids[:5], None]), "id string"
        ),
        "r_track_artist": create_df(
            spark, credits, "track_id string, artist_id string"
        ),
    }
    artists, degrees, scores = map(
        list, zip(*sorted(compute_collaboration_rank(catalog).collect()))
    )
    assert (artists, degrees) == (artist_ids, list(expected_degrees))
    assert scores == pytest.approx(expected_scores, rel=1e-3)
    assert sum(scores) == pytest.approx(1, abs=1e-9)
