"""Check that tables whose size scales with the input are not broadcast."""

import pytest

from catalogrec.operators import pagerank
from catalogrec.operators.joins import BROADCAST_ROWS
from catalogrec.playlists.matching import find_best_matches
from tests.support import assert_same_rows, get_final_plan, create_df


@pytest.fixture
def written_plans(spark, monkeypatch):
    plans, df_class = [], type(spark.range(0))

    def capture_plan(df, original_write=df_class.write.fget):
        plans.append(get_final_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


def test_playlist_matching_does_not_broadcast_names(spark, written_plans):
    # The names and their typos are synthetic.
    catalog_rows = [("Mira Vale", "Silver River", "river")]
    catalog_names = create_df(
        spark, catalog_rows, "artist_name string, track_name string, track_id string"
    )
    expected = [
        ("Mira Vale", "Silver River", 1, "exact", "river"),
        ("mira vale", "Silver  River", 1, "normalized", "river"),
        ("Mira Vale", "Silver Rivre", 1, "typo", "river"),
        ("Mirra Vale", "Silver River", 1, "typo", "river"),
        (None, "Silver River", 1, "unmatched", None),
    ]
    songs = create_df(
        spark, [row[:2] for row in expected], "artistname string, trackname string"
    )
    matches = find_best_matches(songs, catalog_names)
    assert not any(
        "BroadcastExchange" in plan
        for plan in [*written_plans, get_final_plan(matches)]
    )
    assert_same_rows(matches, expected)


def test_pagerank_iteration_on_large_graph_does_not_broadcast_scores(spark):
    # Each group of seven items produces 49 edges, including self-loops.
    members = spark.range(BROADCAST_ROWS // 6).selectExpr(
        "id div 7 AS group", "id AS item"
    )
    nodes, _, transitions = pagerank._build_graph(members, 0.85)
    result = pagerank._with_residual(
        nodes.selectExpr("node", "1D AS mass"), transitions
    )
    assert "BroadcastExchange" not in get_final_plan(result)
