"""Test that row counts and previews of stored tables scan only the data they need."""

import pytest
from catalogrec.plans import sql
from catalogrec.storage.publish import (
    ascending,
    read_first_rows,
    publish,
    row_counts,
    sort_by_range_bounds,
)
from catalogrec.storage.scratch import materialize
from tests.support import create_df


@pytest.fixture
def evaluated(spark, monkeypatch):
    """Record every DataFrame on which ``count`` or ``collect`` is called."""
    evaluated_dfs, df_class = [], type(spark.range(0))
    for action_name in ("count", "collect"):

        def record_action(df, action=getattr(df_class, action_name)):
            evaluated_dfs.append(df)
            return action(df)

        monkeypatch.setattr(df_class, action_name, record_action)
    return evaluated_dfs


def test_preview_avoids_full_table_scan(spark, tmp_path, evaluated):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    numbers_df = session.range(0, 200_000, 1, 2)
    small_row_group_options = {"parquet.block.size": "65536"}
    stored_df = publish(
        numbers_df, str(tmp_path), "numbers", options=small_row_group_options
    )
    assert read_first_rows(stored_df, ascending("id")) == [(i,) for i in range(5)]
    scans = [
        df._jdf.queryExecution().executedPlan().collectLeaves().head()
        for df in evaluated
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 10_000
    )


@pytest.mark.parametrize("names", [[], ["b", None], ["", "", "b", "b", "é", "é", None]])
def test_preview_reads_past_empty_and_small_files(spark, tmp_path, names):
    df = create_df(spark, enumerate(names), "place int, name string")
    partitioned_df = sort_by_range_bounds(df, ["place"], [(-1,), (0,), (2,)]).drop(
        "place"
    )
    stored_df = publish(partitioned_df, str(tmp_path), "names")
    assert read_first_rows(stored_df, ascending("name")) == [
        (name,) for name in names[:5]
    ]


def test_row_counts_include_nulls_duplicates_and_empty_tables(spark):
    rows_by_table = {"odd": [(None,), (None,), ("",), ("a",), ("a",)], "empty": []}
    tables = {
        name: materialize(create_df(spark, rows, "id string"))
        for name, rows in rows_by_table.items()
    }
    assert row_counts(tables) == {"odd": 5, "empty": 0}
