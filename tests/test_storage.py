"""Test table publishing, stage checkpoints, keyed tables and scratch storage."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from catalogrec.storage import files
from catalogrec.storage.keyed_table import KeyedTable
from catalogrec.storage.publish import (
    descending,
    read_first_rows,
    publish,
    report_table,
    sort_by_range_bounds,
)
from catalogrec.storage.restart import StageCheckpoints
from catalogrec.storage.scratch import (
    materialize_with_count,
    materialize,
    shared_folder,
    tidy,
)
from tests.support import (
    assert_same_rows,
    create_df,
    count_scanned_rows,
    read_rows_per_file,
)


def test_layout_sorts_across_files_and_splits_skewed_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(3000).selectExpr(
        "id", "if(id < 2000, 0, nullif(id % 50, 7)) AS score"
    )
    published_df = publish(df, str(tmp_path), "all scores", descending("score"))
    part_files = sorted(tmp_path.glob("all scores.parquet/part-*"))
    scores_per_file = [pq.read_table(path)["score"].to_pylist() for path in part_files]
    scores = [score for file_scores in scores_per_file for score in file_scores]
    assert scores == sorted(scores, key=lambda score: 1 if score is None else -score)
    assert max(map(len, scores_per_file)) < 1000
    summary = report_table(
        "scores", published_df, read_first_rows(published_df, descending("score"))
    )
    assert (summary.row_count, [row["score"] for row in summary.preview]) == (
        3000,
        [49] * 5,
    )


def test_range_bounds_split_skewed_key_across_sorted_files(spark, tmp_path):
    rows = [(float(i > 8), f"é{i}") for i in range(10)]
    columns = ("norm", "name")
    bounds = [rows[2], rows[2], rows[6], (0.5, "")]
    sorted_df = sort_by_range_bounds(
        create_df(spark, rows[::-1], "norm double, name string"), columns, bounds
    )
    publish(sorted_df, str(tmp_path), "pairs")
    rows_per_file = read_rows_per_file(tmp_path / "pairs.parquet", *columns)
    assert rows_per_file == [rows[:3], rows[3:7], rows[7:9], rows[9:]]


def test_tidy_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_files = []

    @tidy
    def duplicate_rows(df):
        materialized_df = materialize(df)
        intermediate_files.extend(
            Path(urlparse(file).path) for file in materialized_df.inputFiles()
        )
        return materialized_df.union(materialized_df)

    result_df = tidy(lambda df: duplicate_rows(duplicate_rows(df)))(
        materialize(spark.range(3))
    )
    assert result_df.count() == 12
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, count = materialize_with_count(spark.range(5))
    assert count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpoint_is_reused_only_when_intact_and_up_to_date(spark, tmp_path):
    source = tmp_path / "input.txt"
    source.write_text("a")
    checkpoints = StageCheckpoints(spark, str(tmp_path / "stages"))
    builds = []

    def build():
        builds.append(source.read_text())
        return spark.read.text(str(source))

    def is_rebuilt(settings):
        previous_build_count = len(builds)
        stage_df = checkpoints.table("stage", build, [str(source)], settings)
        assert_same_rows(stage_df, [(source.read_text(),)])
        return len(builds) > previous_build_count

    assert [is_rebuilt(1), is_rebuilt(1), is_rebuilt(2)] == [True, False, True]
    source.write_text("changed")
    assert [is_rebuilt(2), is_rebuilt(2)] == [True, False]
    next(Path(*checkpoints.paths("stage")).glob("part-*")).write_bytes(b"")
    assert [is_rebuilt(2), is_rebuilt(2)] == [True, False]


def test_failed_stage_is_not_marked_complete(spark, tmp_path):
    checkpoints = StageCheckpoints(spark, str(tmp_path))
    checkpoints.step("stage", lambda: {"run": 1}, [], [], settings="old")
    with pytest.raises(ZeroDivisionError):
        checkpoints.step("stage", lambda: {"run": 1 / 0}, [], [], settings="new")
    assert checkpoints.step("stage", lambda: {"run": 3}, [], [], settings="old") == {
        "run": 3
    }


@pytest.mark.parametrize(("most_runs", "buckets"), [(2, 1), (16, 1), (1, 3)])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, most_runs, buckets):
    def make_df(*rows):
        return create_df(spark, rows, "key string, value int")

    table = KeyedTable(
        spark, str(tmp_path), make_df().schema, ["key"], most_runs, buckets
    )
    assert table.read().isEmpty()
    table.commit(
        0, make_df(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 1), (None, 1))
    )
    table.commit(
        1, make_df(("a", 3), ("d", 1), (None, 2)), cleared=make_df(("a", 0), ("b", 0))
    )
    table.commit(2, make_df(("b", 4)), cleared=make_df(("d", 0)))
    table.commit(1, make_df(("replayed", 1)))
    table.commit(3, make_df(("e", 5)))
    expected = [("a", 3), ("b", 4), ("c", 1), ("c", 1), ("e", 5), (None, 2)]
    assert_same_rows(table.read(), expected)
    assert bool(table.superseded()) == (most_runs < 16)
    active_dirs = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    assert not active_dirs & {Path(urlparse(run).path) for run in table.superseded()}


def test_compacts_small_runs_without_rewriting_large_run_or_restoring_deleted_keys(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), spark.range(0).schema, ["id"], most_runs=2)
    table.commit(0, spark.range(100_000))
    base_files = set(table.read().inputFiles())
    for version in range(1, 5):
        table.commit(version, spark.range(0), cleared=spark.range(version, version + 1))
    assert table.read().count() == 100_000 - 4
    assert base_files < set(table.read().inputFiles()) and table.superseded()
    with pytest.raises(ValueError, match="lacks batch 5"):
        table.commit(6, spark.range(1))


def test_read_prunes_unneeded_buckets(spark, tmp_path):
    df = spark.range(1600).selectExpr("id", "id % 100 AS time")
    KeyedTable(spark, str(tmp_path), df.schema, ["id"], buckets=16).commit(0, df)
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    result_df = table.read_from(
        "time", table.least_by_bucket(df.filter("id = 190"), col("time"))
    )
    assert (190, 90) in result_df.collect() and min(
        row["time"] for row in result_df.collect()
    ) == 90
    assert count_scanned_rows(result_df.select("id")) < 200


def test_interrupted_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    table.commit(0, spark.range(2))
    failing_df = spark.range(2, 10).selectExpr(
        "if(id < 9, id, raise_error('stop')) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        table.commit(1, failing_df)
    assert_same_rows(table.read(), [(0,), (1,)])
    # Write truncated commit metadata to simulate a crash mid-write.
    (tmp_path / "versions" / "1.json").write_text('{"runs": {')
    assert_same_rows(table.read(), [(0,), (1,)])
    table.commit(1, spark.range(2, 3))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


@pytest.mark.parametrize("most_walked", [1000, 1], ids=["walked", "by tasks"])
def test_fingerprint_changes_with_file_name_size_and_mtime(
    spark, tmp_path, monkeypatch, most_walked
):
    monkeypatch.setattr(files, "MOST_WALKED_FILES", most_walked)
    (tmp_path / "day=1").mkdir()
    (tmp_path / "first").write_text("rows")
    fingerprints = []
    for name, content, mtime in [
        ("a", "x", 1),
        ("a", "xy", 1),
        ("a", "xy", 2),
        ("b", "xy", 2),
    ]:
        (tmp_path / "day=1" / name).write_text(content)
        os.utime(tmp_path / "day=1" / name, (mtime, mtime))
        fingerprints.append(files.fingerprint(spark, str(tmp_path)))
    assert len(set(fingerprints)) == len(fingerprints)
    assert files.fingerprint(spark, str(tmp_path)) == fingerprints[-1]
