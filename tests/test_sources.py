"""Test manifest parsing, CSV export loading, schema enforcement and Kafka log records."""

import json
from datetime import UTC, datetime

import pytest

from catalogrec.catalog.quality import profile_columns
from catalogrec.schemas import RAW_CATALOG_SCHEMAS, SchemaError, enforce_schema
from catalogrec.sources.csv_exports import load_as_views, read_export
from catalogrec.sources.log_stream import from_kafka_records
from catalogrec.sources.manifest import Export, ManifestError, read_manifest
from catalogrec.storage.publish import ascending, descending
from tests.support import assert_same_rows, create_df


def write_manifest(directory, entries):
    path = directory / "manifest.json"
    path.write_text(json.dumps(entries))
    return str(path)


def test_manifest_supports_flat_and_nested_entries(spark, tmp_path):
    entries = {
        "genres": "genres.csv",
        "albums": {"path": "/exports/albums.csv"},
        "tracks": {"path": "tracks", "index": [{"id": 1}, {"popularity": -1}]},
    }
    assert read_manifest(spark, write_manifest(tmp_path, entries)) == {
        "genres": Export(f"{tmp_path}/genres.csv"),
        "albums": Export("/exports/albums.csv"),
        "tracks": Export(
            f"{tmp_path}/tracks", ascending("id") + descending("popularity")
        ),
    }


@pytest.mark.parametrize(
    "entries",
    [
        [],
        {"songs": "songs.csv"},
        {"tracks": {"index": []}},
        {"tracks": {"path": "t", "index": {"id": 1}}},
        {"tracks": {"path": "t", "index": [{"title": 1}]}},
        {"tracks": {"path": "t", "index": [{"id": 0}]}},
    ],
)
def test_rejects_invalid_manifest(spark, tmp_path, entries):
    with pytest.raises(ManifestError):
        read_manifest(spark, write_manifest(tmp_path, entries))


def test_exports_are_read_by_header_and_registered_as_views(spark, tmp_path):
    lines = [
        "id,extra,followers,popularity,name",
        '1,x,5, 7,"a ""b"", c\\"',
        '2,y,"",,夜😀',
    ]
    (tmp_path / "artists.csv").write_text("\n".join(lines), encoding="utf-8")
    tables = load_as_views(spark, write_manifest(tmp_path, {"artists": "artists.csv"}))
    assert_same_rows(
        spark.sql("SELECT * FROM artists"),
        [('a "b", c\\', "1", " 7", "5"), ("夜😀", "2", None, None)],
    )
    assert_same_rows(
        profile_columns(tables).drop("table_name"),
        [
            ("name", 2, 0, 9),
            ("id", 2, 0, 1),
            ("popularity", 2, 1, 2),
            ("followers", 2, 1, 1),
        ],
    )


def test_rejects_export_with_missing_column(spark, tmp_path):
    (tmp_path / "artists.csv").write_text("id,name,popularity\n1,a,5\n")
    with pytest.raises(SchemaError, match="followers"):
        read_export(
            spark, str(tmp_path / "artists.csv"), RAW_CATALOG_SCHEMAS["artists"]
        )


def test_rejects_column_type_mismatch(spark):
    with pytest.raises(SchemaError, match="id: expected string, found bigint"):
        enforce_schema(spark.range(1), RAW_CATALOG_SCHEMAS["genres"])


def test_kafka_arrival_timestamps_are_in_utc(spark):
    received_at = datetime(2021, 6, 1, 23, 59, 59, 123456)
    kafka_df = create_df(
        spark,
        [(None, b"line", 7, received_at.replace(tzinfo=UTC))],
        "key binary, value binary, offset long, timestamp timestamp",
    )
    assert_same_rows(from_kafka_records(kafka_df), [(7, received_at, None, b"line")])
