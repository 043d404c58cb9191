"""Parse incremental CSV track exports and upsert them into the tracks table."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, desc, expr, regexp_replace, when

from catalogrec.catalog.cleaning import clean_table, cleaned_schema
from catalogrec.functions.csv_lines import fields_of
from catalogrec.functions.numbers import is_plain_number
from catalogrec.operators.joins import anti_join
from catalogrec.operators.ranking import top_k
from catalogrec.schemas import (
    INT,
    RAW_CATALOG_SCHEMAS,
    STRING,
    build_schema,
    get_column_types,
)
from catalogrec.storage.keyed_table import KeyedTable
from catalogrec.storage.scratch import materialize_with_count, materialize

TRACK_TYPES = get_column_types(RAW_CATALOG_SCHEMAS["tracks"])
STORED_TRACKS_SCHEMA = build_schema(
    **get_column_types(cleaned_schema("tracks")), source_file=STRING
)

# File names within an export differ only in the shard suffix: tracks_<date>_<shard>.csv.
SHARD_SUFFIX_PATTERN = r"_[0-9]+\.csv\z"


def parse_records(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the ten parsed track columns, skipping headers and empty lines.

    A record is ``ok`` if it has ten well-formed fields whose integers fit their type. Otherwise it
    is ``malformed`` and its track columns are null.
    """
    field_exprs = {
        name: f"nullif(get(fields, {i}), '')" for i, name in enumerate(TRACK_TYPES)
    }
    int_checks = [
        _is_integer(expr(field_exprs[name]))
        for name in field_exprs
        if TRACK_TYPES[name] == INT
    ]
    has_all_fields = array_size("fields") == len(TRACK_TYPES)
    return (
        lines.filter((col("line_no") != 1) & (col("line") != ""))
        .withColumn("fields", fields_of(col("line")))
        .withColumn(
            "fields",
            when(reduce(operator.and_, int_checks, has_all_fields), col("fields")),
        )
        .selectExpr(
            *lines.columns,
            "if(fields IS NULL, 'malformed', 'ok') AS status",
            *[
                f"try_cast({field_exprs[name]} AS {dtype.simpleString()}) AS {name}"
                for name, dtype in TRACK_TYPES.items()
            ],
        )
    )


def _is_integer(value: Column) -> Column:
    return value.isNull() | (
        is_plain_number(value, signs="+-") & value.try_cast(INT).isNotNull()
    )


def get_malformed_lines(records: DataFrame) -> DataFrame:
    """Return the file name, line number and raw text of each malformed record."""
    return records.filter(col("status") == "malformed").select(
        "file_name", "line_no", "line"
    )


def get_valid_updates(lines: DataFrame) -> DataFrame:
    """Return cleaned records with a non-null id, including ``source_file`` and ``line_no``."""
    # Materialize first so the filters below don't each re-parse the line.
    records = materialize(parse_records(lines).drop("line", "status"))
    updates = clean_table("tracks", records.filter(col("id").isNotNull()))
    return updates.withColumnRenamed("file_name", "source_file")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id, determined by file name and then line number."""
    latest = top_k(updates, "id", [desc("source_file"), desc("line_no")], 1)
    return latest.select(*STORED_TRACKS_SCHEMA.names)


def upsert_tracks(tracks: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into the cleaned tracks, replacing all rows with a matching id."""
    return anti_join(tracks, latest_updates, "id").unionByName(
        latest_updates, allowMissingColumns=True
    )


def get_track_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the tracks table keyed by id, where an upsert replaces all rows for that id."""
    return KeyedTable(spark, path, STORED_TRACKS_SCHEMA, ["id"])


def merge_export(table: KeyedTable, updates: DataFrame) -> None:
    """Merge updates from complete files in a single commit.

    A row is replaced only by a file whose name sorts after its current ``source_file``, so merges
    are idempotent and order-independent. Nothing is committed if there are no newer updates.
    """
    applied = table.read().selectExpr("id AS applied_id", "source_file AS applied_file")
    is_stale = expr("id = applied_id AND source_file <= applied_file")
    new_updates, count = materialize_with_count(
        get_latest_updates(updates).join(applied.dropna(), is_stale, "left_anti")
    )
    if count:
        table.commit(table.next_version(), new_updates)


def merge_exports(table: KeyedTable, updates: DataFrame) -> None:
    """Merge each export atomically, so readers never see a partial export."""
    export_name = regexp_replace("source_file", SHARD_SUFFIX_PATTERN, "")
    for (name,) in sorted(updates.select(export_name).distinct().collect()):
        # The prefix filter is pushed down to the scan to skip row groups from other exports.
        merge_export(
            table,
            updates.filter(col("source_file").startswith(name) & (export_name == name)),
        )
