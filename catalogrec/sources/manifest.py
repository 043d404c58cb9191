"""Parser for the JSON manifest that defines each CSV export's path and table layout.

An entry is either a path, or an object with a ``path`` and an optional ``index``: a list of
``{column: direction}`` objects, where 1 is ascending and -1 descending::

    {
      "genres": "genres.csv",
      "tracks": {"path": "tracks.csv", "index": [{"id": 1}, {"popularity": -1}]}
    }

Relative paths are resolved against the manifest's folder.
"""

import json
from typing import NamedTuple

from pyspark.sql import SparkSession

from catalogrec.schemas import RAW_CATALOG_SCHEMAS
from catalogrec.storage import files
from catalogrec.storage.publish import Layout, SortKey


class ManifestError(ValueError):
    """Raised when a manifest is malformed or references an unknown table or column."""


class Export(NamedTuple):
    """A manifest entry: the export's path and table layout."""

    path: str
    layout: Layout = ()


def read_manifest(spark: SparkSession, path: str) -> dict[str, Export]:
    """Read a manifest from any Spark-supported file system and return its exports by table name."""
    entries = json.loads(files.read_text(spark, path))
    if not isinstance(entries, dict):
        raise ManifestError("a manifest maps table names to their exports")
    exports = {}
    for table, entry in entries.items():
        if table not in RAW_CATALOG_SCHEMAS:
            raise ManifestError(f"unknown table {table!r}")
        if isinstance(entry, str):
            entry = {"path": entry}
        if not isinstance(entry, dict) or not isinstance(entry.get("path"), str):
            raise ManifestError(f"{table} has no path")
        exports[table] = Export(
            files.resolve_sibling_path(spark, path, entry["path"]),
            _parse_layout(table, entry.get("index", [])),
        )
    return exports


def _parse_layout(table: str, index: list[dict[str, int]]) -> Layout:
    if not isinstance(index, list) or not all(isinstance(keys, dict) for keys in index):
        raise ManifestError(f"the index of {table} is not a list of objects")
    layout = []
    for column, direction in (key for keys in index for key in keys.items()):
        if column not in RAW_CATALOG_SCHEMAS[table].names:
            raise ManifestError(f"{table} has no column {column!r}")
        if direction not in (1, -1):
            raise ManifestError(f"the direction of {table}.{column} must be 1 or -1")
        layout.append(SortKey(column, descending=direction == -1))
    return tuple(layout)
