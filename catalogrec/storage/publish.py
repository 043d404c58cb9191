"""Publish result tables, sorted so that readers can skip files by key range."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    from_json,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from catalogrec.operators.joins import union_all
from catalogrec.sources.tables import read_table, table_path
from catalogrec.storage.files import join_path

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


class SortKey(NamedTuple):
    """A sort key in a table's layout. Nulls sort last in either direction."""

    column: str
    descending: bool = False


Layout = tuple[SortKey, ...]


def ascending(*columns: str) -> Layout:
    """Return a layout that sorts by these columns in ascending order."""
    return tuple(SortKey(column) for column in columns)


def descending(*columns: str) -> Layout:
    """Return a layout that sorts by these columns in descending order."""
    return tuple(SortKey(column, descending=True) for column in columns)


def sort_order(layout: Layout) -> list[Column]:
    """Convert a layout to sort expressions for ``orderBy``."""
    return [
        desc_nulls_last(key.column) if key.descending else asc_nulls_last(key.column)
        for key in layout
    ]


@dataclass(frozen=True)
class Endpoint:
    """A source or sink in any format Spark has a connector for: files, a topic, a search index."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Report(NamedTuple):
    """A stored table with its row count and a preview of its first rows."""

    rows: DataFrame
    row_count: int
    preview: list[Row]


def apply_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Range-partition by the layout's keys and sort within each partition.

    Range partitioning cannot split equal keys, which is a problem for low-cardinality columns
    such as popularity (about a hundred values). A salt hashed from the row and its source
    partition lets a hot key, or even duplicate rows, span as many files as needed.
    """
    if not layout:
        return df
    sort_exprs = sort_order(layout)
    # Exclude floats: a retried task may sum them in another order but must partition identically.
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return (
        df.withColumn("_spread", xxhash64(spark_partition_id(), *hash_cols))
        .repartitionByRange(*sort_exprs, "_spread")
        .drop("_spread")
        .sortWithinPartitions(*sort_exprs)
    )


def sort_by_range_bounds(
    df: DataFrame, columns: Sequence[str], bounds: Sequence[tuple]
) -> DataFrame:
    """Sort in ascending order, using the sorted ``bounds`` as partition boundaries.

    ``apply_layout`` evaluates its input twice because Spark samples it for range bounds. Use this
    instead when the input is expensive to compute and its distribution is known in advance. The
    bounds affect only file sizes.
    """
    return partition_by_range_bounds(df, columns, bounds).sortWithinPartitions(*columns)


def partition_by_range_bounds(
    df: DataFrame, columns: Sequence[str], bounds: Sequence[tuple]
) -> DataFrame:
    """Range-partition like ``sort_by_range_bounds``, without sorting within partitions."""
    bounds_json = json.dumps([dict(zip(columns, bound)) for bound in bounds])
    bounds_array = from_json(lit(bounds_json), ArrayType(df.select(*columns).schema))
    partition_id = col("_bounds_passed")
    df = df.withColumn("_bounds_passed", lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        exceeds_bound = struct(*columns) > get(
            bounds_array, partition_id + (2**power - 1)
        )
        df = df.withColumn(
            "_bounds_passed", partition_id + when(exceeds_bound, 2**power).otherwise(0)
        )
    return df.repartitionById(len(bounds) + 1, partition_id).drop("_bounds_passed")


def publish(
    df: DataFrame,
    output_dir: str,
    name: str,
    layout: Layout = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or overwrite a table with the given Parquet ``options``, then read it back."""
    writer = apply_layout(df, layout).write.options(**(options or {}))
    writer.mode("overwrite").parquet(table_path(output_dir, name))
    return read_table(df.sparkSession, output_dir, name, df.schema)


def write_to_sink(df: DataFrame, sink: Endpoint, name: str) -> None:
    """Create or overwrite an external index, or the table ``name`` under the sink's path."""
    path = None if sink.path is None else join_path(sink.path, name)
    df.write.format(sink.format).options(**sink.options).mode("overwrite").save(path)


def read_first_rows(
    table_df: DataFrame, layout: Layout, limit: int = PREVIEW_ROWS
) -> list[Row]:
    """Return the first rows of a table that was published with this layout.

    The files are sorted, so only the head of the first file is read unless it has too few rows.
    """
    reader = table_df.sparkSession.read.schema(table_df.schema)
    rows = []
    for path in sorted(table_df.inputFiles(), key=lambda path: (len(path), path)):
        remaining = limit - len(rows)
        if not remaining:
            break
        head_df = reader.parquet(unquote(path)).filter(
            col("_metadata.row_index") < remaining
        )
        # A single task stops at the limit, whereas several would each scan their own file split.
        rows += (
            head_df.coalesce(1).limit(remaining).orderBy(*sort_order(layout)).collect()
        )
    return rows


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows in each of one or more stored tables with a single query."""
    names_df = union_all(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(names_df.groupBy("name").count().collect())


def report_table(name: str, table_df: DataFrame, preview: list[Row]) -> Report:
    """Log a stored table's row count, read from its file footers, and its preview rows."""
    row_count = table_df.count()
    log.info("%s: %d rows%s", name, row_count, "".join(f"\n  {row}" for row in preview))
    return Report(table_df, row_count, preview)
