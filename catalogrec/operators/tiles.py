"""Many-to-many comparisons, split into bounded-size tiles distributed across the cluster."""

import math
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from catalogrec.operators.joins import lookup_join
from catalogrec.session import task_count
from catalogrec.storage.scratch import materialize_with_count

TILE_ROWS = 1024


class TileInput(NamedTuple):
    """One input to ``tiles``: a DataFrame, its shard key, and the number of rows per tile.

    Set ``numbered`` if the key is a zero-based row index, to shard by range instead of by hash.
    """

    rows: DataFrame
    spread_by: Column | str
    tile_rows: int = TILE_ROWS
    row_count: int | None = None
    numbered: bool = False

    def shards(self) -> int:
        """Return the number of shards needed. Triggers a count unless ``row_count`` is set."""
        count = self.rows.count() if self.row_count is None else self.row_count
        return math.ceil(count / self.tile_rows)


class Tiles(NamedTuple):
    """Two DataFrames co-partitioned on ``keys``, the columns that identify a tile."""

    left: DataFrame
    right: DataFrame
    keys: list[str]

    def join(self) -> DataFrame:
        """Cross join the rows within each tile. Filters on the result are pushed into the join."""
        # Force a sort-merge join: size estimates ignore tile replication, so a broadcast is unsafe.
        return self.left.join(self.right.hint("merge"), self.keys)

    def compare(
        self, kernel: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType
    ) -> DataFrame:
        """Cogroup both sides by tile and apply ``kernel``, which returns only the relevant pairs."""
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        left, right = (side.toDF(*side.columns) for side in (self.left, self.right))
        cogrouped = left.groupBy(self.keys).cogroup(right.groupBy(self.keys))
        return cogrouped.applyInArrow(kernel, schema)


def tiles(left: TileInput, right: TileInput, key: str | None = None) -> Tiles:
    """Co-partition two inputs so each row pair (sharing ``key``, if given) is in exactly one tile.

    Each side is hashed into as many shards as its row count requires, and each shard is replicated
    once per shard of the other side. Both inputs are scanned twice, so they should be materialized.
    """
    if key is None:
        shard_counts = [left.shards(), right.shards()]
        sized_inputs = [
            _with_shard_counts(side.rows, *shard_counts) for side in (left, right)
        ]
        tile_keys = ["left_shard", "right_shard"]
    else:
        hot_keys, hot_key_count = materialize_with_count(
            _find_hot_keys(left, right, key)
        )
        sized_inputs = [
            (
                lookup_join(side.rows, hot_keys, key, "left")
                if hot_key_count
                else _with_shard_counts(side.rows, 1, 1)
            )
            for side in (left, right)
        ]
        tile_keys = [key, "left_shard", "right_shard"]
    num_partitions = task_count(left.rows.sparkSession)
    return Tiles(
        _assign_shards(sized_inputs[0], left, "left", "right").repartition(
            num_partitions, *tile_keys
        ),
        _assign_shards(sized_inputs[1], right, "right", "left").repartition(
            num_partitions, *tile_keys
        ),
        tile_keys,
    )


def _with_shard_counts(df: DataFrame, left_shards: int, right_shards: int) -> DataFrame:
    return df.selectExpr(
        "*", f"{left_shards} AS left_shards", f"{right_shards} AS right_shards"
    )


def _find_hot_keys(left: TileInput, right: TileInput, key: str) -> DataFrame:
    """Return the join keys that need more than one tile, with the shard count for each side."""
    is_left = col("is_left")
    return (
        left.rows.select(key, lit(True).alias("is_left"))
        .union(right.rows.select(key, lit(False)))
        .groupBy(key)
        .agg(
            ceil(count_if(is_left) / left.tile_rows).alias("left_shards"),
            ceil(count_if(~is_left) / right.tile_rows).alias("right_shards"),
        )
        .filter(greatest("left_shards", "right_shards") > 1)
    )


def _assign_shards(
    df: DataFrame, side: TileInput, own_prefix: str, other_prefix: str
) -> DataFrame:
    if side.numbered:
        bucket = floor(try_divide(side.spread_by, lit(side.tile_rows)))
    else:
        bucket = xxhash64(side.spread_by)
    own_shard = pmod(bucket, expr(f"greatest({own_prefix}_shards, 1)"))
    other_shard = expr(f"explode(sequence(0L, greatest({other_prefix}_shards, 1) - 1))")
    return df.select(
        "*",
        own_shard.alias(f"{own_prefix}_shard"),
        other_shard.alias(f"{other_prefix}_shard"),
    ).drop("left_shards", "right_shards")
