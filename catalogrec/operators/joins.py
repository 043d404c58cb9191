"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# This many narrow rows (a few ids and numbers each) take tens of megabytes.
BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has few rows; otherwise joins shuffle it."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join on ``df`` to be a sort-merge join, regardless of estimated size.

    Size estimates use compressed bytes and ignore rows added by ``explode``. Text that looks small
    enough to broadcast can need many times its estimated size in memory when the broadcast is built.
    """
    return df.hint("merge")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed facts to a lookup with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if each side has its own shuffle before
    the join and no downstream operator depends on its partitioning. A plain join to an aggregate on
    the same key meets neither condition. A null-safe join partitions on different expressions, so
    it meets both. The lookup is still broadcast if its measured size is small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(facts: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Perform a left semi join that tolerates skew on either side. Null keys never match."""
    return lookup_join(
        facts, lookup.select(*keys).dropna().distinct(), keys, "left_semi"
    )


def anti_join(facts: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Perform a left anti join that tolerates skew on either side. Null keys never match."""
    return lookup_join(
        facts, lookup.select(*keys).dropna().distinct(), keys, "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
