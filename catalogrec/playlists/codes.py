"""Integer encoding of user and track ids, which otherwise dominate shuffle size in playlist jobs.

Encoded tables keep the column names ``user_id`` and ``track_id``. Track codes preserve the sort
order of the ids, so encoding does not affect tie-breaking.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when, xxhash64

from catalogrec.operators.ranking import with_sortable_code
from catalogrec.storage.scratch import materialize


class TrackCodes(NamedTuple):
    """A materialized mapping between ``track_id`` and its integer ``code``."""

    table: DataFrame

    def encoded(self, df: DataFrame, column: str = "track_id") -> DataFrame:
        """Replace the track ids in ``column`` with codes, dropping rows with unmapped ids."""
        return _remap_column(df, column, self.table.select("track_id", "code"))

    def decoded(self, df: DataFrame, column: str = "track_id") -> DataFrame:
        """Replace the codes in ``column`` with the original track ids."""
        return _remap_column(df, column, self.table.select("code", "track_id"))


class UserCodes(NamedTuple):
    """A materialized ``user_id`` table and a ``salt`` that hashes its ids without collisions."""

    table: DataFrame
    salt: int

    def encoded(self, df: DataFrame) -> DataFrame:
        """Hash user ids to codes without a join, preserving nulls. Ids must be in ``table``."""
        return df.withColumn(
            "user_id", when(isnotnull("user_id"), _user_hash(self.salt))
        )

    def decoded(self, df: DataFrame) -> DataFrame:
        """Replace user codes with the original user ids."""
        return _remap_column(
            df, "user_id", self.table.select(_user_hash(self.salt), "user_id")
        )


class Codes(NamedTuple):
    """Combined encoding for tables with both ``user_id`` and ``track_id`` columns."""

    users: UserCodes
    tracks: TrackCodes

    def encoded(self, df: DataFrame) -> DataFrame:
        """Replace user and track ids with their codes."""
        return self.tracks.encoded(self.users.encoded(df))

    def decoded(self, df: DataFrame) -> DataFrame:
        """Replace user and track codes with the original ids."""
        return self.users.decoded(self.tracks.decoded(df))


def track_codes(ids: DataFrame) -> TrackCodes:
    """Build codes for the non-null track ids in a single-column DataFrame."""
    return TrackCodes(
        with_sortable_code(ids.toDF("track_id").dropna().distinct(), ["track_id"])
    )


def build_user_codes(ids: DataFrame) -> UserCodes:
    """Build deterministic codes for the non-null user ids in a single-column DataFrame."""
    users = materialize(ids.toDF("user_id").dropna().distinct())

    def is_collision_free(salt: int) -> bool:
        return (
            users.groupBy(_user_hash(salt)).count().filter(col("count") > 1).isEmpty()
        )

    return UserCodes(users, next(filter(is_collision_free, count())))


def _user_hash(salt: int) -> Column:
    return xxhash64(lit(salt), "user_id")


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "_new"), column)
    return joined.withColumn(column, col("_new")).select(*df.columns)
