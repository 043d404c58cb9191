"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed as a DataFrame.

All bits for a key are in one 64-bit block, so a probe needs a single lookup. The low bits of the
key's hash determine its bit mask, and the high bits select its block.
"""

import math
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftrightunsigned

from catalogrec.storage.scratch import materialize

BITS_PER_KEY = 6
BIT_NUMBER_WIDTH = 6
BLOCK_SHIFT = BITS_PER_KEY * BIT_NUMBER_WIDTH

# Cap the broadcast bitset at 32 MB. Overfilling adds false positives but never false negatives.
MOST_BLOCKS = 1 << 22


class BloomFilter(NamedTuple):
    """A filter of ``size`` blocks, stored as one (``_block``, ``_bits``) row per non-empty block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, hashes_df: DataFrame, count: int, keys_per_block: float) -> Self:
        """Build a filter from ``count`` 64-bit hashes.

        Four keys per block give a false positive rate of 0.4%.
        """
        size = min(max(math.ceil(count / keys_per_block), 1), MOST_BLOCKS)
        blocks_df = (
            hashes_df.toDF("_hash")
            .groupBy(_block(size))
            .agg(bit_or(_bit_mask()).alias("_bits"))
        )
        return cls(materialize(blocks_df), size)

    def possible(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return rows whose hash may be in the filter, using a broadcast join to avoid a shuffle."""
        probe_df = df.withColumn("_hash", hash_col).withColumn(
            "_block", _block(self.size)
        )
        might_contain = col("_bits").bitwiseAND(_bit_mask()) == _bit_mask()
        return (
            probe_df.join(broadcast(self.blocks), "_block")
            .filter(might_contain)
            .select(*df.columns)
        )


def _block(size: int) -> Column:
    return (shiftrightunsigned("_hash", BLOCK_SHIFT) % size).alias("_block")


def _bit_mask() -> Column:
    shifts = range(0, BLOCK_SHIFT, BIT_NUMBER_WIDTH)
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in shifts
        )
    )
