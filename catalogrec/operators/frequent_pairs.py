"""Frequent pair counting for small vocabularies, using bitmaps to avoid per-basket enumeration."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode

from catalogrec.schemas import LONG, STRING, build_schema
from catalogrec.storage.scratch import materialize_with_count

# Number of Arrow batches (10,000 baskets each by default) per bitmap.
BATCHES_PER_CHUNK = 10
MAX_BITMAP_ITEMS = 2048

PAIR_COUNTS_SCHEMA = build_schema(low=STRING, high=STRING, shared=LONG)


def find_frequent_pairs(
    baskets: DataFrame, min_count: int, max_bitmap_items: int = MAX_BITMAP_ITEMS
) -> DataFrame:
    """Return frequent pairs (``low``, ``high``) with co-occurrence (``shared``) and item counts.

    ``baskets`` is a materialized table of the distinct ``items`` in each ``group``. If the
    vocabulary size exceeds ``max_bitmap_items``, infrequent items are pruned first.
    """
    group_items = baskets.select("group", explode("items").alias("item"))
    counts, vocabulary_size = materialize_with_count(
        group_items.groupBy("item").count()
    )
    frequent_items = counts.filter(col("count") >= min_count)
    if vocabulary_size > max_bitmap_items:
        filtered_items = group_items.join(frequent_items, "item")
        baskets = filtered_items.groupBy("group").agg(
            collect_list("item").alias("items")
        )
    return (
        baskets.select("items")
        .mapInArrow(_count_pairs, PAIR_COUNTS_SCHEMA)
        .groupBy("low", "high")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_count)
        .join(frequent_items.toDF("low", "low_count"), "low")
        .join(frequent_items.toDF("high", "high_count"), "high")
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences by intersecting per-item bitmaps with one bit per basket."""
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        baskets = pa.concat_batches(chunk)["items"]
        names = pc.unique(baskets.flatten()).sort()
        item_indices = pc.index_in(baskets.flatten(), names).to_numpy()
        word, bit = np.divmod(pc.list_parent_indices(baskets).to_numpy(), 64)
        bitmap = np.zeros((len(names), len(baskets) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmap, (item_indices, word), np.uint64(1) << bit.astype(np.uint64)
        )
        for low in range(len(names)):
            counts = np.bitwise_count(bitmap[low] & bitmap[low + 1 :]).sum(
                axis=1, dtype=np.int64
            )
            nonzero = np.flatnonzero(counts)
            lows = names.take(np.full(len(nonzero), low))
            highs = names.take(low + 1 + nonzero)
            yield pa.record_batch(
                {"low": lows, "high": highs, "shared": counts[nonzero]}
            )
