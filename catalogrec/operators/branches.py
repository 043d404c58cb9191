"""Task-local itemset mining on a branch (conditional database) or one of its partitions."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema

from catalogrec.schemas import BINARY, LONG, LONG_ARRAY, build_schema

# A branch with at most this many frequent items has at most 4,096 itemsets and is not split.
MAX_UNSPLIT_ITEMS = 12
CELLS_PER_BATCH = 1 << 19

# One row per item in a partition. ``held`` is a bitmap of the baskets containing the item, or null
# for items in ``part``, which appear in every itemset. One row stores the basket ``weights``.
PARTITION_SCHEMA = build_schema(part=LONG_ARRAY, code=LONG, held=BINARY, weights=BINARY)


class _ItemsetFamily(NamedTuple):
    """Itemsets with equal support: the ``required`` items plus any subset of ``optional``."""

    required: list[int]
    optional: list[int]
    freq: int


def split_branch(branch: pa.Table, min_count: int, max_partitions: int) -> pa.Table:
    """Partition a branch's itemsets by which of its most frequent items they contain."""
    weights = branch["weight"].to_numpy()
    baskets = branch["items"].combine_chunks()
    encoded = baskets.flatten().dictionary_encode()
    item_indices = encoded.indices.to_numpy()
    basket_indices = pc.list_parent_indices(baskets).to_numpy()
    counts = np.bincount(item_indices, weights[basket_indices])
    freq_order = np.argsort(-counts, kind="stable")
    codes = encoded.dictionary.take(
        freq_order[: np.count_nonzero(counts >= min_count)]
    ).to_pylist()
    item_masks = np.zeros((len(codes) + 1, len(branch)), bool)
    item_masks[
        np.minimum(np.argsort(freq_order)[item_indices], len(codes)), basket_indices
    ] = True

    num_split_items = min(
        max(len(codes) - MAX_UNSPLIT_ITEMS, 0), max_partitions.bit_length() - 1
    )
    partitions = [(branch["prefix"][0].as_py(), np.ones(len(branch), bool))]
    for code, item_mask in zip(codes[:num_split_items], item_masks):
        candidates = (
            ([*prefix, code], mask & item_mask) for prefix, mask in partitions
        )
        partitions += [
            (prefix, mask) for prefix, mask in candidates if weights @ mask >= min_count
        ]
    rows = []
    for prefix, mask in partitions:
        rows.append(
            {"part": prefix, "code": prefix[0], "weights": weights[mask].tobytes()}
        )
        rows += [{"part": prefix, "code": code} for code in prefix[1:]]
        rows += [
            {
                "part": prefix,
                "code": code,
                "held": np.packbits(item_mask[mask]).tobytes(),
            }
            for code, item_mask in zip(
                codes[num_split_items:], item_masks[num_split_items:]
            )
        ]
    return pa.Table.from_pylist(rows, to_arrow_schema(PARTITION_SCHEMA))


def mine_partition_itemsets(
    partition: pa.RecordBatch, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's frequent itemsets. Each input row must include its ``item`` name."""
    partition = partition.sort_by("item")
    weights = np.frombuffer(partition["weights"].drop_null()[0].as_py(), np.int64)
    is_required = partition["held"].is_null().to_numpy(zero_copy_only=False)
    required = np.flatnonzero(is_required)
    candidates = np.flatnonzero(~is_required)
    packed = np.frombuffer(
        b"".join(partition["held"].drop_null().to_pylist()), np.uint8
    )
    packed = packed.reshape(len(candidates), (len(weights) + 7) // 8)
    item_masks = np.unpackbits(packed, axis=1, count=len(weights)).view(bool)

    batch_rows = CELLS_PER_BATCH // len(partition) + 1
    membership = np.zeros((batch_rows, len(partition)), bool)
    freqs = np.zeros(batch_rows, int)
    num_buffered = 0
    for family in _enumerate_families(
        required.tolist(), [], candidates, item_masks, weights, min_count
    ):
        offset, num_subsets = 0, 1 << len(family.optional)
        while offset < num_subsets:
            subsets = np.arange(
                offset, min(num_subsets, offset + batch_rows - num_buffered)
            )
            rows = slice(num_buffered, num_buffered + len(subsets))
            membership[rows, family.optional] = (
                subsets[:, None] >> np.arange(len(family.optional)) & 1
            )
            membership[rows, family.required], freqs[rows] = True, family.freq
            offset = offset + len(subsets)
            num_buffered = rows.stop
            if num_buffered == batch_rows:
                yield _decode_itemsets(membership, freqs, partition["item"])
                membership[:], num_buffered = False, 0
    yield _decode_itemsets(
        membership[:num_buffered], freqs[:num_buffered], partition["item"]
    )


def _enumerate_families(
    required: list[int],
    optional: list[int],
    items: np.ndarray,
    item_masks: np.ndarray,
    weights: np.ndarray,
    min_count: int,
) -> Iterator[_ItemsetFamily]:
    """Yield a frequent itemset and its extensions. Items in all its baskets need no recursion."""
    freq, counts = weights.sum(), item_masks @ weights
    optional = optional + items[counts == freq].tolist()
    yield _ItemsetFamily(required, optional, freq)
    frequent = np.flatnonzero((counts >= min_count) & (counts < freq))
    frequent = frequent[np.argsort(counts[frequent])]
    for position, row in enumerate(frequent):
        mask = item_masks[row]
        remaining = frequent[position + 1 :]
        extended = [*required, items[row]]
        projected = item_masks[remaining][:, mask]
        yield from _enumerate_families(
            extended, optional, items[remaining], projected, weights[mask], min_count
        )


def _decode_itemsets(
    membership: np.ndarray, freqs: np.ndarray, names: pa.Array
) -> pa.RecordBatch:
    offsets = np.cumulative_sum(
        membership.sum(axis=1), dtype=np.int32, include_initial=True
    )
    items = pa.ListArray.from_arrays(offsets, names.take(np.nonzero(membership)[1]))
    return pa.record_batch({"items": items, "freq": freqs.copy()})
