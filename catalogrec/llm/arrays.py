"""Arrow and NumPy helpers for processing text in Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalogrec.session import task_count

MAX_BATCH_BYTES = 2 << 20
ROWS_PER_BATCH = 512

# Odd 64-bit multipliers: the golden ratio, and the first constant of SplitMix64.
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9
ROLLING_HASH_BASE_INVERSE = pow(ROLLING_HASH_BASE, -1, 1 << 64)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    For each word, ``codes`` holds its vocabulary index and ``owners`` the index of its source text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each exceeding ``MAX_BATCH_BYTES`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // MAX_BATCH_BYTES, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound task memory usage."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting at most ``ROWS_PER_BATCH`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    non_empty_mask = pc.not_equal(token_lists.flatten(), "")
    words = token_lists.flatten().filter(non_empty_mask).dictionary_encode()
    text_indices = token_lists.value_parent_indices().filter(non_empty_mask)
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), text_indices.to_numpy()
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit rolling hash of each sliding window, in time independent of ``width``."""
    if len(hashes) < width:
        return hashes[:0]
    prefix_sums = np.cumulative_sum(
        hashes * _powers(ROLLING_HASH_BASE, len(hashes)), include_initial=True
    )
    window_hashes = (prefix_sums[width:] - prefix_sums[:-width]) * _powers(
        ROLLING_HASH_BASE_INVERSE, len(prefix_sums) - width
    )
    window_hashes = (window_hashes ^ (window_hashes >> 32)) * HASH_MIX_MULTIPLIER
    return window_hashes ^ (window_hashes >> 32)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group, which must fit in memory.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            list(group) for _, group in groupby(iter_rows(batches), itemgetter(*keys))
        )
        for output_rows in batched(
            (row for group in groups for row in func(group)), ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    partitioned_df = df.repartition(
        task_count(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return partitioned_df.mapInArrow(process_partition, schema)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
