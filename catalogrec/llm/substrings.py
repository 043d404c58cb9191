"""Exact substring deduplication (Lee et al., 2022), with a count-min sketch as a prefilter.

The corpus is hash-partitioned into blocks, and the sketch into shards. Both counts scale with the
corpus, so no task or broadcast holds the whole sketch, and accuracy is independent of corpus size.

1. Each block sends its sparse local sketch to the shards. Each shard merges the sketches and
   returns one bit per cell, set if the estimated count is at least 2. The sketch never undercounts.
2. Only candidate duplicate windows get a 128-bit fingerprint of their words. The shards group by
   fingerprint to eliminate false positives.
3. Each block removes the words covered by its duplicate windows.

A block emits each distinct window once, so very frequent passages cause no shard skew. The texts
are shuffled once, and all three steps reuse that shuffle.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from catalogrec.llm.arrays import HASH_MIX_MULTIPLIER, hash_windows, hash_words
from catalogrec.llm.corpus import text_bytes
from catalogrec.schemas import BINARY, INT, LONG, build_schema
from catalogrec.session import task_count

BLOCK_BYTES = 8 << 20
BLOCKS_PER_SHARD = 2
ROW_BYTES = 64
# Cap partitions at this multiple of the usual task count. Above it, tasks process multiple blocks.
WAVES = 4

# These dimensions give a false positive rate of about 1% for unique windows.
SKETCH_ROWS = 3
COUNTERS_PER_WINDOW = 4

CELLS = build_schema(shard=INT, block=INT, addresses=BINARY)
ESTIMATES = build_schema(block=INT, shard=INT, size=LONG, repeated=BINARY)
SUSPECTS = build_schema(shard=INT, block=INT, fingerprints=BINARY, starts=BINARY)
REPEATS = build_schema(block=INT, starts=BINARY)
SPANS = ArrayType(build_schema(start=LONG, end=LONG))
RESULT = build_schema(
    doc_id=LONG, n_words=LONG, n_removed=LONG, removed=SPANS, text=BINARY, copies=LONG
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and all occurrences are removed, including those within one document.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans of word positions, and the
    remaining ``text``, which preserves the whitespace after each retained word.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with the same
    text count as duplicates regardless of id, and null ids are passed through. Documents are never
    split, so one larger than ``block_bytes`` produces an oversized block. Extra columns are
    ignored, and empty input returns no rows.
    """
    texts, total_bytes = _with_copy_counts(
        docs.select(col("doc_id").cast(LONG), text_bytes()), block_bytes
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = math.ceil(n_blocks / BLOCKS_PER_SHARD)
    max_tasks = WAVES * task_count(docs.sparkSession)
    texts = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast(INT)
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        partitioned = df.repartitionById(min(n_blocks, max_tasks), "block")
        # Re-alias the columns to avoid ambiguous references between the sides of a cogroup.
        return partitioned.toDF(*df.columns).groupBy("block")

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(min(n_shards, max_tasks), "shard").groupBy("shard")

    def cogroup_with_texts(
        shard_results: DataFrame, func: partial, schema: StructType
    ) -> DataFrame:
        cogrouped = group_by_block(texts).cogroup(group_by_block(shard_results))
        return cogrouped.applyInArrow(
            lambda block, results: func(block, results), schema
        )

    cells = group_by_block(texts).applyInArrow(
        lambda block: _build_sketch(window, n_shards, block), CELLS
    )
    estimates = group_by_shard(cells).applyInArrow(_merge_sketches, ESTIMATES)
    candidates = cogroup_with_texts(
        estimates, partial(_fingerprint_candidates, window, n_shards), SUSPECTS
    )
    repeats = group_by_shard(candidates).applyInArrow(_confirm_repeats, REPEATS)
    result = cogroup_with_texts(repeats, partial(_remove_repeats, window), RESULT)
    exploded = result.withColumn("copies", explode(sequence(lit(1), "copies")))
    return exploded.withColumn("text", col("text").cast("string")).drop("copies")


def _with_copy_counts(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a ``copies`` multiplicity column, and the total input size in bytes.

    Hash partitioning cannot separate rows with the same id and text. If they would overflow a
    block, they are collapsed to two rows, which is enough to mark their windows as duplicates.
    """
    group_sizes = texts.groupBy(xxhash64("doc_id", "text")).agg(
        F.sum(length("text") + ROW_BYTES).alias("bytes"), count("*").alias("rows")
    )
    total_bytes, max_duplicate_bytes = group_sizes.selectExpr(
        "sum(bytes)", "max(if(rows > 2, bytes, 0))"
    ).first()
    if not total_bytes or max_duplicate_bytes <= block_bytes:
        return texts.withColumn("copies", lit(1).cast(LONG)), total_bytes or 0
    copy_counts = explode(array_remove(array(lit(1), col("count") - 1), 0))
    distinct = texts.groupBy("doc_id", "text").count()
    return distinct.withColumn("copies", copy_counts).drop("count"), total_bytes


def _build_sketch(window: int, shards: int, block: pa.Table) -> pa.Table:
    """Build a block's sparse sketch, with one 32-bit counter address per distinct window."""
    hashes, _ = np.unique(
        _hash_block_windows(_sort_block(block), window)[1], return_counts=True
    )
    block_id = block["block"][0].as_py()
    return _to_arrow_table(
        CELLS,
        [
            (shard, block_id, hashes[shard_slice].astype(np.uint32).tobytes())
            for shard, shard_slice in _shard_ranges(hashes, shards)
        ],
    )


def _merge_sketches(cells: pa.Table) -> pa.Table:
    """Merge block sketches into counters that saturate at 2, and flag estimates above 1."""
    sketches = [
        np.frombuffer(packed, np.uint32) for packed in cells["addresses"].to_pylist()
    ]
    width = COUNTERS_PER_WINDOW * sum(map(len, sketches))
    counters = np.zeros(SKETCH_ROWS * width, np.uint8)
    for addresses in sketches:
        indices = _counter_indices(addresses, width)
        counters[indices] = np.minimum(counters[indices] + 1, 2)
    repeat_flags = (
        counters[_counter_indices(sketch, width)].min(axis=0) > 1 for sketch in sketches
    )
    shard = cells["shard"][0].as_py()
    return _to_arrow_table(
        ESTIMATES,
        [
            (block_id, shard, len(flags), np.packbits(flags).tobytes())
            for block_id, flags in zip(cells["block"].to_pylist(), repeat_flags)
        ],
    )


def _counter_indices(addresses: np.ndarray, width: int) -> np.ndarray:
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    hashes = addresses * np.uint64(HASH_MIX_MULTIPLIER) ** (rows + 1)
    return (rows * width + ((hashes >> 32) * width >> 32)).view(np.int64)


def _fingerprint_candidates(
    window: int, shards: int, block: pa.Table, estimates: pa.Table
) -> pa.Table:
    """Emit a fingerprint and one start position for each distinct candidate window.

    Duplicates confirmed within the block are also emitted in a separate row without fingerprints.
    """
    if not len(estimates):
        return _to_arrow_table(SUSPECTS, [])
    block, block_id = _sort_block(block), block["block"][0].as_py()
    starts, hashes = _hash_block_windows(block, window)
    _, cell_indices, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    cross_block_flags = [
        np.unpackbits(
            np.frombuffer(estimate["repeated"], np.uint8), count=estimate["size"]
        )
        for estimate in estimates.sort_by("shard").to_pylist()
    ]
    starts = starts[(counts + np.concatenate(cross_block_flags) > 1)[cell_indices]]
    fingerprints = _compute_fingerprints(block, starts, window)
    order, is_first, is_duplicate = _find_duplicate_runs(fingerprints)
    distinct = fingerprints[order[is_first]]
    distinct_starts = starts[order[is_first]]
    rows = [
        (
            shard,
            block_id,
            distinct[shard_slice].tobytes(),
            distinct_starts[shard_slice].tobytes(),
        )
        for shard, shard_slice in _shard_ranges(distinct[:, 0], shards)
    ]
    local_repeats = (
        block_id % shards,
        block_id,
        None,
        np.sort(starts[order[is_duplicate]]).tobytes(),
    )
    return _to_arrow_table(SUSPECTS, [*rows, local_repeats])


def _confirm_repeats(suspects: pa.Table) -> pa.Table:
    """Return the start positions of confirmed duplicate windows for each block."""
    rows = suspects.to_pylist()
    repeats = [
        (row["block"], row["starts"]) for row in rows if row["fingerprints"] is None
    ]
    candidates = [row for row in rows if row["fingerprints"] is not None]
    fingerprints = np.frombuffer(
        b"".join(row["fingerprints"] for row in candidates), np.uint64
    )
    order, _, is_duplicate = _find_duplicate_runs(fingerprints.reshape(-1, 2))
    is_confirmed = np.zeros(len(order), bool)
    offset = 0
    is_confirmed[order[is_duplicate]] = True
    for row in candidates:
        starts = np.frombuffer(row["starts"], np.uint32)
        repeats.append(
            (
                row["block"],
                starts[is_confirmed[offset : offset + len(starts)]].tobytes(),
            )
        )
        offset += len(starts)
    return _to_arrow_table(REPEATS, repeats)


def _remove_repeats(window: int, block: pa.Table, repeats: pa.Table) -> pa.Table:
    starts = np.frombuffer(b"".join(repeats["starts"].to_pylist()), np.uint32)
    starts = np.sort(starts).astype(np.int64)
    rows = []
    doc_offset = 0
    for row in _sort_block(block).to_pylist():
        text, offsets = row["text"], _word_offsets(row["text"])
        n_words = len(offsets) - 1
        local_starts = (
            starts[slice(*np.searchsorted(starts, [doc_offset, doc_offset + n_words]))]
            - doc_offset
        )
        doc_offset += n_words
        spans = _get_covered_spans(local_starts, window) if len(local_starts) else []
        boundaries = [
            0,
            *(offsets[word_index] for span in spans for word_index in span),
            len(text),
        ]
        deduped_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        n_removed = sum(end - start for start, end in spans)
        rows.append(
            (row["doc_id"], n_words, n_removed, spans, deduped_text, row["copies"])
        )
    return _to_arrow_table(RESULT, rows)


def _get_covered_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(run[0]), int(run[-1]) + window) for run in runs]


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that block-wide word positions are stable across steps and retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _hash_block_windows(block: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each window contained in a single document."""
    word_hashes = [hash_words(text.split()) for text in block["text"].to_pylist()]
    is_valid_start = np.concatenate(
        [np.arange(len(hashes), 0, -1) >= window for hashes in word_hashes]
    )
    starts = np.flatnonzero(is_valid_start).astype(np.uint32)
    return starts, hash_windows(np.concatenate(word_hashes), window)[starts]


def _compute_fingerprints(
    block: pa.Table, starts: np.ndarray, window: int
) -> np.ndarray:
    normalized_texts = (
        b" ".join([*text.split(), b""]) for text in block["text"].to_pylist()
    )
    content = b"".join(normalized_texts)
    offsets = _word_offsets(content)
    spans = map(slice, offsets[starts].data, offsets[starts + window].data)
    digests = map(xxhash.xxh3_128_digest, map(content.__getitem__, spans))
    return np.fromiter(digests, "S16", len(starts)).view(np.uint64).reshape(-1, 2)


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset of each word, followed by the text length."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def _find_duplicate_runs(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices, plus first-occurrence and duplicate masks in sorted order."""
    order = np.lexsort(fingerprints.T[::-1])
    sorted_fingerprints = fingerprints[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (sorted_fingerprints[1:] != sorted_fingerprints[:-1]).any(
        axis=1
    )
    return order, is_boundary[:-1], ~(is_boundary[:-1] & is_boundary[1:])


def _shard_ranges(sorted_hashes: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    shard_ids = ((sorted_hashes >> 32) * shards >> 32).view(np.int64)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
    return [
        (int(shard_ids[start]), slice(start, end))
        for start, end in pairwise([*offsets, None])
    ]


def _to_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
