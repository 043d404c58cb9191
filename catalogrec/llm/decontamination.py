"""Detect benchmark contamination, including variants with different numbers, names or units.

Documents and benchmark items are split into sliding token windows, in verbatim and template form,
and joined on the window hash. A size-bounded Bloom filter discards nearly all corpus windows before
they are emitted as rows, so document text is never shuffled and the benchmark can be any size.
Matches for each document-item pair are then checked for slot consistency and coverage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    xxhash64,
)

from catalogrec.llm.arrays import map_groups, split_batches
from catalogrec.llm.bloom import BIT_NUMBER_WIDTH, BLOCK_SHIFT, BloomFilter
from catalogrec.llm.corpus import document_key, unique_column_name, valid_utf8_text
from catalogrec.llm.templates import (
    SLOT_KINDS,
    TEMPLATE,
    VERBATIM,
    OverlapSettings,
    Tokens,
    weigh_matches,
)
from catalogrec.operators.joins import broadcast_if_small, lookup_join, semi_join
from catalogrec.schemas import BOOLEAN, DOUBLE, LONG, LONG_ARRAY, build_schema
from catalogrec.storage.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

WINDOW = {
    "hash": LONG,
    "position": LONG,
    "slots": LONG_ARRAY,
    "slot_places": LONG_ARRAY,
}
ITEM_WINDOWS = build_schema(
    item=LONG, item_id=LONG, form=LONG, width=LONG, item_tokens=LONG, **WINDOW
)
FINDING = {
    "item_id": LONG,
    "coverage": DOUBLE,
    "verbatim": BOOLEAN,
    "longest_run": LONG,
}

# Keep the Bloom filter sparse, for a false positive rate of about 1 in 100,000.
WINDOWS_PER_BLOCK = 0.5
# Windows shared by more items than this are boilerplate, like "which of the following is the best".
STOCK_PHRASE_ITEMS = 8


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and match details for each input row.

    ``item_ids`` lists the matched items, ``coverage`` is the highest matched fraction of any item,
    and ``reparameterized`` flags a match with substituted values. Matching ignores case,
    punctuation and whitespace, and scans the full text.

    Items shorter than a window must match in full; null items and those with fewer than
    ``min_literals`` tokens never match. Items with identical text are deduplicated to the smallest
    ID. Null or empty documents are clean. Duplicate rows and null IDs each get their own result,
    extra columns are ignored, and either input may be empty. Strip any long shared instruction from
    the items first, or a document containing that instruction will match all of them.
    """
    doc_matches_df = (
        _find_benchmark_matches(docs_df, benchmark, overlap)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or(~col("verbatim")).alias("reparameterized"),
        )
    )
    return (
        docs_df.select(document_key().alias("key"))
        .join(doc_matches_df, "key", "left")
        .select(
            "key.doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            coalesce("reparameterized", lit(False)).alias("reparameterized"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    key_col = unique_column_name(docs_df, "_key")
    contaminated_df = (
        _find_benchmark_matches(docs_df, benchmark, overlap)
        .select(col("key").alias(key_col))
        .distinct()
    )
    keyed_df = docs_df.withColumn(key_col, document_key())
    return keyed_df.join(
        broadcast_if_small(*materialize_with_count(contaminated_df)),
        key_col,
        "left_anti",
    ).drop(key_col)


def _find_benchmark_matches(
    docs_df: DataFrame, benchmark: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Return one row per document ``key`` and matched benchmark item."""
    items_df = (
        benchmark.groupBy(valid_utf8_text())
        .agg(F.min("item_id").cast(LONG).alias("item_id"))
        .withColumn("item", xxhash64("text"))
    )
    item_windows_df, (window_count, widths) = materialize_with_metrics(
        items_df.mapInArrow(partial(_iter_benchmark_windows, overlap), ITEM_WINDOWS),
        F.count("*"),
        collect_set("width"),
    )
    bloom = BloomFilter.of(
        item_windows_df.select("hash"), window_count, WINDOWS_PER_BLOCK
    )
    broadcast_bitset = docs_df.sparkSession.sparkContext.broadcast(
        _to_dense_bitset(bloom)
    )

    texts_df = docs_df.select(document_key().alias("key"), valid_utf8_text())
    key_type = texts_df.schema["key"].dataType
    candidate_windows_df = texts_df.mapInArrow(
        lambda batches: _iter_candidate_windows(
            overlap, widths, broadcast_bitset.value, batches
        ),
        build_schema(key=key_type, **WINDOW),
    ).selectExpr("key", "hash", "position AS text_position", "slots AS text_slots")
    matches_df = _matches(
        candidate_windows_df.distinct(), item_windows_df, window_count, overlap
    )
    return map_groups(
        matches_df.withColumn("shift", expr("text_position - position")).drop("hash"),
        ["key", "item"],
        partial(weigh_matches, overlap),
        build_schema(key=key_type, **FINDING),
    )


def _matches(
    seen: DataFrame, known: DataFrame, count: int, overlap: OverlapSettings
) -> DataFrame:
    """Join document windows (``seen``) to benchmark windows (``known``) on their hash.

    To limit join fan-out, boilerplate too short to count as contamination on its own is joined only
    for document-item pairs that already match on another window.
    """
    frequent_hashes_df = (
        known.groupBy("hash").count().filter(col("count") > STOCK_PHRASE_ITEMS)
    )
    token_positions = collect_list(expr("sequence(position, position + width - 1)"))
    covered_token_count = size(array_distinct(flatten(token_positions)))
    deferred_df, deferred_count = materialize_with_count(
        semi_join(known, frequent_hashes_df, "hash")
        .groupBy("item", "form", "item_tokens")
        .agg(
            covered_token_count.alias("covered"),
            collect_list("position").alias("positions"),
        )
        .filter(
            f"covered < least({overlap.min_run}, {overlap.min_coverage}D * item_tokens)"
        )
        .select("item", "form", explode("positions").alias("position"))
    )
    if not deferred_count:
        return lookup_join(seen, broadcast_if_small(known, count), "hash")
    seen = materialize(seen)
    selective_df = known.join(deferred_df, deferred_df.columns, "left_anti")
    direct_matches_df = materialize(
        lookup_join(seen, broadcast_if_small(selective_df, count), "hash")
    )
    boilerplate_df = broadcast_if_small(
        known.join(deferred_df, deferred_df.columns), deferred_count
    )
    probe_df = lookup_join(
        direct_matches_df.select("key", "item").distinct(), boilerplate_df, "item"
    )
    return direct_matches_df.unionByName(probe_df.join(seen, ["key", "hash"]))


def _iter_benchmark_windows(
    overlap: OverlapSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        all_tokens = Tokens.of(batch["text"])
        for form in SLOT_KINDS:
            tokens = all_tokens.in_form(form)
            item_lengths = np.bincount(tokens.owners)[tokens.owners]
            widths = np.minimum(item_lengths, overlap.window)
            for width in np.unique(widths).tolist():
                hashes = tokens.window_hashes(form, width)
                candidate_starts = np.flatnonzero(widths[: len(hashes)] == width)
                starts, window_fields = tokens.describe(
                    candidate_starts, width, overlap.min_literals
                )
                yield pa.record_batch(
                    {
                        "item": batch["item"].take(tokens.owners[starts]),
                        "item_id": batch["item_id"].take(tokens.owners[starts]),
                        "form": np.full(len(starts), form),
                        "width": widths[starts],
                        "item_tokens": item_lengths[starts],
                        "hash": hashes[starts].view(np.int64),
                        **window_fields,
                    }
                )


def _iter_candidate_windows(
    overlap: OverlapSettings,
    widths: list[int],
    bitset: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of corpus windows that pass the Bloom filter."""
    for batch in split_batches(batches):
        all_tokens = Tokens.of(batch["text"])
        for form in (VERBATIM, TEMPLATE):
            tokens = all_tokens.in_form(form)
            for width in widths:
                hashes = tokens.window_hashes(form, width)
                candidate_starts = _probe_bloom_filter(bitset, hashes)
                starts, window_fields = tokens.describe(
                    candidate_starts, width, overlap.min_literals
                )
                doc_keys = batch["key"].take(tokens.owners[starts])
                candidate_hashes = hashes[starts].view(np.int64)
                yield pa.record_batch(
                    {"key": doc_keys, "hash": candidate_hashes, **window_fields}
                )


def _to_dense_bitset(bloom: BloomFilter) -> np.ndarray:
    block_indices, blocks = (
        column.to_numpy() for column in bloom.blocks.toArrow().columns
    )
    bitset = np.zeros(bloom.size, np.int64)
    bitset[block_indices] = blocks
    return bitset.view(np.uint64)


def _probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that may be in the filter, testing one bit at a time."""
    blocks = bitset[(hashes >> BLOCK_SHIFT).astype(np.uint32) % len(bitset)]
    indices = np.flatnonzero(blocks)
    for shift in range(0, BLOCK_SHIFT, BIT_NUMBER_WIDTH):
        indices = indices[blocks[indices] >> (hashes[indices] >> shift & 63) & 1 == 1]
    return indices
