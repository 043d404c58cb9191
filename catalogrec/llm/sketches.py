"""Bottom-k sketches of word shingles, and the pairwise comparisons each task runs within a tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from catalogrec.llm.arrays import hash_windows, hash_words, split_batches


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``percent``. A sketch retains the ``sketch_size`` smallest hashes of a set. ``miss_rate`` bounds
    the false negative rate for pairs at the threshold; the rate drops sharply above it. Each task
    compares blocks of about ``block_shingles`` shingles. Block size does not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")
        if self.least_shared(self.sketch_size) == 0:
            raise ValueError(
                "the sketch is too small for this similarity and miss rate"
            )

    def least_shared(self, sample_size: int) -> int:
        """Return the minimum overlap a candidate pair of sets needs in a sample of their union."""
        threshold = self.percent / 100
        binomial_probs = (
            math.comb(sample_size, k)
            * threshold**k
            * (1 - threshold) ** (sample_size - k)
            for k in range(sample_size + 1)
        )
        # Split the miss rate across all possible sample sizes (union bound).
        max_tail_prob = self.miss_rate / (self.sketch_size + 1)
        return sum(
            tail_prob <= max_tail_prob for tail_prob in accumulate(binomial_probs)
        )


def sketch_texts(
    settings: NearDuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the size, 128-bit fingerprint and sketch of its shingle set."""
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        shingle_sets = [_hash_shingles(text, settings.shingle_words) for text in texts]
        sketches = [hashes[: settings.sketch_size] for hashes in shingle_sets]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            }
        )


def hash_all_shingles(
    settings: NearDuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` of each ``node`` with the hashes of its full shingle set."""
    for batch in split_batches(batches):
        shingle_sets = (
            _hash_shingles(text.as_py(), settings.shingle_words)
            for text in batch["text"]
        )
        shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
        yield pa.record_batch({"node": batch["node"], "shingles": shingles})


def plausible_partners(
    settings: NearDuplicateSettings, least_shared: np.ndarray, tile: list[dict]
) -> Iterator[dict]:
    """Return the records in a tile that need verification, each with its candidate ``partners``.

    Two sketches contain every hash of both sets up to the smaller of their maximum values. This
    union sketch is a random sample of the union, so its overlap estimates the similarity. A pair is
    skipped if it is already connected, or if it co-occurred in one of its ``earlier`` lists.
    """
    nodes, components, sizes, blocks = (
        np.array([record[name] for record in tile])
        for name in ("node", "component", "n_shingles", "block")
    )
    sketches, earlier = (
        _RankEncodedSets([record[name] for record in tile])
        for name in ("sketch", "earlier")
    )
    rank_cutoffs = np.where(
        sizes > settings.sketch_size, sketches.codes[:, -1], sketches.blank - 1
    )
    col_indices = np.flatnonzero(blocks == tile[0]["column_block"])
    partners: dict[int, list[int]] = {}
    for i in np.flatnonzero(blocks == tile[0]["row_block"]).tolist():
        candidates = (
            col_indices[col_indices > i]
            if blocks[i] == tile[0]["column_block"]
            else col_indices
        )
        candidates = candidates[components[candidates] != components[i]]
        min_sizes = np.minimum(sizes[i], sizes[candidates])
        candidates = candidates[
            100 * min_sizes
            >= settings.percent * np.maximum(sizes[i], sizes[candidates])
        ]
        candidates = candidates[earlier.shared(i, candidates) == 0]
        if not len(candidates):
            continue
        overlap = sketches.shared(i, candidates)
        n_within_cutoff = np.searchsorted(
            sketches.codes[i], rank_cutoffs[candidates], "right"
        )
        sample_sizes = (
            n_within_cutoff
            + (sketches.codes[candidates] <= rank_cutoffs[i]).sum(axis=1)
            - overlap
        )
        sym_diff_bound = (sizes[i] + sizes[candidates]) * (100 - settings.percent)
        within_bound = (sample_sizes - overlap) * (
            100 + settings.percent
        ) <= sym_diff_bound
        if matches := candidates[
            within_bound & (overlap >= least_shared[sample_sizes])
        ].tolist():
            partners |= {j: [] for j in matches if j not in partners}
            partners[i] = nodes[matches].tolist()
    return (
        tile[index] | {"partners": partner_nodes}
        for index, partner_nodes in partners.items()
    )


def confirmed_links(
    settings: NearDuplicateSettings, tile: list[dict]
) -> Iterator[dict]:
    """Verify candidate pairs by exact Jaccard similarity and yield edges between components.

    Pairs that are already connected are skipped, so a tile yields fewer edges than it has records.
    """
    shingle_to_id: dict[bytes, int] = {}
    shingle_sets = {
        record["node"]: np.array(
            [
                shingle_to_id.setdefault(shingle, len(shingle_to_id))
                for shingle in _extract_shingles(record["text"], settings.shingle_words)
            ]
        )
        for record in tile
    }
    components = {record["node"]: record["component"] for record in tile}
    parents = {component: component for component in components.values()}
    mask = np.zeros(len(shingle_to_id), bool)
    for record in tile:
        shingle_ids = shingle_sets[record["node"]]
        mask[shingle_ids] = True
        for partner in record["partners"]:
            root = _find_root(parents, record["component"])
            partner_root = _find_root(parents, components[partner])
            if root == partner_root:
                continue
            overlap = np.count_nonzero(mask[shingle_sets[partner]])
            if 100 * overlap >= settings.percent * (
                len(shingle_ids) + len(shingle_sets[partner]) - overlap
            ):
                parents[partner_root] = root
                yield {"one": root, "other": partner_root}
        mask[shingle_ids] = False


class _RankEncodedSets:
    """Short sorted lists encoded as a matrix of value ranks, padded with ``blank``."""

    def __init__(self, sorted_lists: list[list[int]]) -> None:
        lengths = np.array([len(values) for values in sorted_lists])
        flat_values = np.array(
            [value for values in sorted_lists for value in values], np.int64
        )
        unique_values, ranks = np.unique(flat_values, return_inverse=True)
        self.blank = len(unique_values)
        self.codes = np.full((len(sorted_lists), lengths.max()), self.blank)
        self.codes[np.arange(lengths.max()) < lengths[:, None]] = ranks

    def shared(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        mask = np.zeros(self.blank + 1, bool)
        mask[self.codes[index]] = True
        mask[self.blank] = False
        return mask[self.codes[other_indices]].sum(axis=1)


def _hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. Lowercasing and splitting are ASCII-only."""
    word_hashes = hash_words(text.lower().split())
    hashes = np.sort(
        hash_windows(word_hashes, min(shingle_size, len(word_hashes)) or 1).view(
            np.int64
        )
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _extract_shingles(text: bytes, shingle_size: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
        )
    )


def _find_root(parents: dict[int, int], node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node
