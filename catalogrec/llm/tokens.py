"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import string
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from catalogrec.llm.arrays import split_batches
from catalogrec.llm.corpus import valid_utf8_text
from catalogrec.schemas import BINARY, INT, LONG, build_schema

PIECES_SCHEMA = build_schema(
    doc_id=LONG, piece=INT, start=LONG, length=LONG, ids=BINARY
)
TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte classes. Bytes that can start a multi-byte whitespace character are classified as UNSURE.
UNSURE, BLANK, VISIBLE, LETTER, MARK = range(5)
BYTE_KINDS = np.full(256, UNSURE, np.uint8)
BYTE_KINDS[list(string.whitespace.encode())] = BLANK
BYTE_KINDS[[*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = VISIBLE
BYTE_KINDS[list(string.ascii_letters.encode())] = LETTER
BYTE_KINDS[list(string.punctuation.encode())] = MARK

MAX_CACHED_WORDS = 700_000
WORDS_PER_CALL = 256
WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` ids.

    The first piece holds the remainder and all later pieces are full. Each row has ``doc_id``, a
    zero-based ``piece`` index, its ``start`` offset in the document, its ``length``, and its
    ``ids`` packed as little-endian uint32. ``tokenizer_path`` points to a local ``tokenizers``
    file, which is broadcast to the executors.

    Null or empty text produces one piece containing only the end id. Special tokens in the input
    are encoded as ordinary text. Duplicate rows and rows with null ids are tokenized normally.
    Extra columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    schema = to_arrow_schema(PIECES_SCHEMA)
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or _CachingEncoder(tokenizer_json.value)
            encoded = encoder.encode(batch["text"].cast(pa.binary()).to_pylist())
            pieces = [
                {"doc_id": doc_id, **piece}
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded)
                for piece in _split_into_pieces(ids + eos_bytes, capacity)
            ]
            yield pa.RecordBatch.from_pylist(pieces, schema)

    return docs.select(col("doc_id").cast(LONG), valid_utf8_text()).mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def _split_into_pieces(ids: bytes, capacity: int) -> Iterator[dict]:
    n_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
    ends = range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)
    for piece, (start, end) in enumerate(pairwise([0, *ends])):
        token_ids = ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        yield {"piece": piece, "start": start, "length": end - start, "ids": token_ids}


class _CachingEncoder:
    """Encoder that caches token ids per word when the tokenizer encodes words independently."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known = WORD_CACHE_SCHEMA.empty_table()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_words:
            return [self._ids(text).tobytes() for text in texts]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known = WORD_CACHE_SCHEMA.empty_table()
        content = b"".join(texts)
        text_ends = np.cumsum([0, *map(len, texts)])
        boundaries = _find_word_boundaries(content, text_ends)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of_words(words.dictionary.cast(pa.binary())).take(words.indices)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, text_ends), ids
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, encoding and storing any cache misses."""
        indices = pc.index_in(self.known["word"], words)
        cached_ids = self.known["ids"].filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        has_space = _has_leading_space(words)
        is_miss[hits] = False
        batched = np.flatnonzero(is_miss & has_space)
        unbatched = np.flatnonzero(is_miss & ~has_space)
        unbatched_ids = [
            self._ids(word).tobytes() for word in words.take(unbatched).to_pylist()
        ]
        new_ids = pa.concat_arrays(
            [self._in_runs(words.take(batched)), pa.array(unbatched_ids, "binary")]
        )
        misses = np.append(batched, unbatched)
        new_entries = pa.table([words.take(misses), new_ids], schema=WORD_CACHE_SCHEMA)
        self.known = pa.concat_tables([self.known, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        return ids.take(np.argsort(np.append(hits, misses)))

    def _in_runs(self, words: pa.Array) -> pa.Array:
        """Encode whitespace-prefixed words in concatenated batches and split ids by byte offset."""
        content, offsets = _concat_words(words)
        batch_ranges = pairwise([*offsets[:-1:WORDS_PER_CALL], len(content)])
        encoded_batches = [self._ids(content[start:end]) for start, end in batch_ranges]
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *encoded_batches])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, "right")
        id_offsets = pa.py_buffer((ends * TOKEN_ID_DTYPE.itemsize).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, id_offsets, pa.py_buffer(ids)]
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _concat_words(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated words and their byte offsets."""
    content = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"")[
        0
    ].as_py()
    return content, np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))


def _has_leading_space(words: pa.Array) -> np.ndarray:
    """Return a mask of words that start with one whitespace byte and a visible character."""
    content, offsets = _concat_words(words)
    padded = np.frombuffer(content + b" ", np.uint8)
    starts = offsets[:-1]
    first_kind = BYTE_KINDS[padded[starts]]
    second_kind = BYTE_KINDS[padded[starts + 1]]
    return (first_kind == BLANK) & (second_kind >= VISIBLE) & (np.diff(offsets) > 1)


def _find_word_boundaries(content: bytes, text_ends: np.ndarray) -> np.ndarray:
    """Return the offsets where a byte-level tokenizer always splits, regardless of context.

    These are text boundaries, the last whitespace byte before a visible character, and punctuation
    that follows a letter.
    """
    kinds = BYTE_KINDS[np.frombuffer(content, np.uint8)]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (kinds[:-1] == BLANK) & (kinds[1:] >= VISIBLE)
    is_boundary[1:-1] |= (kinds[:-1] == LETTER) & (kinds[1:] == MARK)
    is_boundary[text_ends - 1] = False
    is_boundary[text_ends] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
