import bisect
import os
import random
import sys
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from catalogrec.llm import queries, settings
from catalogrec.llm.packing import assemble_sequences, pack_best_fit
from catalogrec.llm.tokens import _CachingEncoder, tokenize_into_pieces
from tests.llm.support import (
    documents,
    generate_random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\ttabs \r\n ",
    "it's we'll 'quoted' 1234 5,6",
    "no\u00a0break \u00a0 wide\u3000space \x1c sep \u2028 line \x85 next",
    "naïve café 日本語 🎵 a\u0301",
    "a <|endoftext|> b",
    generate_random_text(3000, seed=1),
]


def encode_with_eos(tokenizer, text):
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_df(spark, rows, "doc_id long, piece int, length long")


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_packed_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_encoding_with_remainder_first(spark, name):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], name))
    docs = add_conflicting_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "piece", "ids", "length"
    )
    pieces = sorted(
        tokenize_into_pieces(docs, tokenizer_path, capacity=16, end_id=2).collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        ids = np.frombuffer(b"".join(piece.ids for piece in doc_pieces), "<u4")
        assert ids.tolist() == encode_with_eos(tokenizer, text)
        assert [piece.piece for piece in doc_pieces] == list(range(len(doc_pieces)))
        assert [piece.start for piece in doc_pieces] == [
            0,
            *range(doc_pieces[0].length, len(ids), 16),
        ]
        assert 1 <= doc_pieces[0].length <= 16 and all(
            piece.length == 16 for piece in doc_pieces[1:]
        )


def test_per_word_encoding_matches_full_text_encoding():
    alphabet = [*"  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000aAs't.,!1é»日あ🎵", "ll", "the"]
    rng = random.Random(0)
    tokenizer_path = settings.get_tokenizer_path()
    encoder = _CachingEncoder(Path(tokenizer_path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for count in (1, 2, 20_000):
        texts = ["".join(rng.choices(alphabet, k=i % 12)) for i in range(count)]
        actual = encoder.encode([text.encode() for text in texts])
        expected = [encode_with_eos(tokenizer, text)[:-1] for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_word_cache_avoids_per_word_python_objects_and_reencoding():
    encoder = _CachingEncoder(Path(settings.get_tokenizer_path()).read_text("utf-8"))
    text = "".join(f" word{i}" for i in range(50_000)).encode()
    encoder.encode([b"a first text"])
    blocks_before = sys.getallocatedblocks()
    first_result = encoder.encode([text])
    assert sys.getallocatedblocks() - blocks_before < 5_000
    encoder.tokenizer = None
    assert encoder.encode([text]) == first_result


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 128),
        lambda rng: min(int(rng.lognormvariate(3.3, 0.7)) + 1, 128),
        lambda rng: rng.choice([1, 43, 43, 128]),
    ],
    ids=["even", "mostly short", "few lengths"],
)
def test_packing_efficiency_matches_sequential_best_fit(spark, draw):
    rng = random.Random(0)
    lengths = [draw(rng) for _ in range(3000)]
    rows = pack_best_fit(create_pieces_df(spark, lengths), 128).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert len(validate_packed_sequences(rows, 128)) <= 1.01 * count_best_fit_bins(
        lengths, 128
    )


def test_packing_uses_best_fit_bin_and_next_best_on_conflict(spark):
    rows = pack_best_fit(create_pieces_df(spark, [12, 14, 15, 17, 5, 5]), 20).collect()
    lengths = [
        [row.length for row in pieces]
        for pieces in validate_packed_sequences(rows, 20).values()
    ]
    assert sorted(lengths) == [[12], [14, 5], [15, 5], [17]]


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces = create_pieces_df(spark, [6, 4, 4] * 20)
    packings = [
        sorted(pack_best_fit(pieces.repartition(num_partitions), 10).collect())
        for num_partitions in (1, 7)
    ]
    assert packings[0] == packings[1]


def test_packs_duplicate_and_null_ids_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(1, 0, 4), (1, 0, 4), (None, None, 2), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces = create_df(spark, rows, "doc_id long, piece int, length long")
    conflicting_cols = ("_row", "row", "size", "rank")
    packed = pack_best_fit(
        add_conflicting_columns(pieces, *conflicting_cols, "sequence_id", "offset"), 10
    ).collect()
    assigned = [row for row in packed if row.sequence_id is not None]
    assert sorted(row.length for row in assigned) == [2, 4, 4] and len(packed) == len(
        rows
    )
    assert len(validate_packed_sequences(assigned, 10)) == 1
    assert {row[name] for row in packed for name in conflicting_cols} == {"clutter"}


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = documents(
        spark, [(1, "a b c d e f g h i j"), *[(2, "k l m n")] * 2, (None, "o p")]
    )
    packed = pack_best_fit(
        tokenize_into_pieces(docs, settings.get_tokenizer_path(), 8, 2), 8
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert [row.length for row in sequences.values()] == [8, 8, 8]
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.offset, piece.doc_id, piece.piece, piece.length) in sequence.parts


def test_packed_pieces_query_preserves_all_tokens(spark, small_folder):
    tokenizer = Tokenizer.from_file(settings.get_tokenizer_path())
    ids_by_doc = {
        row[0]: encode_with_eos(tokenizer, row[1])
        for row in read_table_rows(small_folder, "documents")
    }
    rows = queries.packed_pieces(spark, small_folder).collect()
    for row in rows:
        expected_ids = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    lengths = [row.length for row in rows]
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert (
        len(validate_packed_sequences(rows, 1024))
        <= count_best_fit_bins(lengths, 1024) + 1
    )
