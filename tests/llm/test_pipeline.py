import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from catalogrec.llm import settings
from catalogrec.llm.corpus import TABLE_SCHEMAS, read_corpus_table
from catalogrec.storage.scratch import materialize
from tests.llm.support import (
    generate_random_text,
    read_table_rows,
    add_conflicting_columns,
    write_corpus,
)

ITEM = generate_random_text(20, seed="item")
STORY = generate_random_text(100, seed="story")
# Synthetic IP address.
IP_ADDRESS = "203.0.113.7"
TEXTS = {
    1: STORY,
    2: f"{STORY} again",
    3: f"{generate_random_text(40, seed=3)} {ITEM}",
    4: f"{generate_random_text(40, seed=4)} {IP_ADDRESS}",
    5: "12 34 !!",
    6: None,
    7: generate_random_text(900, seed=7),
}


def make_document_row(doc_id, text):
    return doc_id, text, "xx", "web", None if text is None else len(text)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [make_document_row(*row) for row in TEXTS.items()]
    folder = write_corpus(tmp_path, documents=rows, benchmark=[(1, ITEM)])
    output = tmp_path / "out"
    pieces = sorted(corpus_pipeline.run(spark, folder, str(output)).collect())
    stage_outputs = [
        sorted(read_table_rows(output, name)) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_ids_by_stage = [[row[0] for row in stage_rows] for stage_rows in stage_outputs]
    assert doc_ids_by_stage == [[1, 2, 3, 4, 7], [1, 3, 4, 7], [1, 4, 7], [1, 4, 7]]
    assert [row == rows[row[0] - 1] for row in stage_outputs[-1]] == [True, False, True]

    tokenizer = Tokenizer.from_file(settings.get_tokenizer_path())
    for doc_id, text, *_, n_chars in stage_outputs[-1]:
        token_bytes = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        *ids, eos_id = np.frombuffer(token_bytes, "<u4").tolist()
        assert (tokenizer.decode(ids), eos_id, n_chars) == (text, 2, len(text))
        assert IP_ADDRESS not in text

    part_files = set(output.glob("*/part-*"))
    assert sorted(corpus_pipeline.run(spark, folder, str(output)).collect()) == pieces
    assert set(output.glob("*/part-*")) == part_files


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("language_id", 3),
        ("near_dedup", 4),
        ("decontamination", 5),
        ("pii", 5),
        ("packing", 5),
    ],
)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, tmp_path, name, count):
    rows = [
        *[make_document_row(1, "a b")] * 2,
        make_document_row(None, "b a"),
        make_document_row(2, ""),
        [None] * 5,
    ]
    folder = write_corpus(tmp_path, documents=rows, benchmark=[(1, ITEM)])
    conflicting_cols = (
        "row",
        "key",
        "score",
        "kept",
        "replaced",
        "length",
        "ids",
        "a.b",
    )
    docs = add_conflicting_columns(
        read_corpus_table(spark, folder, "documents"), *conflicting_cols
    )
    result = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, folder))
    assert result.count() == count
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert set(
            result.drop(*TABLE_SCHEMAS["documents"].names).distinct().first()
        ) == {"clutter"}


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
