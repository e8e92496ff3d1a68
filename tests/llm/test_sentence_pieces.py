from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shiftledger.llm import queries
from shiftledger.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from shiftledger.llm.sentence_pieces import (
    BacktrackingEncoder,
    with_decoded_text,
    with_piece_ids,
)
from shiftledger.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)

pieces = st.integers(0, len(REFERENCE_TOKENIZER) - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)
texts = st.text() | st.text(" ▁=-*.\nae", max_size=80) | st.lists(pieces).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return BacktrackingEncoder(Path(MODEL_PATH).read_bytes())


@given(text=texts)
@settings(max_examples=1500, deadline=None)
def test_piece_ids_match_reference_tokenizer(encoder, text):
    assert encoder.encode([text]).to_pylist() == [REFERENCE_TOKENIZER.encode(text)]


@given(batch=st.lists(texts, max_size=6))
@settings(max_examples=300, deadline=None)
def test_batch_encoding_respects_text_boundaries(encoder, batch):
    assert encoder.encode(batch).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in batch
    ]


def test_pretokenization_does_not_split_vocabulary_pieces(encoder):
    vocabulary = [
        REFERENCE_TOKENIZER.id_to_piece(i).replace("▁", " ")
        for i in range(len(REFERENCE_TOKENIZER))
    ]
    samples = [f"7{piece}, x{piece}.\n{piece}{piece}" for piece in vocabulary]
    assert encoder.encode(samples).to_pylist() == REFERENCE_TOKENIZER.encode(samples)


@pytest.mark.parametrize(
    "unit", [" ", "=", "a", "ab", "\n", "-", "0", "梦", "\U0010ffff"]
)
def test_merge_ties_in_repeated_text_match_reference_tokenizer(encoder, unit):
    runs = [
        unit * count + suffix for count in (*range(70), 5001) for suffix in ("", "x")
    ]
    assert encoder.encode(runs).to_pylist() == REFERENCE_TOKENIZER.encode(runs)


def test_encodes_and_decodes_edge_case_rows(spark):
    rows = [*edge_case_rows(0), (20, "<s> a▁b </s><0x41>")]
    encoded_df = with_piece_ids(
        with_conflicting_columns(make_docs_df(spark, rows)), MODEL_PATH
    )
    decoded_df = with_decoded_text(encoded_df, MODEL_PATH).select(
        "doc_id", "piece_ids", "decoded_text"
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        decoded_df,
        [(doc_id, ids, REFERENCE_TOKENIZER.decode(ids)) for doc_id, ids in expected],
    )


def test_null_ids_and_empty_table(spark):
    assert collect_tuples(
        with_decoded_text(
            create_df(spark, [(None,)], "piece_ids array<int>"), MODEL_PATH
        )
    ) == [(None, "")]
    assert collect_tuples(with_piece_ids(make_docs_df(spark, []), MODEL_PATH)) == []


def test_query_matches_reference_tokenizer(spark, medium_dir):
    docs = DOCUMENTS.read(spark, medium_dir).collect()
    encoded = [(row.doc_id, REFERENCE_TOKENIZER.encode(row.text)) for row in docs]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(queries.piece_round_trip(spark, medium_dir), expected)
