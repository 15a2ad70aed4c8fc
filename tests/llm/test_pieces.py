"""Test encoding and decoding against SentencePiece, with built-in verification disabled."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.llm.tokens import agenda, pieces
from tallyhouse.llm.tokens.vocabulary import read_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    make_edge_case_rows,
)
from tests.support import assert_rows, create_df

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer_file(MODEL))


@pytest.fixture(scope="module")
def unchecked() -> pieces.PieceModel:
    return pieces.PieceModel(read_tokenizer_file(MODEL), verify=False)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("tehain  ▁.=\n", max_size=120), max_size=4))
def test_encode_matches_sentencepiece(library, unchecked, texts):
    actual = unchecked.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [library.encode(text) for text in texts]


def test_heap_only_merging_matches_sentencepiece(library, monkeypatch):
    monkeypatch.setattr(agenda, "MAX_SCANNED_SYMBOLS", 0)
    texts = [*filter(None, EDGE_CASE_TEXTS), make_long_text(2000)]
    actual = pieces.PieceModel(read_tokenizer_file(MODEL), verify=False).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in actual] == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 270) | st.integers(0, 2) | st.integers(0, 31_999)))
)
def test_decode_matches_sentencepiece(library, unchecked, rows):
    actual = unchecked.decode(
        RaggedArray.of_lists(pa.array(rows, pa.list_(pa.int32())))
    )
    assert actual.to_pylist() == [library.decode(ids) if ids else "" for ids in rows]


def test_verification_detects_wrong_merge_order(monkeypatch):
    monkeypatch.setattr(
        pieces, "PairMerger", lambda ids, scores: agenda.PairMerger(ids, -scores)
    )
    with pytest.raises(pieces.EncodingMismatchError):
        pieces.PieceModel(read_tokenizer_file(MODEL)).encode(
            pa.array([make_long_text(50)])
        )


def test_encode_handles_edge_cases_and_empty_input(spark, library):
    actual = pieces.encode_pieces(
        documents(spark, make_edge_case_rows()), MODEL, round_trip=True
    )
    encoded = [
        (doc_id, library.encode(text or ""))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, ids, library.decode(ids) if ids else "", "extra")
        for doc_id, ids in encoded
    ]
    assert_rows(actual.select("doc_id", "ids", "decoded", "score"), expected)
    assert pieces.encode_pieces(documents(spark, []), MODEL).collect() == []


def test_invalid_ids_decode_as_unknown_token(spark, library):
    df = create_df(spark, "ids array<bigint>", [(None,), ([264, None, -1, 2**40],)])
    actual = pieces.decode_pieces(df, MODEL).select("decoded")
    assert_rows(actual, [("",), (library.decode([264, 0, 0, 0]),)])


def test_job_computes_digests_for_every_document(spark, data_dir, library):
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"] or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert_rows(queries.piece_round_trip(spark, data_dir), expected)


def test_decode_overwrites_conflicting_column_and_handles_empty_input(spark):
    df = create_df(
        spark, "ids array<int>, decoded int, text string", [([], 7, "kept")] * 2
    )
    assert_rows(pieces.decode_pieces(df, MODEL), [([], "", "kept")] * 2)
    assert pieces.decode_pieces(df.limit(0), MODEL).collect() == []
