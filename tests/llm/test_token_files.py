"""Test per-word encoding and token files against the `tokenizers` library on unsplit texts."""

import json
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.errors import InputError
from tallyhouse.llm import queries
from tallyhouse.llm.tokens import files, planes, units
from tallyhouse.llm.tokens.vocabulary import DocumentEncoder, read_tokenizer_file
from tests.llm.corpora import documents, make_long_text, make_edge_case_rows
from tests.llm.plain import reference_token_ids
from tests.support import assert_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\t\x1c\x85  ́.,!'sAé7Σ日", " ", "  ", "the", "'ll", "<|endoftext|>"]
FRAGMENTS += [" Word", " İs", " ΟΣ", "<|EndOfText|>", "J\N{COMBINING CARON}"]


@cache
def encoder(name: str) -> DocumentEncoder:
    return DocumentEncoder(read_tokenizer_file(name).decode(), end_id=2)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4
    )
)
def test_splitting_into_words_preserves_token_ids(name, texts):
    actual = encoder(name)(pa.array(texts, pa.string()))
    assert [ids.tobytes() for ids in actual] == [
        reference_token_ids(name, text, 2) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_batch_encoded_tokens_map_back_to_their_words(name):
    # When lowercased, the dotted capital I splits its word into three parts.
    texts = [make_long_text(2_000), " zuv İstanbul qoph"]
    actual = DocumentEncoder(read_tokenizer_file(name).decode(), 2)(pa.array(texts))
    assert [ids.tobytes() for ids in actual] == [
        reference_token_ids(name, text, 2) for text in texts
    ]


def test_tokenizer_with_cross_word_normalizer_gets_unsplit_texts():
    config = json.loads(read_tokenizer_file(BYTE_BPE))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    actual = DocumentEncoder(json.dumps(config), 2)(pa.array(["a b, a b"]))
    assert actual[0].tolist() == [
        *Tokenizer.from_str(json.dumps(config)).encode("c, c").ids,
        2,
    ]


@pytest.mark.parametrize(
    "setting, value, encoded",
    [
        ("MAX_REMEMBERED_BYTES", 55, [b"abc", b"d", b"c"]),
        ("_SLOTS", 1, [b"abc", b"abd", b"abc"]),
    ],
)
def test_unit_cache_is_bounded_and_handles_collisions(
    monkeypatch, setting, value, encoded
):
    monkeypatch.setattr(units, setting, value)
    cache_misses = []

    def encode(uncached: pa.Array) -> pa.Array:
        cache_misses.append(b"".join(uncached.to_pylist()))
        return pa.array(
            [unit.ljust(4, b"\0") for unit in uncached.to_pylist()], pa.binary()
        )

    char_encoder = units.UnitEncoder(
        lambda data: np.full(len(data) - 1, units.BETWEEN), encode
    )
    for text in ("abcab", "abd", "abc"):
        assert char_encoder(pa.array([text]))[0].tolist() == list(text.encode())
    assert cache_misses == encoded


@pytest.mark.parametrize("plane_bits", planes.PLANE_BITS)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_plane_compression_round_trips(plane_bits, ids):
    frames = planes.compress(np.array(ids, "<u4"), plane_bits)
    assert planes.decompress(frames, len(ids), plane_bits).tolist() == ids


def test_decompress_detects_corrupted_plane():
    (frame,) = planes.compress(np.arange(200, dtype="<u4"), 8)
    # Flip one bit to simulate corruption.
    corrupted = frame[:50] + bytes([frame[50] ^ 1]) + frame[51:]
    with pytest.raises(zstandard.ZstdError):
        planes.decompress([corrupted], 200, 8)


@pytest.mark.parametrize("plane_bits, block_ids", [(8, 4096), (1, 251)])
def test_edge_cases_round_trip_across_shards(
    spark, as_if_large, tmp_path, plane_bits, block_ids
):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "tokens")
    files.write_token_files(
        documents(spark, rows), output_dir, WORD_BPE, 2, block_ids, plane_bits
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    encoded = [reference_token_ids(WORD_BPE, text, 2) for _, text, _ in rows]
    starts = accumulate((len(ids) // 4 for ids in encoded), initial=0)
    expected = [
        (row[0], start, len(ids) // 4, ids)
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert_rows(files.read_documents(spark, output_dir), expected)

    stream = b"".join(encoded)
    range_chunks = sorted(files.read_range(spark, output_dir, 300, 9000).collect())
    assert b"".join(chunk.ids for chunk in range_chunks) == stream[4 * 300 : 4 * 9000]

    index = sorted(files.read_chunk_index(spark, output_dir).collect())
    shards = {entry.shard for entry in index}
    assert len(shards) > 1 and sum(entry.n_ids != block_ids for entry in index) <= len(
        shards
    )
    entry = index[len(index) // 2]
    frames = pq.read_table(f"{output_dir}/chunks/{entry.file}")["planes"][
        entry.row
    ].as_py()
    ids_without_spark = planes.decompress(frames, entry.n_ids, plane_bits).tobytes()
    assert (
        ids_without_spark == stream[4 * entry.start : 4 * (entry.start + entry.n_ids)]
    )


def test_handles_empty_stream_and_rejects_incomplete_output_and_overwrite(
    spark, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    with pytest.raises(InputError, match="no complete"):
        files.read_documents(spark, output_dir)
    files.write_token_files(documents(spark, []), output_dir, WORD_BPE, 2)
    assert files.read_documents(spark, output_dir).isEmpty()
    assert files.read_range(spark, output_dir, 0, 10).isEmpty()
    with pytest.raises(AnalysisException, match="exists"):
        files.write_token_files(documents(spark, []), output_dir, WORD_BPE, 2)


def test_job_reports_every_document(spark, data_dir):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = reference_token_ids(WORD_BPE, row["text"], 2)
        expected.append((row["doc_id"], start, len(ids) // 4, crc32(ids)))
        start += len(ids) // 4
    assert_rows(queries.token_files(spark, data_dir), expected)
