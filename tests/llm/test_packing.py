"""Tests for Karmarkar-Karp partitioning and sequence packing."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.tokens import packing
from tallyhouse.llm.tokens.differencing import partition_balanced, pack_windows
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.plain import reference_token_ids
from tests.support import assert_rows, create_df

TOKENIZER = "byte_bpe_50k.json"


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that it has no gaps and fits the capacity."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_differencing_matches_textbook_partitions():
    # Greedily assigning the largest number to the smallest group would give 13 and 17.
    assert sorted(total for total, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(total for total, _ in partition_balanced([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


@pytest.mark.parametrize("count", [2, 3, 7])
def test_differencing_matches_list_based_reference(count):
    rng = Random(count)
    for length in range(1, 40):
        sizes = rng.sample(range(1, 10**9), length)
        partitions = [[0] * (count - 1) + [size] for size in sizes]
        while len(partitions) > 1:
            partitions.sort(key=lambda sums: sums[-1] - sums[0])
            partitions.append(
                sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
            )
        actual = sorted(total for total, _ in partition_balanced(sizes, count))
        assert actual == [total for total in partitions[0] if total]


def test_assemble_sequences_handles_extra_columns_and_empty_input(spark):
    schema = (
        "sequence_id bigint, offset bigint, length bigint, ids binary, n_tokens string"
    )
    pieces = create_df(
        spark, schema, [(0, 1, 2, b"bbbbcccc", "extra"), (0, 0, 1, b"aaaa", None)]
    )
    sequences = packing.assemble_sequences(pieces, pad_id=0, capacity=4)
    assert_rows(sequences, [(0, 3, [0, 1], b"aaaabbbbcccc" + bytes(4))])
    assert packing.assemble_sequences(pieces.limit(0), pad_id=0).collect() == []


def test_window_count_increases_on_overflow():
    assert len(pack_windows([8, 7, 6, 5, 4], capacity=16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], capacity=15)) == 3
    with pytest.raises(ValueError, match="no window"):
        pack_windows([8, 7, 6, 5, 4], capacity=7)


@given(st.lists(st.integers(1, 20)))
def test_windows_contain_each_piece_exactly_once(sizes):
    windows = pack_windows(sizes, capacity=20)
    assert sorted(index for window in windows for index in window) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[index] for index in window) <= 20 for window in windows)


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_POOL", 5)
    rows = make_edge_case_rows()
    pieces = packing.pack_documents(
        documents(spark, rows), TOKENIZER, 1, capacity=50
    ).collect()
    sequence_lengths(pieces, 50)

    def explode_tokens(doc_id: int | None, start: int, ids: bytes) -> list[tuple]:
        return [(doc_id, start + i // 4, ids[i : i + 4]) for i in range(0, len(ids), 4)]

    actual = Counter(
        token for p in pieces for token in explode_tokens(p.doc_id, p.start, p.ids)
    )
    encoded = (
        (doc_id, 0, reference_token_ids(TOKENIZER, text, 1)) for doc_id, text, _ in rows
    )
    assert actual == Counter(
        token for document in encoded for token in explode_tokens(*document)
    )
    assert_rows(
        packing.pack_documents(
            documents(spark, rows[::-1], 1), TOKENIZER, 1, capacity=50
        ),
        pieces,
    )


def test_remainders_are_split_only_to_reduce_padding(spark):
    docs = documents(spark, [(doc_id, " the" * 34, None) for doc_id in range(200)], 1)
    unsplit = packing.pack_documents(
        docs, TOKENIZER, 1, capacity=64, max_padding=1
    ).collect()
    assert sequence_lengths(unsplit, 64) == [35] * 200
    lengths = sequence_lengths(
        packing.pack_documents(docs, TOKENIZER, 1, capacity=64).collect(), 64
    )
    assert len(lengths) == 110


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*token_ids: int) -> bytes:
        return b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)

    rows = [
        (0, 2, 1, to_bytes(7)),
        (0, 0, 2, to_bytes(8, 9)),
        (1, 0, 4, to_bytes(1, 2, 3, 4)),
    ]
    pieces = create_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", rows
    )
    assert_rows(
        packing.assemble_sequences(pieces, pad_id=300, capacity=6),
        [
            (0, 3, [0, 2], to_bytes(8, 9, 7, 300, 300, 300)),
            (1, 4, [0], to_bytes(1, 2, 3, 4)),
        ],
    )


def test_pack_documents_handles_empty_input(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER, 1).isEmpty()


def test_job_packs_every_token_with_little_padding(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = reference_token_ids(TOKENIZER, row["text"], 1)
        offset = 0
        for piece in pieces_by_doc[row["doc_id"]]:
            expected_ids = ids[4 * offset : 4 * (offset + piece.length)]
            assert (piece.start, piece.ids_crc32) == (offset, crc32(expected_ids))
            assert 4 * piece.doc_tokens == len(ids)
            offset += piece.length
        assert 4 * offset == len(ids)
    lengths = sequence_lengths(pieces, 2048)
    assert sum(lengths) > 0.995 * 2048 * len(lengths)
    docs_with_split_remainder = {piece.doc_id for piece in pieces if piece.start % 2048}
    assert len(docs_with_split_remainder) < 0.1 * len(pieces_by_doc)
