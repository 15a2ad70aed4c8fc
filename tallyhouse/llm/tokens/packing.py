"""Pack documents into fixed-capacity training sequences.

Each document is split into full sequences and a remainder. These pieces are hash-partitioned into
pools of bounded size, and each pool's remainders are bin-packed into as few windows as
`differencing` can find. If that leaves too much padding, the least-filled windows are split up to
fill the free space in the others; all other remainders stay intact.
"""

from functools import partial
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    rpad,
    sort_array,
    when,
)

from tallyhouse.llm.common.batches import (
    Batches,
    hash_bucket,
    map_batches,
    map_buckets,
    slices,
    text_or_empty,
)
from tallyhouse.llm.common.ragged import RaggedArray, concat_ranges
from tallyhouse.llm.tokens.differencing import pack_windows
from tallyhouse.llm.tokens.units import ID_BYTES, ID_DTYPE
from tallyhouse.llm.tokens.vocabulary import broadcast_encoder

DOCUMENTS_PER_POOL = 4096
TEXT_BYTES_PER_POOL = 4 * 2**20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class _PieceSlice(NamedTuple):
    """A slice of `length` token ids from a pool's `row`, starting at offset `skipped`."""

    row: int
    skipped: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.0025,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are `doc_id`, `start`, `length`, `doc_tokens`, `ids`, `sequence_id` and `offset`.

    Each text is encoded in full and followed by `end_id`, and every token is in exactly one piece.
    A sequence's pieces are contiguous from offset 0. Sequence ids are unique but not consecutive.
    A pool may exceed its minimum sequence count by the fraction `max_padding` before remainders
    are split.

    A null or empty text produces only `end_id`. Rows with null or duplicate keys are packed
    normally. Other columns are ignored, and empty input produces no rows. The result does not
    depend on how the input is partitioned or ordered.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "the capacity must be positive, and the padding must not be negative"
        )
    texts = docs.select(
        col(key).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    num_docs, num_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    num_pools = max(
        1,
        ceil(num_docs / DOCUMENTS_PER_POOL),
        ceil((num_bytes or 0) / TEXT_BYTES_PER_POOL),
    )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)
    pieces = map_batches(
        texts, partial(_pieces, encoder=encoder, capacity=capacity), _PIECE_SCHEMA
    )
    bucketed = pieces.withColumn(
        "bucket", hash_bucket(num_pools, "doc_id", "start", "ids")
    )
    pack_pool = partial(
        _pack_pool, pools=num_pools, capacity=capacity, max_padding=max_padding
    )
    return map_buckets(
        bucketed,
        num_pools,
        pack_pool,
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to `pack_documents` output and put the large `ids` column last."""
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *position_cols, "ids"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Group `pack_documents` output by `sequence_id` into `n_tokens`, piece `offsets` and `ids`.

    Sequences are padded to `capacity` unless their length is a power of two. Every piece is
    included, regardless of its key or text. Other columns are ignored, and empty input produces
    no rows.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_len = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.withColumn(
        "ids", rpad("ids", (padded_len * ID_BYTES).cast("int"), padding)
    )


def _pieces(batches: Batches, encoder: Broadcast, capacity: int) -> Batches:
    """Tokenize each document and split it into full-capacity pieces and a remainder."""
    for batch in slices(batches, "text"):
        ids = encoder.value(batch["text"])
        counts = -(-ids.lengths // capacity)
        doc_idx = np.repeat(np.arange(len(ids)), counts)
        start = concat_ranges(0, counts) * capacity
        pieces = RaggedArray(
            ids.values, np.append(ids.offsets[doc_idx] + start, len(ids.values))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["id"].take(doc_idx),
                "start": start,
                "length": pieces.lengths,
                "doc_tokens": ids.lengths[doc_idx],
                "ids": pieces.to_binary(),
            }
        )


def _pack_pool(
    pool: pa.Table, pools: int, capacity: int, max_padding: float
) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids", "doc_tokens")]
    )
    pieces = [
        _PieceSlice(row, 0, length)
        for row, length in enumerate(pool["length"].to_pylist())
    ]
    remainders = [piece for piece in pieces if piece.length < capacity]
    packed_indices = pack_windows([piece.length for piece in remainders], capacity)
    windows = [[remainders[idx] for idx in window] for window in packed_indices]
    windows += [[piece] for piece in pieces if piece.length == capacity]
    max_windows = int(ceil(_total_length(pieces) / capacity) * (1 + max_padding))

    placements = [
        (*part, window_id, end - part.length)
        for window_id, window in enumerate(
            _fill_padding_gaps(windows, capacity, max_windows)
        )
        for part, end in zip(window, accumulate(part.length for part in window))
    ]
    rows, slice_starts, lengths, window_ids, offsets = np.array(placements).T
    ids = RaggedArray.of_bytes(pool["ids"], ID_DTYPE)
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(rows),
            "start": pool["start"].to_numpy()[rows] + slice_starts,
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].take(rows),
            "ids": [
                ids[row][start : start + length].tobytes()
                for row, start, length, *_ in placements
            ],
            "sequence_id": window_ids * pools + pool["bucket"][0].as_py(),
            "offset": offsets,
        }
    )


def _fill_padding_gaps(
    windows: list[list[_PieceSlice]], capacity: int, max_windows: int
) -> list[list[_PieceSlice]]:
    """Keep the `max_windows` fullest windows and split the rest into their gaps, largest first."""
    windows = sorted(windows, key=_total_length)
    unassigned = [part for window in windows[:-max_windows] for part in window]
    for window in windows[-max_windows:]:
        free_space = capacity - _total_length(window)
        while unassigned and free_space > 0:
            row, start, length = unassigned.pop()
            window.append(_PieceSlice(row, start, min(length, free_space)))
            if length > free_space:
                unassigned.append(
                    _PieceSlice(row, start + free_space, length - free_space)
                )
            free_space -= length
    return windows[-max_windows:]


def _total_length(parts: list[_PieceSlice]) -> int:
    return sum(part.length for part in parts)
