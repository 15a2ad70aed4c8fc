"""Bloom filters for pruning most rows of a large table before a shuffle.

A filter is built in segments of 2**16 bits. Each segment is built by one task, and a value's four
bits all fall in the same segment. Segments are then merged with bitwise OR to fit
`MAX_FILTER_BYTES`, which limits the data collected and broadcast. A saturated filter passes more
false positives to the exact step downstream, but never produces false negatives.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, xxhash64

from tallyhouse.llm.common.batches import (
    Batches,
    unpack_column,
    map_batches,
    map_buckets,
    pack_by_bucket,
)
from tallyhouse.llm.common.words import hash_to_buckets
from tallyhouse.sources.workspace import materialize

MAX_FILTER_BYTES = 128 * 2**20

_SEGMENT_BITS = 2**16
_SEGMENT_WORDS = _SEGMENT_BITS // 64
_BITS_PER_ROW = 32


def build_bloom_filter(df: DataFrame, value: Column, times: int = 1) -> Column:
    """Build a predicate that matches any `value` occurring at least `times` times in `df`.

    False positives are possible. `df` is counted and scanned eagerly. The predicate can then be
    applied to any DataFrame in which `value` has the same type.
    """
    value_hash = xxhash64(value)
    required_segments = max(1, ceil(df.count() * _BITS_PER_ROW / _SEGMENT_BITS))
    final_segments = min(
        ceil(required_segments / 2), max(1, MAX_FILTER_BYTES * 8 // _SEGMENT_BITS)
    )
    build_segments = final_segments * ceil(required_segments / final_segments)
    partition_hashes = partial(
        _partition_hashes_by_segment, segments=build_segments, times=times
    )
    bucketed_df = map_batches(
        df.select(value_hash), partition_hashes, "bucket int, hashes array<bigint>"
    )
    build_bitmap = partial(_build_segment_bitmap, kept=final_segments, times=times)
    words_df = map_buckets(
        bucketed_df, build_segments, build_bitmap, "word bigint, bits bigint"
    )
    merged_words = words_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(final_segments * _SEGMENT_WORDS, "<i8")
    bitmap[merged_words["word"].to_numpy()] = merged_words["bits"].to_numpy()
    bitmap_bc = df.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint8).reshape(final_segments, -1)
    )

    @arrow_udf("boolean")
    def in_filter(hashes: pa.Array) -> pa.Array:
        keys = hashes.to_numpy()
        positions = _bit_positions(keys)
        bits = bitmap_bc.value[
            hash_to_buckets(keys, final_segments)[:, None], positions >> 3
        ] >> (positions & 7)
        return pa.array((bits & 1).all(axis=1))

    return in_filter(value_hash)


def bloom_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, pruning `rows` with a Bloom filter to reduce the shuffle.

    `lookup_df` should be materialized and contain only a small subset of the keys in `rows`.
    """
    return rows.where(build_bloom_filter(lookup_df, col(key))).join(lookup_df, key)


def bloom_anti_join(rows: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Run a null-safe anti join against `excluded_df`, shuffling only Bloom filter matches."""
    keys_df = materialize(excluded_df.select(col(key).cast(rows.schema[key].dataType)))
    might_match = build_bloom_filter(keys_df, col(key))
    false_positives_df = rows.where(might_match).join(
        keys_df, rows[key].eqNullSafe(keys_df[key]), "left_anti"
    )
    return rows.where(~might_match).union(false_positives_df)


def _partition_hashes_by_segment(
    batches: Batches, segments: int, times: int
) -> Batches:
    """Group hashes by segment, keeping at most `times` of each per batch to limit hot-key skew."""
    for batch in batches:
        unique_hashes, counts = np.unique(
            batch.column(0).to_numpy(), return_counts=True
        )
        hashes = np.repeat(unique_hashes, np.minimum(counts, times))
        yield from pack_by_bucket(
            hash_to_buckets(hashes, segments), hashes=hashes
        ).to_batches()


def _build_segment_bitmap(segment: pa.Table, kept: int, times: int) -> pa.Table:
    hits = np.bincount(
        _bit_positions(unpack_column(segment, "hashes")).ravel(),
        minlength=_SEGMENT_BITS,
    )
    words = np.packbits(hits >= times, bitorder="little").view("<i8")
    nonzero_indices = np.flatnonzero(words)
    word_offset = segment["bucket"][0].as_py() % kept * _SEGMENT_WORDS
    return pa.table(
        {"word": word_offset + nonzero_indices, "bits": words[nonzero_indices]}
    )


def _bit_positions(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint16).reshape(-1, 4)
