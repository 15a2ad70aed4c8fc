"""Word shingle sets and shingle document frequencies across a corpus.

Each shingle is represented by a 64-bit hash. Both counts are pre-aggregated per batch or bucket of
documents before the shuffle, so even a shingle found in a third of all documents causes no skew.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.common.batches import (
    Batches,
    bucket_count,
    unpack_column,
    map_batches,
    map_buckets,
    pack_by_bucket,
    slices,
)
from tallyhouse.llm.common.ragged import RaggedArray, concat_ranges, run_offsets
from tallyhouse.llm.common.words import (
    GOLDEN_GAMMA,
    hash_to_buckets,
    mix64,
    tokenize_whitespace,
)

SHINGLES_PER_BUCKET = 750_000


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct `width`-word shingles as sorted hashes.

    A shorter text yields a single shingle of all its words, and a blank text yields none.
    """
    word_hashes = tokenize_whitespace(texts).hashes()
    # Zero-pad after each text so that shingles never cross document boundaries.
    starts = word_hashes.offsets[:-1] + width * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + width * (len(word_hashes) + 1), np.uint64
    )
    padded[concat_ranges(starts, word_hashes.lengths)] = word_hashes.values
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(word_hashes.lengths - width + 1, word_hashes.lengths > 0)
    shingles = RaggedArray.of_lengths(
        mix64(rolling_hashes[concat_ranges(starts, counts)]).view(np.int64), counts
    )
    for doc_shingles in shingles:
        doc_shingles.sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])


def count_unshared_shingles(
    texts: DataFrame, width: int, fraction: float, total_shingles: int
) -> DataFrame:
    """Count the shingles of each `id` that occur in no other row, as `private`. Omits zero counts.

    Only shingles in the lowest `fraction` of the hash range are checked. The same range applies to
    every row, so the count is a guaranteed lower bound. `total_shingles` is the sum of set sizes.
    """
    buckets = bucket_count(
        texts.sparkSession, ceil(total_shingles * fraction), SHINGLES_PER_BUCKET
    )
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63

    def partition_shingles(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            sets = build_shingle_sets(batch["text"], width)
            sets = sets.where(sets.values <= max_hash)
            order = np.argsort(sets.values)
            offsets = run_offsets(sets.values[order])
            # Two occurrences are enough to prove that a shingle is shared.
            emit_idx = np.sort(
                order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), 2))]
            )
            shingles = sets.values[emit_idx]
            ids = batch["id"].to_numpy()[sets.owners()[emit_idx]]
            # A 32-bit hash is enough within a bucket: a collision can only lower a count.
            hashes32 = shingles.astype(np.int32)
            yield from pack_by_bucket(
                hash_to_buckets(shingles, buckets), halves=hashes32, ids=ids
            ).to_batches()

    def count_unshared_in_bucket(bucket: pa.Table) -> pa.Table:
        hashes32 = unpack_column(bucket, "halves")
        order = np.argsort(hashes32)
        offsets = run_offsets(hashes32[order])
        unshared_idx = order[offsets[:-1][np.diff(offsets) == 1]]
        ids, counts = np.unique(
            unpack_column(bucket, "ids")[unshared_idx], return_counts=True
        )
        return pack_by_bucket(
            hash_to_buckets(ids, buckets), ids=ids, counts=counts.astype(np.int32)
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        ids, _, totals = _sum_by_key(
            unpack_column(bucket, "ids"), unpack_column(bucket, "counts")
        )
        return pa.table({"id": ids, "private": totals})

    bucketed = map_batches(
        texts, partition_shingles, "bucket int, halves array<int>, ids array<bigint>"
    )
    partial_counts = map_buckets(
        bucketed,
        buckets,
        count_unshared_in_bucket,
        "bucket int, ids array<bigint>, counts array<int>",
    )
    return map_buckets(
        partial_counts, buckets, sum_partial_counts, "id bigint, private bigint"
    )


def count_shared_shingles(sets: DataFrame, buckets: int) -> DataFrame:
    """For each `bucket`, return its `shingles` that occur in multiple sets and their global `counts`."""
    counts_schema = "bucket int, shingles array<bigint>, counts array<bigint>"
    build_requests = partial(_build_frequency_requests, buckets=buckets)
    requests = map_buckets(
        sets.select("bucket", "shingles"),
        buckets,
        build_requests,
        f"{counts_schema}, asker int",
    )
    return map_buckets(requests, buckets, _resolve_frequency_requests, counts_schema)


def _build_frequency_requests(sets: pa.Table, buckets: int) -> pa.Table:
    shingles, counts = np.unique(unpack_column(sets, "shingles"), return_counts=True)
    requests = pack_by_bucket(
        hash_to_buckets(shingles, buckets), shingles=shingles, counts=counts
    )
    return requests.append_column("asker", pa.repeat(sets["bucket"][0], len(requests)))


def _resolve_frequency_requests(bucket: pa.Table) -> pa.Table:
    requested = RaggedArray.of_lists(bucket["shingles"])
    _, inverse, totals = _sum_by_key(requested.values, unpack_column(bucket, "counts"))
    counts = totals[inverse]
    is_shared = counts > 1
    source_buckets = np.repeat(bucket["asker"].to_numpy(), requested.lengths)
    return pack_by_bucket(
        source_buckets[is_shared],
        shingles=requested.values[is_shared],
        counts=counts[is_shared],
    )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the inverse indices into them, and the sum of counts per key."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, inverse, np.bincount(inverse, counts).astype(np.int64)
