"""Adaptive prefix filtering for Jaccard similarity (Wang, Li and Feng, 2012).

All sets are sorted in the same global order, rarest shingle first. If two sets are similar, their
first `m` common shingles lie within the first `slack + m` of each, where `slack` is the maximum
number of a set's shingles that can be missing from a similar set. A longer prefix reads more
postings, but can require a larger overlap from each candidate. `m` is chosen per set, and a pair
must meet the smaller of its two values.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.batches import unpack_column
from tallyhouse.llm.common.ragged import RaggedArray, concat_ranges, run_offsets
from tallyhouse.llm.dedup.classes import summarize_tile_links

MAX_MATCHES = 16

PREFIXES_SCHEMA = (
    "id bigint, copies bigint, size bigint, matches bigint, home bigint, strays bigint, "
    "prefix array<bigint>, shared array<bigint>"
)

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PrefixFilter:
    """Finds pairs of sets with a Jaccard similarity of at least `percent`."""

    percent: int

    def slack(self, size: int) -> int:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return size * (100 - self.percent) // 100

    def cheapest_matches(self, frequencies: np.ndarray) -> int:
        """Return the required prefix overlap with the lowest cost, given ascending shingle frequencies.

        The cost covers reading the prefix's postings and verifying the candidates. Each candidate
        accounts for `m` postings, so there are at most `postings / m` candidates. Returns zero if
        the shortest prefix overlaps no other set, in which case no similar set exists.
        """
        size = len(frequencies)
        slack = self.slack(len(frequencies))
        postings = np.cumsum(frequencies[: slack + MAX_MATCHES] - 1)[slack:]
        if postings[0] == 0:
            return 0
        max_candidates = np.minimum.accumulate(
            postings / np.arange(1, len(postings) + 1)
        )
        return int(np.argmin(postings + max_candidates * size)) + 1

    def choose_prefixes(self, sets: pa.Table, frequencies: pa.Table) -> pa.Table:
        """Return a `PREFIXES_SCHEMA` row for each set in a bucket that may have a match.

        Unshared shingles are excluded from both `prefix` and `shared`. `home` is a prefix shingle
        common to most members of a near-duplicate cluster. `strays` counts the rarer shingles that
        precede it, where the set differs from its cluster.
        """
        sets = sets.take(np.unique(sets["id"].to_numpy(), return_index=True)[1])
        shingles = RaggedArray.of_lists(sets["shingles"])
        counts = RaggedArray(
            _lookup_frequencies(shingles.values, frequencies), shingles.offsets
        )
        sorted_shingles = RaggedArray(np.empty_like(shingles.values), shingles.offsets)
        min_overlaps, rare_counts, unshared_counts = np.zeros((3, len(sets)), np.int64)
        for row in range(len(sets)):
            # Shingles are already sorted by hash, so a stable sort breaks frequency ties by hash.
            order = np.argsort(counts[row], kind="stable")
            sorted_counts = counts[row][order]
            sorted_shingles[row][:] = shingles[row][order]
            min_overlaps[row] = self.cheapest_matches(sorted_counts)
            unshared_counts[row] = np.searchsorted(sorted_counts, 2)
            rare_counts[row] = np.searchsorted(
                sorted_counts, sorted_counts[self.slack(len(sorted_counts))] // 2 + 1
            )

        candidate_idx = np.flatnonzero(min_overlaps)
        sizes = shingles.lengths[candidate_idx]
        starts = unshared_counts[candidate_idx]

        def slice_shared_shingles(ends: np.ndarray) -> pa.ListArray:
            indices = concat_ranges(
                sorted_shingles.offsets[candidate_idx] + starts, ends - starts
            )
            return RaggedArray.of_lengths(
                sorted_shingles.values[indices], ends - starts
            ).to_lists()

        return pa.table(
            {
                "id": sets["id"].take(candidate_idx),
                "copies": sets["copies"].take(candidate_idx),
                "size": sizes,
                "matches": min_overlaps[candidate_idx],
                "home": sorted_shingles.values[
                    sorted_shingles.offsets[candidate_idx] + rare_counts[candidate_idx]
                ],
                "strays": rare_counts[candidate_idx],
                "prefix": slice_shared_shingles(
                    self.slack(sizes) + min_overlaps[candidate_idx]
                ),
                "shared": slice_shared_shingles(sizes),
            }
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return the verified links between a tile's two blocks, or within its only block."""
        tile = tile.take(np.argsort(tile["id"].to_numpy()))
        block_ids, sizes, min_overlaps = (
            tile[name].to_numpy() for name in ("block", "size", "matches")
        )
        first_block = tile["first_block"][0].as_py()
        second_block = tile["second_block"][0].as_py()
        left = np.flatnonzero(block_ids == first_block)
        right = np.flatnonzero(block_ids == second_block)

        prefix_overlaps = _intersection_sizes(
            RaggedArray.of_lists(tile["prefix"]), left, right
        )
        is_candidate = prefix_overlaps >= np.minimum.outer(
            min_overlaps[left], min_overlaps[right]
        )
        if first_block == second_block:
            is_candidate = np.triu(is_candidate, 1)
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        is_candidate = is_candidate[row_mask][:, col_mask]

        intersection = _intersection_sizes(
            RaggedArray.of_lists(tile["shared"]), left, right
        )
        union = np.add.outer(sizes[left], sizes[right]) - intersection
        left_pos, right_pos = np.nonzero(
            is_candidate & (100 * intersection >= self.percent * union)
        )
        return summarize_tile_links(tile, left[left_pos], right[right_pos])


def _lookup_frequencies(shingles: np.ndarray, frequencies: pa.Table) -> np.ndarray:
    distinct, inverse = np.unique(shingles, return_inverse=True)
    counts = np.ones(len(distinct), np.int64)
    counts[np.searchsorted(distinct, unpack_column(frequencies, "shingles"))] = (
        unpack_column(frequencies, "counts")
    )
    return counts[inverse]


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    combined = sets.take(np.concatenate([left, right]))
    order = np.argsort(combined.values)
    postings = RaggedArray(
        combined.owners()[order], run_offsets(combined.values[order])
    )
    shared_idx = np.flatnonzero(postings.lengths > 1)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_idx), _COLUMN_BATCH_SIZE):
        columns = postings.take(shared_idx[start : start + _COLUMN_BATCH_SIZE])
        incidence = np.zeros((len(combined), len(columns)), np.float32)
        incidence[columns.values, columns.owners()] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
