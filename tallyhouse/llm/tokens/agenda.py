"""Byte-pair encoding (BPE) merges, applied to adjacent symbol pairs in priority order.

An adjacent pair is a merge candidate if its concatenation is in the vocabulary. Each step merges
the highest-scoring candidate (the leftmost on ties) and considers the two new pairs this creates.
"""

from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np

from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.llm.tokens.units import ID_DTYPE

# Up to this sequence length, a linear scan of the candidates is faster than maintaining a heap.
MAX_SCANNED_SYMBOLS = 48


class PairMerger:
    """Applies BPE merges to symbol sequences, given a piece-to-id mapping and a score per id."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._pairs = {
            (ids[piece[:split]], ids[piece[split:]]): merged
            for piece, merged in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # The first id past the vocabulary is a sentinel for both sequence boundary and "no piece".
        self._none = len(scores)
        self._scores = np.append(scores, -np.inf).astype(np.float32)
        entries = sorted([*self._pairs.items(), ((self._none, self._none), self._none)])
        self._keys = np.array([left << 32 | right for (left, right), _ in entries])
        self._merged = np.array([merged for _, merged in entries], np.int32)

    def __call__(self, sequences: RaggedArray) -> list[bytes]:
        """Return the merged token ids of each non-empty sequence."""
        results = np.empty(len(sequences), object)
        self._merge_short(sequences, results)
        for row in np.flatnonzero(sequences.lengths > MAX_SCANNED_SYMBOLS):
            results[row] = self._merge_long(sequences[row].tolist())
        return results.tolist()

    def _merge_short(self, sequences: RaggedArray, results: np.ndarray) -> None:
        """Merge short sequences in a vectorized batch, one per matrix row.

        Each merge shortens a row by one, so sequences are added when the width equals their length.
        """
        lengths = sequences.lengths
        max_width = min(lengths.max(initial=0), MAX_SCANNED_SYMBOLS)
        rows = np.empty(0, np.int64)
        symbols = np.empty((0, max_width + 2), np.int32)
        candidates = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            padded = np.full((len(new_rows), width + 2), self._none, np.int32)
            padded[:, 1:-1] = sequences.values[
                sequences.offsets[new_rows, None] + np.arange(width)
            ]
            rows = np.concatenate([rows, new_rows])
            symbols = np.concatenate([symbols, padded])
            candidates = np.concatenate(
                [candidates, self._piece_of(padded[:, :-1], padded[:, 1:])]
            )

            best = self._scores[candidates].argmax(axis=1)
            piece = candidates[np.arange(len(rows)), best]
            done = piece == self._none
            finished = symbols[done, 1:-1].astype(ID_DTYPE, order="C")
            results[rows[done]] = finished.view(f"V{4 * width}")[:, 0].astype(object)

            rows = rows[~done]
            best = best[~done]
            piece = piece[~done]
            symbols = _drop_entry_per_row(symbols[~done], best + 1)
            candidates = _drop_entry_per_row(candidates[~done], best)
            row_indices = np.arange(len(rows))
            symbols[row_indices, best] = piece
            candidates[row_indices, best - 1] = self._piece_of(
                symbols[row_indices, best - 1], piece
            )
            candidates[row_indices, best] = self._piece_of(
                piece, symbols[row_indices, best + 1]
            )

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._merged[indices], self._none)

    def _merge_long(self, sequence: list[int]) -> bytes:
        """Merge one sequence using a heap over a linked list, skipping stale heap entries."""
        symbols = [self._none, *sequence, self._none]
        prev_index = list(range(-1, len(sequence) + 1))
        next_index = list(range(1, len(sequence) + 3))
        heap: list[tuple[float, int, int]] = []

        def lookup_merge(left: int) -> int | None:
            return self._pairs.get((symbols[left], symbols[next_index[left]]))

        def push_candidate(left: int) -> None:
            if (piece := lookup_merge(left)) is not None:
                heappush(heap, (-self._scores.item(piece), left, piece))

        for left in range(1, len(sequence)):
            push_candidate(left)
        while heap:
            _, left, piece = heappop(heap)
            if lookup_merge(left) == piece:
                right = next_index[left]
                symbols[left], symbols[right] = piece, self._none
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return np.array(
            [symbol for symbol in symbols if symbol != self._none], ID_DTYPE
        ).tobytes()


def _drop_entry_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the entry at `columns[i]` removed from each row `i`."""
    height, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(height, width - 1)
