"""Cache tokenizer output so that each distinct word is encoded once.

A tokenizer never merges across certain boundaries, such as the start of a word. Texts are split
into units at those boundaries, and only units missing from the worker's cache are tokenized.

Token ids are passed as binary values holding little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.llm.common.words import WordSpans

ID_DTYPE = "<u4"
ID_BYTES = 4

# Allowed split positions, relative to a pair of adjacent bytes.
BETWEEN, BEFORE_BOTH = 1, 2

# Per-worker cache limit (about a million units and their ids) and number of hash table slots.
MAX_REMEMBERED_BYTES = 36 * 2**20
_SLOTS = 2**22


def cuts_by_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up each pair of adjacent bytes in a 256 x 256 table."""
    return table.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])


class UnitEncoder:
    """Encodes batches of texts by splitting them into units and caching each unit's token ids.

    Args:
        find_splits: returns the allowed split position for each adjacent byte pair, or 0 if none.
        encode: maps a binary array of UTF-8 units to a binary array of their token ids.
    """

    def __init__(
        self,
        find_splits: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.Array],
    ):
        self._cuts, self._encode = find_splits, encode
        self._known = self._known_ids = pa.array([b""])
        self._places = np.zeros(_SLOTS, np.int32)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        text_bytes = RaggedArray.of_bytes(texts)
        split_types = self._cuts(text_bytes.values)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = split_types == BETWEEN
        is_boundary[:-2] |= split_types == BEFORE_BOTH
        is_boundary[text_bytes.offsets] = True
        bounds = np.flatnonzero(is_boundary)

        units = RaggedArray(text_bytes.values, bounds).to_binary().dictionary_encode()
        ids = RaggedArray.of_bytes(
            self._ids_of(units.dictionary).take(units.indices), ID_DTYPE
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(bounds, text_bytes.offsets)]
        )

    def _ids_of(self, units: pa.Array) -> pa.Array:
        """Return each unit's token ids, encoding and caching any cache misses.

        A cache hit requires an exact byte match, so hash collisions cannot produce wrong ids.
        """
        unit_bytes = RaggedArray.of_bytes(units)
        hashes = WordSpans(
            unit_bytes.values,
            unit_bytes.offsets[:-1],
            unit_bytes.lengths,
            [0, len(units)],
        ).hashes()
        slots = hashes.values % _SLOTS
        cache_idx = self._places[slots] % len(self._known)
        misses = np.flatnonzero(pc.not_equal(self._known.take(cache_idx), units))

        cache_idx[misses] = self._places[slots[misses]] = len(self._known) + np.arange(
            len(misses)
        )
        new_units = units.take(misses)
        self._known = pa.concat_arrays([self._known, new_units])
        self._known_ids = pa.concat_arrays([self._known_ids, self._encode(new_units)])
        ids = self._known_ids.take(cache_idx)
        # Evict the newest entries first, since frequent units tend to be cached early.
        while self._known.nbytes + self._known_ids.nbytes > MAX_REMEMBERED_BYTES:
            new_size = len(self._known) * 3 // 4
            self._known, self._known_ids = (
                self._known[:new_size],
                self._known_ids[:new_size],
            )
        return ids
