"""Vectorized word tokenization and hashing for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.common.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

_IS_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

# Unicode ranges for Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. Text `i` starts at word `offsets[i]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, with one row per text."""
        # Hash words in 8-byte chunks, mixing the word's remaining length into each chunk.
        chunk_counts = (self.lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        remaining = np.repeat(self.lengths, chunk_counts) - chunk_offsets
        chunks = self._read(
            np.repeat(self.starts, chunk_counts) + chunk_offsets,
            np.minimum(remaining, 8),
        )
        chunk_hashes = mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chunk_hashes)])
        return RaggedArray(
            np.diff(prefix_sums[lengths_to_offsets(chunk_counts)]), self.offsets
        )

    def stems(self, selection: np.ndarray, prefix_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of each selected word's first `prefix_bytes` bytes (at most 8)."""
        prefixes = self._read(
            self.starts[selection], np.minimum(self.lengths[selection], prefix_bytes)
        )
        return mix64(prefixes * GOLDEN_GAMMA + prefix_bytes)

    def _read(self, byte_offsets: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        """Read the given number of bytes at each offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return uint64_windows[byte_offsets] & _LOW_BYTE_MASKS[byte_counts]


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _tokenize(pc.ascii_lower(texts), _IS_NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase tokens of letters and digits in any script."""
    cleaned_texts = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    return _tokenize(pc.utf8_lower(cleaned_texts), _IS_ALPHANUMERIC)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_to_buckets(values: np.ndarray, buckets: int) -> np.ndarray:
    """Hash 64-bit integers uniformly into buckets. Equal values map to the same bucket."""
    return (mix64(values) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def _tokenize(texts: pa.Array, is_word_byte: np.ndarray) -> WordSpans:
    text_bytes = RaggedArray.of_bytes(texts)
    in_word = is_word_byte.take(text_bytes.values)
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[text_bytes.offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    offsets = np.searchsorted(starts, text_bytes.offsets)
    return WordSpans(text_bytes.values, starts, ends - starts, offsets)
