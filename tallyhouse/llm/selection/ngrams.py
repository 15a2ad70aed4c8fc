"""Hashed word n-grams, extracted directly from text using overlapping regex matches.

After each run of separators is collapsed to a single space, every n-gram is a substring of the
normalized text. This avoids splitting the text into words and joining them again.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex

from tallyhouse.llm.common.ragged import RaggedArray

_SPACE = ord(" ")

# Words consist of ASCII alphanumerics and any non-ASCII bytes. Only ASCII letters are lowercased.
_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_LOWERCASE_TABLE = np.frombuffer(_SEPARATOR_TABLE.lower(), np.uint8)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes every n-gram of `shortest` to `longest` words to its CRC-32 modulo `buckets`."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if not 1 <= self.shortest <= self.longest or self.buckets < 1:
            raise ValueError(
                f"{self} needs at least one length of n-grams and one bucket"
            )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a bucket index."""
        return np.min_scalar_type(self.buckets).newbyteorder("<")

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
        """Return each text's word count and n-gram bucket indices, including duplicates."""
        normalized = _normalize_texts(texts)
        buckets_per_text = [self._buckets_of(text.tobytes()) for text in normalized]
        buckets = np.concatenate([np.empty(0, self.dtype), *buckets_per_text])
        n_words = normalized.where(normalized.values == _SPACE).lengths
        return n_words, RaggedArray.of_lengths(
            buckets, list(map(len, buckets_per_text))
        )

    def _buckets_of(self, text: bytes) -> np.ndarray:
        matches = (
            pattern.finditer(text, overlapped=True) for pattern in self._patterns
        )
        ngrams = map(itemgetter(0), chain.from_iterable(matches))
        return (np.fromiter(map(crc32, ngrams), np.uint32) % self.buckets).astype(
            self.dtype
        )

    @cached_property
    def _patterns(self) -> list[regex.Pattern]:
        """One regex per n. Overlapping scans try every byte, so lookarounds enforce whole words."""
        ngram_patterns = (
            b" ".join([b"[^ ]++"] * n) for n in range(self.shortest, self.longest + 1)
        )
        return [
            regex.compile(b"(?<![^ ])%b(?= )" % pattern) for pattern in ngram_patterns
        ]


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Normalize each text to lowercase words, each followed by a single space."""
    raw = RaggedArray.of_bytes(texts)
    terminated = np.insert(_LOWERCASE_TABLE[raw.values], raw.offsets[1:], _SPACE)
    in_word = terminated != _SPACE
    return RaggedArray.of_lengths(terminated, raw.lengths + 1).where(
        in_word | np.roll(in_word, 1)
    )
