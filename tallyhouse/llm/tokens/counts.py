"""Compute token counts that match the tokenizer's own library, without storing token ids.

An Arrow UDF splits long texts into segments at boundaries that no token can span. Segments are
grouped into batches of similar byte size and encoded with the library's batch API. Only the token
counts are kept, and these are summed per text. No shuffle is needed.

Most tokenization time is spent on repeated words. By default, each worker therefore caches token
counts per word and sends only cache misses to the batch API.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.errors import InputError
from tallyhouse.llm.common.batches import (
    configure_session,
    release_memory,
    text_or_empty,
)
from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.llm.tokens.shortcuts import TokenizerFastPaths
from tallyhouse.llm.tokens.units import BEFORE_BOTH, BETWEEN, ID_DTYPE, UnitEncoder
from tallyhouse.llm.tokens.vocabulary import read_tokenizer_file

# Tokenizer libraries use on the order of a hundred bytes of memory per input byte in a call.
_BYTES_PER_CALL = 2**15
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

BoundaryFinder = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BatchConfig:
    """Batching and caching options for the tokenizer. These never affect the counts.

    Attributes:
        segment_bytes: longer texts are split at the first safe boundary past each multiple of this.
        batch_bytes: approximate number of bytes processed per batch.
        reuse_words: whether workers cache token counts per word to avoid re-encoding.
    """

    segment_bytes: int = 2**13
    batch_bytes: int = 2**20
    reuse_words: bool = True


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    batching: BatchConfig = BatchConfig(),
    text: str = "text",
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` columns for each text.

    `tokenizer` is a `.json` file for `tokenizers` or a `.model` file for `sentencepiece`. No BOS or
    EOS token is added, truncation and padding are disabled, and special tokens in the text get the
    library's default handling.

    Texts of any length are counted in full. Both counts are 0 for null or empty text, and invalid
    UTF-8 bytes count as U+FFFD. Rows are counted independently, including duplicates. Existing
    `n_bytes` and `n_tokens` columns are replaced and all others are preserved. Empty input returns
    no rows.
    """
    extension = os.path.splitext(tokenizer)[1]
    if extension not in _BACKENDS_BY_EXTENSION:
        raise InputError(
            f"{tokenizer} must end in one of {', '.join(_BACKENDS_BY_EXTENSION)}"
        )
    counter = TokenCounter(extension, read_tokenizer_file(tokenizer), batching)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    configure_session(docs.sparkSession)

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        return (pa.array(broadcast_counter.value(texts)) for texts in batches)

    text_col = text_or_empty(text)
    counts = {
        "n_bytes": octet_length(text_col).cast("bigint"),
        "n_tokens": count(text_col),
    }
    return docs.withColumns(counts)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens given a tokenizer file's extension and contents, loaded lazily per worker."""

    kind: str
    contents: bytes
    batching: BatchConfig = BatchConfig()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        backend, config = self._library, self.batching
        segments, text_offsets = split_at_safe_boundaries(
            backend.prepared(texts), backend.cuts, config.segment_bytes
        )
        batches = balanced_batches(segments, config.batch_bytes)
        return RaggedArray(
            _concat_lengths(map(self._count_batch, batches)), text_offsets
        ).sums()

    def _count_batch(self, segments: pa.Array) -> np.ndarray:
        return (
            self._words(segments).sums()
            if self.batching.reuse_words
            else self._encode(segments)
        )

    def _encode(self, texts: pa.Array) -> np.ndarray:
        batches = balanced_batches(texts.cast(pa.string()), _BYTES_PER_CALL)
        return _concat_lengths(
            self._library.lengths(batch.to_pylist()) for batch in batches
        )

    @cached_property
    def _words(self) -> UnitEncoder:
        """An encoder that caches only the token count of each word."""

        def count_word_tokens(words: pa.Array) -> pa.Array:
            lengths = self._encode(words).astype(ID_DTYPE)
            return RaggedArray(lengths, np.arange(len(words) + 1)).to_binary()

        return UnitEncoder(self._library.cuts, count_word_tokens)

    @cached_property
    def _library(self) -> "_Tokenizers | _SentencePiece":
        return _BACKENDS_BY_EXTENSION[self.kind](self.contents)


def split_at_safe_boundaries(
    texts: pa.Array, find_boundaries: BoundaryFinder, segment_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Split the texts and return all segments plus the index of each text's first segment.

    `find_boundaries` is the same kind of boundary function that `UnitEncoder` takes. A span with no
    safe boundary is not split, and an empty text produces no segments.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    bounds = [text_bytes.offsets]
    for row in np.flatnonzero(text_bytes.lengths > segment_bytes):
        split_types = find_boundaries(text_bytes[row])
        safe_offsets = (
            np.flatnonzero(
                (split_types[:-1] == BETWEEN) | (split_types[1:] == BEFORE_BOTH)
            )
            + 1
        )
        starts_segment = np.diff(safe_offsets // segment_bytes, prepend=0) > 0
        bounds.append(text_bytes.offsets[row] + safe_offsets[starts_segment])
    bounds = np.unique(np.concatenate(bounds))
    return RaggedArray(text_bytes.values, bounds).to_binary(), np.searchsorted(
        bounds, text_bytes.offsets
    )


def balanced_batches(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Group texts in order into the fewest batches needed, equal in bytes to within one text."""
    offsets = RaggedArray.of_bytes(texts).offsets
    target_offsets = np.linspace(
        0, offsets[-1], ceil(offsets[-1] / most_bytes), endpoint=False
    )
    bounds = np.unique([0, *np.searchsorted(offsets, target_offsets), len(texts)])
    return (texts[start:stop] for start, stop in pairwise(bounds.tolist()))


class _Tokenizers:
    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        fast_paths = TokenizerFastPaths(json.loads(definition))
        self.prepared = fast_paths.evened
        self.cuts = fast_paths.cuts

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceBackend:
    """Token counting backend for SentencePiece models.

    The model prepends a space to each input, so every segment starts with a space that is stripped
    before encoding.
    """

    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        pieces = model.id_to_piece(list(range(len(model))))
        self._splits_at_spaces = (
            model.normalize("a b") == f"{_SPACE_MARKER}a{_SPACE_MARKER}b"
            and _SPACE_MARKER in pieces
            and not any(
                _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
            )
        )

    def prepared(self, texts: pa.Array) -> pa.Array:
        return pc.binary_replace_slice(texts, 0, 0, " ")

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark boundaries before single spaces between visible ASCII or U+00C0-U+00FF characters."""
        is_lead_byte = data == 0xC3
        is_visible = (
            (data > 0x20) & (data < 0x7F) | is_lead_byte | np.roll(is_lead_byte, 1)
        )
        is_boundary = np.zeros_like(data[1:])
        is_boundary[:-1] = is_visible[:-2] & (data[1:-1] == 0x20) & is_visible[2:]
        return is_boundary * (BETWEEN if self._splits_at_spaces else 0)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._model.encode([text[1:] for text in texts], num_threads=1))
        )


_BACKENDS_BY_EXTENSION = {".json": _Tokenizers, ".model": _SentencePieceBackend}


def _concat_lengths(lengths: Iterator) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *lengths])
