"""Load tokenizer files and encode documents with the `tokenizers` library."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.errors import InputError
from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.llm.tokens.shortcuts import TokenizerFastPaths
from tallyhouse.llm.tokens.units import ID_DTYPE, UnitEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"

_WORDS_AT_ONCE = 256


def read_tokenizer_file(path: str) -> bytes:
    """Read a local tokenizer file, resolving a bare file name against `TOKENIZER_DIR`."""
    folder = "" if os.path.dirname(path) else os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
    if not Path(folder, path).is_file():
        raise InputError(
            f"no tokenizer {path}; give its path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, path).read_bytes()


def broadcast_encoder(spark: SparkSession, tokenizer: str, end_id: int) -> Broadcast:
    """Broadcast a `DocumentEncoder` so that executors do not need the tokenizer file."""
    definition = read_tokenizer_file(tokenizer).decode()
    return spark.sparkContext.broadcast(DocumentEncoder(definition, end_id))


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes each text as `tokenizers` does without adding special tokens, then appends `end_id`."""

    definition: str
    end_id: int

    def __call__(self, texts: pa.Array) -> RaggedArray:
        ids = self._units(self._shortcuts.evened(texts))
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return RaggedArray.of_lengths(terminated_ids, ids.lengths + 1)

    @cached_property
    def _shortcuts(self) -> TokenizerFastPaths:
        return TokenizerFastPaths(json.loads(self.definition))

    @cached_property
    def _units(self) -> UnitEncoder:
        backend = _TokenizersBackend(self.definition)
        encode = (
            backend.encode_words if self._shortcuts.by_words else backend.encode_each
        )
        return UnitEncoder(self._shortcuts.cuts, encode)


class _TokenizersBackend:
    """Wraps a `tokenizers.Tokenizer` to encode UTF-8 bytes as binary token ids."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        # Word boundaries are marked by a suffix on the last token or a leading space on the first.
        vocabulary = self._tokenizer.get_vocab()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_marked[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
            for token in vocabulary
        ]

    def encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def encode_words(self, units: pa.Array) -> pa.Array:
        """Encode units, batching plain words to amortise the tokenizer's per-text overhead."""
        is_word = pc.match_substring_regex(units.cast(pa.string()), r"^ \pL+$")
        words = units.filter(is_word)
        non_words = units.filter(pc.invert(is_word))
        encoded = [self.encode_each(non_words)] + [
            self._encode_together(words[start : start + _WORDS_AT_ONCE])
            for start in range(0, len(words), _WORDS_AT_ONCE)
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words in one call, then split the ids at word boundary markers.

        Every word has at least one marker, so the split is unambiguous when the counts match.
        Otherwise, fall back to encoding each word separately.
        """
        ids = self._encode(RaggedArray.of_bytes(words).values.tobytes())
        marker_idx = np.flatnonzero(self._is_marked[ids])
        if len(marker_idx) != len(words):
            return self.encode_each(words)
        bounds = (
            np.append(0, marker_idx + 1)
            if self._suffix
            else np.append(marker_idx, len(ids))
        )
        return RaggedArray(ids, bounds).to_binary()

    def _encode(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_DTYPE)
