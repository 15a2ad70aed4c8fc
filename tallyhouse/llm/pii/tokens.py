"""Vectorized tokenization and token feature extraction for a batch of texts.

A token is a run of letters, digits and underscores, a newline, or any other single symbol. A long
encoded string, such as a JWT, is treated as one token, including the symbols inside it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from enum import IntEnum, auto
from functools import cache
from typing import Self

import numpy as np

from tallyhouse.llm.common.ragged import lengths_to_offsets, concat_ranges
from tallyhouse.llm.common.words import mix64
from tallyhouse.llm.pii import lexicon

# Number of newlines padding each text. No token feature uses a wider context window.
CONTEXT_TOKENS = 5

# Character bit flags. The first four are also aggregated per token.
_DIGIT, _UPPER, _LOWER, _NOT_HEX, _IN_WORD, _SIGN, _IN_CODE = (
    1 << bit for bit in range(7)
)
_CODE_SIGNS = "-+/."
_SHORTEST_CODE = 32
_LONG = 20
_HASH_MULTIPLIER = 0x9E3779B1


class TokenShape(IntEnum):
    """Word shape categories. An ASCII symbol uses its own code point as its shape."""

    OTHER_SIGN = 128
    NUMBER = auto()
    HEX = auto()
    LONG_HEX = auto()
    CAPITALS_AND_DIGITS = auto()
    LONG_CAPITALS_AND_DIGITS = auto()
    MIXED = auto()
    LONG_MIXED = auto()
    CAPITALS = auto()
    CAPITALISED = auto()
    LOWER_CASE = auto()


@dataclass(frozen=True)
class Tokens:
    """A sequence of tokens, stored as one array per feature.

    Attributes:
        start, end: token offsets into the output of `concat_code_points`.
        word: hash of the token text, with ASCII letters lowercased.
        shape, sized_shape: the `TokenShape`, alone and combined with the token length.
        word_class: 1-based index into `lexicon.WORD_CLASSES`, or 0 if not in the lexicon.
        glued: whether the token follows the previous one with no whitespace in between.
        cue, cue_distance: class of a nearby preceding cue word (0 if none), and the distance to it.
    """

    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    shape: np.ndarray
    sized_shape: np.ndarray
    word_class: np.ndarray
    glued: np.ndarray
    cue: np.ndarray
    cue_distance: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def take(self, indices: np.ndarray) -> Self:
        """Return the tokens at the given indices."""
        return type(self)(
            *(getattr(self, field.name)[indices] for field in fields(self))
        )


def concat_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, padded with newlines, and each text's start offset."""
    joined = ("\n" * CONTEXT_TOKENS).join(["", *texts, ""])
    starts = (
        lengths_to_offsets([len(text) + CONTEXT_TOKENS for text in texts])[:-1]
        + CONTEXT_TOKENS
    )
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), starts


def tokenise(code_points: np.ndarray) -> Tokens:
    """Tokenize the code points returned by `concat_code_points`."""
    flags = _build_character_flags().take(code_points)
    in_word = (flags & _IN_WORD).astype(bool)
    in_word[_code_interior_mask(flags)] = True
    is_symbol = (flags & _SIGN).astype(bool) & ~in_word
    start = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
    end = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1

    length = end - start
    token_flags = np.bitwise_or.reduceat(flags, start) % _IN_WORD
    word_shape = _build_word_shapes()[
        token_flags, (flags[start] & _UPPER) // _UPPER, (length >= _LONG) * 1
    ]
    shape = np.where(
        in_word[start],
        word_shape,
        np.minimum(code_points[start], int(TokenShape.OTHER_SIGN)),
    )
    is_newline = shape == ord("\n")
    is_adjacent = (start == np.roll(end, 1)) & ~is_newline & ~np.roll(is_newline, 1)

    word_hash = _hash_spans(code_points, start, end)
    lexicon_hashes, classes = _build_lexicon_index()
    indices = np.searchsorted(lexicon_hashes[:-1], word_hash)
    word_class = classes[indices] * (lexicon_hashes[indices] == word_hash)
    sized_shape = shape * 32 + _build_size_classes()[shape, np.minimum(length, 64)]
    return Tokens(
        start,
        end,
        word_hash,
        shape,
        sized_shape,
        word_class,
        is_adjacent,
        *_nearest_cues(word_class)
    )


def _code_interior_mask(flags: np.ndarray) -> np.ndarray:
    """Return the indices in long runs that mix both cases with digits, excluding the endpoints."""
    in_code = (flags & _IN_CODE).astype(bool)
    start, end = np.flatnonzero(in_code != np.roll(in_code, 1)).reshape(-1, 2).T
    is_long = end - start >= _SHORTEST_CODE
    required_flags = _DIGIT | _UPPER | _LOWER
    start, end = start[is_long], end[is_long]
    run_flags = np.bitwise_or.reduceat(flags, np.column_stack([start, end]).ravel())[
        ::2
    ]
    is_code = run_flags & required_flags == required_flags
    return concat_ranges(start[is_code] + 1, (end - start - 2)[is_code])


def _hash_spans(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each span using prefix sums modulo 2**32."""
    powers, inverses = (
        np.cumprod(
            np.full(
                len(code_points), pow(_HASH_MULTIPLIER, exponent, 2**32), np.uint32
            ),
            dtype="u4",
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.cumsum(
        _build_character_hashes().take(code_points) * powers, dtype=np.uint32
    )
    return (prefix_sums[end - 1] - prefix_sums[start - 1] * (start > 0)) * inverses[
        start
    ]


def _nearest_cues(word_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cue, distance = np.zeros((2, len(word_class)), np.uint8)
    cue_indices = np.flatnonzero((word_class > 0) & (word_class <= len(lexicon.CUES)))
    for offset in range(CONTEXT_TOKENS, 0, -1):
        cue[cue_indices + offset], distance[cue_indices + offset] = (
            word_class[cue_indices],
            offset,
        )
    return cue, distance


@cache
def _build_character_flags() -> np.ndarray:
    all_chars = np.arange(0x110000, dtype="<u4").view("<U1")
    in_word = np.char.isalnum(all_chars) | (all_chars == "_")
    masks = {
        _DIGIT: np.isin(all_chars, list("0123456789")),
        _UPPER: np.char.isupper(all_chars),
        _LOWER: np.char.islower(all_chars),
        _NOT_HEX: in_word & ~np.isin(all_chars, list("0123456789abcdefABCDEF")),
        _IN_WORD: in_word,
        _SIGN: ~in_word & ~np.char.isspace(all_chars) | (all_chars == "\n"),
        _IN_CODE: in_word | np.isin(all_chars, list(_CODE_SIGNS)),
    }
    return sum(mask * np.uint8(flag) for flag, mask in masks.items())


@cache
def _build_character_hashes() -> np.ndarray:
    """Build a hash per code point. Those outside the Basic Multilingual Plane reuse its hashes."""
    hashes = mix64(np.arange(1, 2**16 + 1)).astype(np.uint32)
    hashes[ord("A") : ord("Z") + 1] = hashes[ord("a") : ord("z") + 1]
    return np.resize(hashes, 0x110000)


@cache
def _build_word_shapes() -> np.ndarray:
    """Build the shape lookup table, indexed by `[token_flags, starts_upper, is_long]`."""

    def classify_shape(token_flags: int, starts_upper: int, is_long: int) -> int:
        case_flags = token_flags & (_UPPER | _LOWER)
        if token_flags == _DIGIT:
            return TokenShape.NUMBER
        if token_flags & _DIGIT:
            base_shape = TokenShape.MIXED if token_flags & _NOT_HEX else TokenShape.HEX
            return (
                TokenShape.CAPITALS_AND_DIGITS if case_flags == _UPPER else base_shape
            ) + is_long
        if case_flags == _UPPER:
            return TokenShape.CAPITALS
        return TokenShape.CAPITALISED if starts_upper else TokenShape.LOWER_CASE

    return np.fromfunction(
        np.vectorize(classify_shape), (_IN_WORD, 2, 2), dtype=int
    ).astype(np.uint32)


@cache
def _build_size_classes() -> np.ndarray:
    """Build the length bucket lookup table, indexed by shape and length.

    Numbers use their digit count, encoded strings use a log scale, and words only distinguish one
    character from several.
    """
    lengths = np.arange(65, dtype=np.uint8)
    sizes = np.tile(np.minimum(lengths, 2), (max(TokenShape) + 1, 1))
    sizes[TokenShape.HEX : TokenShape.LONG_MIXED + 1] = np.frexp(lengths)[1]
    sizes[[TokenShape.NUMBER, TokenShape.LONG_CAPITALS_AND_DIGITS]] = np.minimum(
        lengths, 31
    )
    return sizes


@cache
def _build_lexicon_index() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their corresponding class ids."""
    word_lists = enumerate(lexicon.WORD_CLASSES.values(), 1)
    classes = {word: class_id for class_id, words in word_lists for word in words}
    code_points, starts = concat_code_points(list(classes))
    hashes = _hash_spans(code_points, starts, starts + list(map(len, classes)))
    order = np.argsort(hashes)
    return hashes[order], np.array(list(classes.values()), np.uint8)[order]
