"""Candidate segment generation and span-level feature extraction."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.common.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tallyhouse.llm.common.words import GOLDEN_GAMMA, mix64
from tallyhouse.llm.pii import lexicon
from tallyhouse.llm.pii.semi_crf import (
    FEATURE_BUCKETS,
    MAX_SEGMENT_TOKENS,
    CandidateSegments,
)
from tallyhouse.llm.pii.tokens import TokenShape, Tokens

# Long token runs are split into windows that overlap by more than one segment on each side.
_CORE, _MARGIN = 224, MAX_SEGMENT_TOKENS + 4
_TOKENS_PER_BATCH = 2**13

# Number of context tokens that features use on each side of a segment.
_CONTEXT_TOKENS = 2


class WindowBatch(NamedTuple):
    """Windows of `size` tokens starting at `first`. Each owns the segments starting in its core."""

    first: np.ndarray
    size: np.ndarray
    core_start: np.ndarray
    core_end: np.ndarray


def batch_windows(token_mask: np.ndarray) -> Iterator[WindowBatch]:
    """Split each run of selected tokens into windows, and batch windows of similar size."""
    start, end = np.flatnonzero(token_mask != np.roll(token_mask, 1)).reshape(-1, 2).T
    window_counts = -((start - end) // _CORE)
    start = np.repeat(start, window_counts)
    end = np.repeat(end, window_counts)
    core_start = start + _CORE * concat_ranges(0, window_counts)
    first = np.maximum(core_start - _MARGIN, start)
    size = np.minimum(core_start + _CORE + _MARGIN, end) - first
    pending = np.argsort(-size, kind="stable")
    while len(pending):
        batch, pending = np.split(pending, [_TOKENS_PER_BATCH // size[pending[0]]])
        yield WindowBatch(
            first[batch], size[batch], core_start[batch], core_start[batch] + _CORE
        )


def candidates(
    code_points: np.ndarray, tokens: Tokens, windows: WindowBatch
) -> CandidateSegments:
    """Return each window's segments of up to `MAX_SEGMENT_TOKENS` tokens that end in a word."""
    padded_sizes = windows.size + 2 * _CONTEXT_TOKENS
    window_tokens = tokens.take(
        concat_ranges(windows.first - _CONTEXT_TOKENS, padded_sizes)
    )
    window_starts = lengths_to_offsets(padded_sizes)[:-1] + _CONTEXT_TOKENS

    sequence = np.repeat(np.arange(len(window_starts)), windows.size)
    start = concat_ranges(window_starts, windows.size)
    is_word = window_tokens.shape > TokenShape.OTHER_SIGN
    is_valid_start = is_word[start] | np.isin(window_tokens.shape[start], list(b"+("))
    sizes = (
        np.minimum((window_starts + windows.size)[sequence] - start, MAX_SEGMENT_TOKENS)
        * is_valid_start
    )
    sequence = np.repeat(sequence, sizes)
    end = concat_ranges(start + 1, sizes)
    is_valid_end = is_word[end - 1]
    sequence = sequence[is_valid_end]
    start = np.repeat(start, sizes)[is_valid_end]
    end = end[is_valid_end]

    features = _segment_features(
        window_tokens, _Numbers.of(code_points, window_tokens), start, end
    )
    # Each sequence is terminated by the token after its window, which is never part of an entity.
    return CandidateSegments(
        windows.size + 1,
        sequence,
        start - window_starts[sequence],
        end - start,
        features,
    )


class _Numbers(NamedTuple):
    """Per-token features, including digit count and Luhn sums by parity of the following digits."""

    digits: np.ndarray
    luhn_sums: np.ndarray
    above_octet: np.ndarray
    opening: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray, tokens: Tokens) -> "_Numbers":
        lengths = tokens.end - tokens.start
        char_values = code_points[concat_ranges(tokens.start, lengths)].astype(
            np.int64
        ) - ord("0")
        digits = RaggedArray.of_lengths(char_values, lengths).where(
            (char_values >= 0) & (char_values <= 9)
        )
        values = digits.values
        digits_after = -concat_ranges(1 - digits.lengths, digits.lengths)

        def sum_by_token(per_digit: np.ndarray) -> np.ndarray:
            return RaggedArray(per_digit, digits.offsets).sums()

        doubled = 2 * values - 9 * (values > 4)
        luhn_sums = [
            sum_by_token(np.where(digits_after % 2 == parity, values, doubled))
            for parity in (0, 1)
        ]
        above_octet = sum_by_token(values * 10 ** np.minimum(digits_after, 3)) > 255
        # API keys start with an issuer-specific prefix.
        prefix = (
            code_points[tokens.start] << 8 ^ code_points[tokens.start + (lengths > 1)]
        ) + 1
        return cls(
            digits.lengths, np.array(luhn_sums), above_octet, prefix * (lengths >= 20)
        )


def _segment_features(
    tokens: Tokens, numbers: _Numbers, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    def capped_sum(values: np.ndarray, cap: int) -> np.ndarray:
        return np.minimum(_segment_sums(values, start, end), cap)

    last = end - 1
    is_attached = tokens.glued
    cue = tokens.cue[start]
    shape_hash = _hash_shape_sequence(tokens.shape, is_attached, start, end)
    sized_shape_hash = _hash_shape_sequence(tokens.sized_shape, is_attached, start, end)
    digit_counts = capped_sum(numbers.digits, 34)
    has_letters = tokens.shape > TokenShape.NUMBER
    class_ids = range(1, len(lexicon.WORD_CLASSES) + 1)
    class_bitmask = sum(
        capped_sum(tokens.word_class == class_id, 1) << class_id - 1
        for class_id in class_ids
    )
    word = np.where(numbers.digits > 0, tokens.sized_shape, tokens.word)
    is_repeated = has_letters & (tokens.word == np.roll(tokens.word, 1))
    left = (tokens.shape[start - 1], is_attached[start])
    right = (tokens.shape[end], is_attached[end])
    case_counts = capped_sum(tokens.shape == TokenShape.LOWER_CASE, 3), capped_sum(
        tokens.shape == TokenShape.CAPITALISED, 4
    )
    templates = [
        (end - start,),
        (sized_shape_hash,),
        (shape_hash,),
        (digit_counts, capped_sum(has_letters, 2)),
        (digit_counts, _passes_luhn(numbers, start, end)),
        (shape_hash, capped_sum(numbers.above_octet, 1)),
        (shape_hash, class_bitmask),
        (
            capped_sum(tokens.shape == ord("@"), 2),
            np.minimum(_segment_sums(~is_attached, start + 1, end), 3),
        ),
        (*case_counts, class_bitmask),
        (
            capped_sum(tokens.shape == ord("."), 3),
            case_counts[1],
            capped_sum(tokens.shape == TokenShape.CAPITALS, 1),
        ),
        (capped_sum(is_repeated | np.roll(is_repeated, -1), 1),),
        (numbers.opening[start],),
        (tokens.sized_shape[start], tokens.word_class[start]),
        (tokens.sized_shape[last], tokens.word_class[last]),
        (cue, tokens.cue_distance[start]),
        (cue, shape_hash),
        (cue, digit_counts),
        (cue, *left),
        (cue, *left, tokens.shape[start]),
        (word[start - 1],),
        (word[end],),
        (tokens.shape[start - 1], tokens.word_class[start - 1], tokens.shape[start]),
        (tokens.shape[end], tokens.word_class[end], tokens.shape[last]),
        (*left, tokens.shape[start]),
        (*right, tokens.shape[last]),
        (*left, is_attached[start] * is_attached[start - 1] * tokens.shape[start - 2]),
        (*right, is_attached[end] * is_attached[end + 1] * tokens.shape[end + 1]),
    ]
    features = np.empty((len(templates), len(start)), np.int32)
    for index, parts in enumerate(templates):
        feature_hash = np.full(len(start), index + 1, np.uint64)
        for part in parts:
            feature_hash = feature_hash * GOLDEN_GAMMA + part.astype(np.uint64)
        features[index] = mix64(feature_hash) % np.uint64(FEATURE_BUCKETS)
    return features


def _segment_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[end] - prefix_sums[start]


def _hash_shape_sequence(
    shapes: np.ndarray, is_attached: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Hash each segment's sequence of token shapes and whitespace positions."""
    hashes_by_size = [shapes.astype(np.uint64)]
    token_codes = (2 * shapes + is_attached).astype(np.uint64)
    for size in range(1, MAX_SEGMENT_TOKENS):
        hashes_by_size.append(
            hashes_by_size[-1] * GOLDEN_GAMMA + np.roll(token_codes, -size)
        )
    return np.stack(hashes_by_size)[end - start - 1, start]


def _passes_luhn(numbers: _Numbers, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Run the Luhn check per segment. Whether a digit is doubled depends on how many follow it."""
    parities = np.cumsum(numbers.digits) % 2
    even_sums, odd_sums = (
        _segment_sums(np.where(parities == parity, *numbers.luhn_sums), start, end)
        for parity in (0, 1)
    )
    return np.where(parities[end - 1], odd_sums, even_sums) % 10 == 0
