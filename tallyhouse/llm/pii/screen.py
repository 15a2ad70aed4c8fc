"""Prefilter for the span model that scores how likely each token is to be part of an entity.

Scoring every span would cost roughly 100 times as much as scanning the text. As in coarse-to-fine
parsing (Charniak and Johnson, 2005), a cheap model scores every token first, and spans are pruned
only where a token is very unlikely. It is trained on the same examples as the CRF. Its features
include word lists, and it has no bias term, so tokens with unseen features are not pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyhouse.llm.common.learning import sigmoid
from tallyhouse.llm.pii.tokens import Tokens

_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x85EBCA6B)
_TRAINING_STEPS = 40


@dataclass(frozen=True)
class TokenPrefilter:
    """Logistic regression over hashed features. Tokens with log odds below `floor` are pruned."""

    weights: np.ndarray
    floor: float = -4.0

    @classmethod
    def fit(cls, tokens: Tokens, in_entity: np.ndarray) -> Self:
        """Train with AdaGrad to minimise log loss with light L2 regularisation."""
        buckets, feature_indices = np.unique(
            np.stack(list(_hash_features(tokens))), return_inverse=True
        )
        feature_indices = feature_indices.reshape(-1, len(tokens))
        weights = np.zeros(len(buckets))
        grad_sq_sums = np.ones(len(buckets))
        for _ in range(_TRAINING_STEPS):
            residuals = sigmoid(weights[feature_indices].sum(axis=0)) - in_entity
            gradient = (
                sum(
                    np.bincount(indices, residuals, len(buckets))
                    for indices in feature_indices
                )
                + 0.1 * weights
            )
            grad_sq_sums += gradient**2
            weights -= gradient / np.sqrt(grad_sq_sums)
        return cls(np.bincount(buckets, weights, 2**_HASH_BITS).astype(np.float32))

    def passes(self, tokens: Tokens) -> np.ndarray:
        """Return a mask of tokens that may be part of an entity, filling single-token gaps."""
        above_threshold = (
            sum(map(self.weights.take, _hash_features(tokens))) > self.floor
        )
        return (
            above_threshold | np.roll(above_threshold, 1) & np.roll(above_threshold, -1)
        ) & (tokens.shape != ord("\n"))


def _hash_features(tokens: Tokens) -> Iterator[np.ndarray]:
    token_type = (tokens.shape * 32 + tokens.word_class) * 2 + tokens.glued
    prev_type = np.roll(token_type, 1)
    next_type = np.roll(token_type, -1)
    features = (
        tokens.sized_shape,
        tokens.cue * np.uint32(8) + tokens.cue_distance,
        prev_type,
        next_type,
        prev_type * _HASH_MULTIPLIER + next_type,
        np.roll(token_type, 2) * _HASH_MULTIPLIER + prev_type,
        np.roll(token_type, -2) * _HASH_MULTIPLIER + next_type,
        np.roll(token_type, -3) * _HASH_MULTIPLIER + next_type,
    )
    for index, feature in enumerate(features):
        yield (
            (token_type * 8 + index) * _HASH_MULTIPLIER ^ feature
        ) * _HASH_MULTIPLIER >> 32 - _HASH_BITS
