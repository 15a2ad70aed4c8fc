"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A sequence is split into labelled segments. Label 0 is a single token outside any entity. Scores
sum each entity's span-level feature weights and the transition weights between adjacent labels.
Entities are limited to `MAX_SEGMENT_TOKENS` tokens, so dynamic programming jointly finds the best
boundaries and labels in linear time. Computation is vectorised across all sequences in a batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyhouse.llm.common.learning import add_to_rows

MAX_SEGMENT_TOKENS = 16
FEATURE_BUCKETS = 2**18

_LOG_ZERO = np.float32(-1e9)

# (sequence index, first token, size, label)
Entity = tuple[int, int, int, int]


@dataclass(frozen=True)
class CandidateSegments:
    """Candidate entity segments for a batch of sequences.

    Attributes:
        lengths: number of tokens in each sequence.
        sequence, start, size: sequence index, first token and token count of each segment.
        features: hashed features with shape (templates, segments).
    """

    lengths: np.ndarray
    sequence: np.ndarray
    start: np.ndarray
    size: np.ndarray
    features: np.ndarray

    @property
    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lattice indices of each segment."""
        return self.start + self.size - 1, self.size - 1, self.sequence


@dataclass(frozen=True)
class SemiCRF:
    """Semi-Markov CRF with a (feature, entity label) weight matrix and a transition matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[CandidateSegments, list[Entity]]],
        num_entity_types: int,
        epochs: int = 2,
    ) -> Self:
        """Train with AdaGrad to maximise the likelihood of the true entities (labelled from 1)."""
        model = cls(
            np.zeros((FEATURE_BUCKETS, num_entity_types), np.float32),
            np.zeros((num_entity_types + 1, num_entity_types + 1), np.float32),
        )
        # Start from the prior that entities are rare, which speeds up convergence.
        model.transitions[:, 1:] = -8
        grad_sq_sums = np.full_like(model.weights, 1.0), np.full_like(
            model.transitions, 1.0
        )
        for _ in range(epochs):
            for candidates, entities in batches:
                rows, weight_grad, transition_grad = model.gradients(
                    candidates, entities
                )
                grad_sq_sums[0][rows] += weight_grad**2
                model.weights[rows] -= weight_grad / np.sqrt(grad_sq_sums[0][rows])
                grad_sq_sums[1][:] += transition_grad**2
                model.transitions[:] -= 0.3 * transition_grad / np.sqrt(grad_sq_sums[1])
        return model

    def best_entities(self, candidates: CandidateSegments) -> list[Entity]:
        """Return the entities in each sequence's best segmentation, using Viterbi decoding."""
        lattice = self.lattice(candidates)
        alpha_end, alpha_start = self._forward(lattice, np.max)
        entities = []
        sequences = np.arange(len(candidates.lengths))
        ends = candidates.lengths
        labels = alpha_end[ends, sequences].argmax(axis=1)
        while len(sequences):
            starts = ends[:, None] - 1 - np.arange(MAX_SEGMENT_TOKENS)
            scores = alpha_start[starts.clip(0), sequences[:, None], labels[:, None]]
            sizes = (scores + lattice[ends - 1, :, sequences, labels]).argmax(
                axis=1
            ) + 1
            ends = ends - sizes
            entities += np.stack([sequences, ends, sizes, labels], axis=1)[
                labels > 0
            ].tolist()
            labels = (alpha_end[ends, sequences] + self.transitions.T[labels]).argmax(
                axis=1
            )
            sequences = sequences[ends > 0]
            labels = labels[ends > 0]
            ends = ends[ends > 0]
        return sorted(map(tuple, entities))

    def lattice(self, candidates: CandidateSegments) -> np.ndarray:
        """Return segment scores indexed by (last token, size - 1, sequence, label)."""
        shape = candidates.lengths.max(), MAX_SEGMENT_TOKENS, len(candidates.lengths)
        lattice = np.full((*shape, len(self.transitions)), _LOG_ZERO)
        lattice[:, 0, :, 0] = 0
        scores = sum(
            self.weights.take(feature, axis=0) for feature in candidates.features
        )
        lattice[*candidates.cells, 1:] = scores
        return lattice

    def gradients(
        self, candidates: CandidateSegments, entities: list[Entity]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return affected weight rows, and weight and transition gradients (expected - observed)."""
        lattice = self.lattice(candidates)
        lengths = candidates.lengths
        alpha_end, alpha_start = self._forward(lattice, _logsumexp)
        beta_end, beta_start = self._backward(lattice, lengths)
        log_z = _logsumexp(alpha_end[lengths, np.arange(len(lengths))], axis=1)[:, None]

        sequence = candidates.sequence
        start = candidates.start
        context_scores = (
            alpha_start[start, sequence] + beta_end[start + candidates.size, sequence]
        )
        segment_grad = np.exp(
            context_scores + lattice[candidates.cells] - log_z[sequence]
        )
        transition_log_probs = (
            (alpha_end[1:] - log_z)[..., None]
            + self.transitions
            + beta_start[1:, :, None]
        )
        transition_grad = np.exp(transition_log_probs).sum(axis=(0, 1))
        transition_grad[0] += np.exp(self.transitions[0] + beta_start[0] - log_z).sum(
            axis=0
        )

        labels = [[0] * length for length in lengths]
        for seq_index, first_token, size, label in sorted(entities, reverse=True):
            segment_grad[
                (sequence == seq_index)
                & (start == first_token)
                & (candidates.size == size),
                label,
            ] -= 1
            labels[seq_index][first_token : first_token + size] = [label]
        for path in labels:
            np.subtract.at(transition_grad, ([0, *path[:-1]], path), 1)

        is_significant = np.abs(segment_grad[:, 1:]).max(axis=1) > 1e-4
        rows, feature_indices = np.unique(
            candidates.features[:, is_significant], return_inverse=True
        )
        weight_grad = np.zeros((len(rows), self.weights.shape[1]), np.float32)
        add_to_rows(
            weight_grad,
            feature_indices,
            np.tile(segment_grad[is_significant, 1:], (len(candidates.features), 1)),
        )
        return rows, weight_grad, transition_grad

    def _forward(self, lattice: np.ndarray, combine) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores for segments ending at, and starting at, each token boundary."""
        alpha_end = np.full((len(lattice) + 1, *lattice.shape[2:]), _LOG_ZERO)
        alpha_start = np.empty_like(alpha_end)
        alpha_start[0] = self.transitions[0]
        for end in range(1, len(alpha_end)):
            max_size = min(end, MAX_SEGMENT_TOKENS)
            start_scores = alpha_start[end - max_size : end][::-1]
            alpha_end[end] = combine(start_scores + lattice[end - 1, :max_size], axis=0)
            alpha_start[end] = combine(
                alpha_end[end].T[:, :, None] + self.transitions[:, None], axis=0
            )
        return alpha_end, alpha_start

    def _backward(
        self, lattice: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return backward scores at each token boundary, by previous label and by next label."""
        beta_end = np.full((len(lattice) + 1, *lattice.shape[2:]), _LOG_ZERO)
        beta_start = beta_end.copy()
        beta_end[-1, lengths == len(lattice)] = 0
        for start in reversed(range(len(lattice))):
            sizes = np.arange(min(MAX_SEGMENT_TOKENS, len(lattice) - start))
            beta_start[start] = _logsumexp(
                lattice[start + sizes, sizes] + beta_end[start + 1 + sizes], 0
            )
            beta_end[start] = _logsumexp(
                beta_start[start].T[:, :, None] + self.transitions.T[:, None], 0
            )
            beta_end[start, lengths == start] = 0
        return beta_end, beta_start


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_value, -30)).sum(axis=axis)
    ) + max_value.squeeze(axis)
