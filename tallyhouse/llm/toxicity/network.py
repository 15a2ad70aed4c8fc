"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's embedding is the sum of several rows of one table: two indexed by the word's hash, to limit
the impact of a single collision, and one per stem, which is shared with the word's inflections.
Filters of several widths are convolved over the whole text, max-pooled, and fed to a logistic
output unit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.learning import Adam, add_to_rows, iter_minibatches, sigmoid
from tallyhouse.llm.common.ragged import RaggedArray, run_offsets
from tallyhouse.llm.common.words import tokenize_alphanumeric

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8

_STEM_BYTES = (4, 5, 6, 7)
_WORD_ROWS, _STEM_ROWS = 2**19, 2**18
_PADDING_ROW = _WORD_ROWS + _STEM_ROWS
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)

# Positions of the widest window that each filter uses, with shape (filters, positions, 1).
_KERNEL_MASK = (
    np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] > np.arange(_MAX_KERNEL_WIDTH)
)[:, :, None]

_WORDS_AT_ONCE = 2**14
_TRAINING_BATCH_SIZE = 32
_EPOCHS, _FEWEST_STEPS = 3, 150
_WEIGHT_RATE, _ROW_RATE = 0.03, 0.0005

# The z-score a word's association with label 1 must exceed to get a nonzero initial embedding.
_WILSON_Z = 3.0


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as input for the network.

    Attributes:
        rows: the embedding table rows of each distinct word and of the padding token.
        words: each text as indices into `rows`, padded so that filters never span two texts.
    """

    rows: np.ndarray
    words: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize and hash a batch of texts."""
        tokens = tokenize_alphanumeric(texts)
        hashes = tokens.hashes()
        encoded = pa.array(hashes.values).dictionary_encode()
        vocab = encoded.dictionary.to_numpy()
        token_ids = encoded.indices.to_numpy()
        occurrence_indices = np.empty(len(vocab), np.int64)
        occurrence_indices[token_ids] = np.arange(len(token_ids))

        rows = np.full((len(vocab) + 1, 2 + len(_STEM_BYTES)), _PADDING_ROW, np.int32)
        rows[:-1, :2] = vocab.view(np.uint32).reshape(-1, 2) % _WORD_ROWS
        for column, size in enumerate(_STEM_BYTES, start=2):
            rows[:-1, column] = (
                tokens.stems(occurrence_indices, size) % _STEM_ROWS + _WORD_ROWS
            )
        padded = np.insert(
            token_ids, np.repeat(hashes.offsets[1:], _MAX_KERNEL_WIDTH), len(vocab)
        )
        return cls(
            rows, RaggedArray.of_lengths(padded, hashes.lengths + _MAX_KERNEL_WIDTH)
        )

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        """Concatenate one or more encoded batches."""
        row_offsets = accumulate((len(batch.rows) for batch in batches), initial=0)
        local_ids = [batch.words.values for batch in batches]
        token_ids = RaggedArray.of_lengths(
            np.concatenate(local_ids), list(map(len, local_ids))
        )
        for batch_token_ids, offset in zip(token_ids, row_offsets):
            batch_token_ids += offset
        lengths = np.concatenate([batch.words.lengths for batch in batches])
        rows = np.concatenate([batch.rows for batch in batches])
        return cls(rows, RaggedArray.of_lengths(token_ids.values, lengths))

    def take(self, indices: np.ndarray) -> Self:
        """Return the texts at the given indices."""
        token_ids = np.concatenate(
            [self.words.values[:0], *(self.words[i] for i in indices)]
        )
        return type(self)(
            self.rows, RaggedArray.of_lengths(token_ids, self.words.lengths[indices])
        )

    def rows_between(self, start: int, stop: int | None) -> np.ndarray:
        """Return the embedding table rows for a slice of the flattened token sequence."""
        return self.rows.take(self.words.values[start:stop], axis=0)


@dataclass(frozen=True)
class TextCNN:
    """A text CNN with an embedding `table` and dense `weights` for the filters and output layer."""

    table: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, texts: EncodedTexts, labels: np.ndarray, seed: int = 0) -> Self:
        """Train on texts with binary labels, minimizing cross-entropy loss."""
        rng = np.random.default_rng(seed)
        model = cls._initial(_positive_label_association(texts, labels), rng)
        if labels.all() or not labels.any():
            model.weights["output"][:] = 0
            model.weights["output_bias"][:] = 5 if labels.any() else -5
            return model
        optimizer = Adam(model.weights)
        steps = max(_FEWEST_STEPS, _EPOCHS * len(labels) // _TRAINING_BATCH_SIZE)
        for batch, lr_scale in iter_minibatches(
            len(labels), _TRAINING_BATCH_SIZE, steps, rng
        ):
            rows, row_grads, weight_grads = model.gradients(
                texts.take(batch), labels[batch]
            )
            optimizer.step(weight_grads, _WEIGHT_RATE * lr_scale)
            add_to_rows(model.table, rows, -_ROW_RATE * lr_scale * row_grads)
            model.table[_PADDING_ROW] = 0
        return model

    def probabilities(self, texts: EncodedTexts) -> np.ndarray:
        """Predict each text's probability of label 1, processing tokens in bounded chunks."""
        pooled = np.zeros((len(texts.words), len(_KERNEL_MASK)), np.float32)
        text_ids = texts.words.owners()
        for start in range(0, len(text_ids), _WORDS_AT_ONCE):
            chunk_text_ids = text_ids[start : start + _WORDS_AT_ONCE]
            offsets = run_offsets(chunk_text_ids)[:-1]
            rows = texts.rows_between(
                start, start + len(chunk_text_ids) + _MAX_KERNEL_WIDTH - 1
            )
            feature_maps = self._responses(
                self._vectors(rows), len(chunk_text_ids), rows[:, 0]
            )
            chunk_max = np.maximum.reduceat(feature_maps, offsets, axis=1).T
            pooled[chunk_text_ids[offsets]] = np.maximum(
                pooled[chunk_text_ids[offsets]], chunk_max
            )
        return sigmoid(self._logits(pooled).astype(np.float64))

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Backpropagate the summed loss. Return row indices, row gradients and weight gradients."""
        rows = texts.rows_between(0, None)
        offsets = texts.words.offsets
        embeddings = self._vectors(rows)
        feature_maps = self._responses(embeddings, len(rows), rows[:, 0])
        maps_by_text = np.split(feature_maps, offsets[1:-1], axis=1)
        max_positions = offsets[:-1, None] + np.stack(
            [maps.argmax(axis=1) for maps in maps_by_text]
        )
        pooled = np.maximum(
            feature_maps[np.arange(len(_KERNEL_MASK)), max_positions], 0
        )

        logit_grads = (sigmoid(self._logits(pooled)) - labels).astype(np.float32)
        pooled_grads = logit_grads[:, None] * self.weights["output"] * (pooled > 0)
        windows = max_positions[:, :, None] + np.arange(_MAX_KERNEL_WIDTH)
        embedding_grads = pooled_grads[:, :, None, None] * self.weights["filters"]
        weight_grads = {
            "filters": np.einsum("tf,tfpd->fpd", pooled_grads, embeddings[windows])
            * _KERNEL_MASK,
            "filter_bias": pooled_grads.sum(axis=0),
            "output": logit_grads @ pooled,
            "output_bias": logit_grads.sum(keepdims=True),
        }
        return (
            rows[windows],
            np.repeat(embedding_grads, rows.shape[1], axis=2),
            weight_grads,
        )

    @classmethod
    def _initial(cls, association: np.ndarray, rng: np.random.Generator) -> Self:
        """Initialize embedding dimension 0 to the label association, and each filter to detect it.

        With max pooling, only a filter's highest-scoring window receives a gradient. Under random
        initialization, that window would rarely contain the few informative words of a long text.
        """
        table = np.zeros((_PADDING_ROW + 1, EMBEDDING_DIM), np.float32)
        table[:_PADDING_ROW, 0] = association[:_PADDING_ROW]
        filters = rng.normal(
            0, 0.1, (len(_KERNEL_MASK), _MAX_KERNEL_WIDTH, EMBEDDING_DIM)
        )
        filters[:, :, 0] += 1 / _KERNEL_MASK.sum(axis=1)
        weights = {
            "filters": filters * _KERNEL_MASK,
            "filter_bias": rng.uniform(-0.2, 0.05, len(_KERNEL_MASK)),
            "output": rng.uniform(0, 0.4, len(_KERNEL_MASK)),
            "output_bias": np.array([-2.0]),
        }
        return cls(
            table, {name: value.astype(np.float32) for name, value in weights.items()}
        )

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        """Look up word embeddings, zero-padded so that a window can start at the last word."""
        embeddings = np.zeros(
            (len(rows) + _MAX_KERNEL_WIDTH - 1, EMBEDDING_DIM), np.float32
        )
        for indices in rows.T:
            embeddings[: len(rows)] += self.table.take(indices, axis=0)
        return embeddings

    def _responses(
        self, embeddings: np.ndarray, count: int, hash_rows: np.ndarray
    ) -> np.ndarray:
        """Compute (filters, windows) feature maps, masking windows that start at padding."""
        windows = np.hstack(
            [embeddings[pos : pos + count] for pos in range(_MAX_KERNEL_WIDTH)]
        )
        feature_maps = (
            self.weights["filters"].reshape(len(_KERNEL_MASK), -1) @ windows.T
        )
        feature_maps += self.weights["filter_bias"][:, None]
        feature_maps[:, hash_rows[:count] == _PADDING_ROW] = -np.inf
        return feature_maps

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return pooled @ self.weights["output"] + self.weights["output_bias"]


def _positive_label_association(texts: EncodedTexts, labels: np.ndarray) -> np.ndarray:
    """Score each table row from 0 to 1 by how far its texts' positive rate exceeds the base rate.

    Uses the lower bound of a Wilson interval, so rare words get little weight.
    """
    counts = np.zeros((2, _PADDING_ROW + 1), np.float32)
    for token_ids, label in zip(texts.words, labels):
        counts[label, texts.rows[token_ids]] += 1
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    positive = counts[1]
    total = np.maximum(counts.sum(axis=0), 1)
    margin = _WILSON_Z * np.sqrt(positive * counts[0] / total + _WILSON_Z**2 / 4)
    lower_bound = (positive + _WILSON_Z**2 / 2 - margin) / (total + _WILSON_Z**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
