"""Labelling each block of a page as article or not, in the light of the whole page.

A block is read as the sum of the vectors of its tag path, the mean of the vectors of its hashed
words, and a few measures. A bidirectional LSTM runs over all blocks of the page, in the manner of
Leonhardt, Anand and Khosla (2020).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.learning import Adam, add_to_rows, iter_minibatches, sigmoid
from tallyhouse.llm.common.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tallyhouse.llm.common.words import tokenize_alphanumeric
from tallyhouse.llm.html.blocks import Block
from tallyhouse.llm.html.context import NUM_NUMERIC_FEATURES, measures, build_tag_paths
from tallyhouse.llm.html.lstm import BiLSTM

_EMBEDDING_ROWS = 2**15
_PATH_SIZE, _WORD_SIZE, _HIDDEN = 16, 4, 16
_PAGES_PER_STEP, _STEPS = 24, 350


@dataclass(frozen=True)
class _Features:
    """The blocks of several pages as numbers.

    Attributes:
        marks: per page, each mark's table row and the range of the page's blocks that have it.
        words: per block, the table rows of its words.
        lengths: how many blocks each page has.
    """

    marks: RaggedArray
    words: RaggedArray
    measures: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[list[Block]]) -> Self:
        texts = [block.text for block in chain.from_iterable(pages)]
        words = tokenize_alphanumeric(pa.array(texts, pa.string())).hashes()
        marks = list(map(_encode_markup_features, pages))
        measured = [row for page in pages for row in measures(page)]
        return cls(
            RaggedArray.of_lengths(
                np.concatenate([_encode_markup_features([]), *marks]),
                list(map(len, marks)),
            ),
            RaggedArray(
                (words.values % _EMBEDDING_ROWS).astype(np.int32), words.offsets
            ),
            np.array(measured, np.float32).reshape(-1, NUM_NUMERIC_FEATURES),
            np.array([len(page) for page in pages], int),
        )

    def take(self, pages: np.ndarray) -> Self:
        blocks = concat_ranges(
            lengths_to_offsets(self.lengths)[pages], self.lengths[pages]
        )
        marks = self.marks.take(pages)
        words = self.words.take(blocks)
        return type(self)(marks, words, self.measures[blocks], self.lengths[pages])

    def placed_marks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each mark's table row, and where its range starts and ends among all blocks."""
        rows, starts, ends = self.marks.values.T
        shifts = lengths_to_offsets(self.lengths)[self.marks.owners()]
        return rows, starts + shifts, ends + shifts


@dataclass(frozen=True)
class BlockLabeller:
    """Two embedding tables and the network. A mark or word never trained on adds nothing."""

    path_table: np.ndarray
    word_table: np.ndarray
    network: BiLSTM

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[list[Block], list[bool]]], seed: int = 0
    ) -> Self:
        """Train on pages, each with whether each of its blocks belongs to the article."""
        random = np.random.default_rng(seed)
        model = cls(
            np.zeros((_EMBEDDING_ROWS, _PATH_SIZE), np.float32),
            np.zeros((_EMBEDDING_ROWS, _WORD_SIZE), np.float32),
            BiLSTM.initial(
                _PATH_SIZE + _WORD_SIZE + NUM_NUMERIC_FEATURES, _HIDDEN, random
            ),
        )
        features = _Features.of([page for page, _ in examples])
        labels = np.concatenate([is_main for _, is_main in examples]).astype(np.float32)
        truth = RaggedArray.of_lengths(labels, features.lengths)
        adam = Adam(model.network.weights)
        for pages, left in iter_minibatches(
            len(examples), _PAGES_PER_STEP, _STEPS, random
        ):
            batch = features.take(pages)
            reading = model.network.read(model._vectors(batch), batch.lengths)
            mistakes = sigmoid(reading.logits) - truth.take(pages).values
            by_weight, by_vector = reading.gradients(mistakes / len(mistakes))
            adam.step(by_weight, 0.03 * left)
            model._move_tables(batch, -2.0 * left * by_vector)
        return model

    def is_main(self, pages: Sequence[list[Block]]) -> RaggedArray:
        """For each page, whether each of its blocks belongs to the article."""
        features = _Features.of(pages)
        logits = self.network.read(self._vectors(features), features.lengths).logits
        return RaggedArray.of_lengths(logits > 0, features.lengths)

    def _vectors(self, features: _Features) -> np.ndarray:
        words = _sums(self.word_table, features.words)
        words /= np.maximum(features.words.lengths, 1)[:, None]
        return np.hstack([self._path_vectors(features), words, features.measures])

    def _path_vectors(self, features: _Features) -> np.ndarray:
        """A running sum over the blocks, which a mark enters and leaves. None is ever forgotten."""
        rows, starts, ends = features.placed_marks()
        changes = np.zeros((len(features.words) + 1, _PATH_SIZE))
        add_to_rows(changes, starts, self.path_table[rows])
        add_to_rows(changes, ends, -self.path_table[rows])
        return changes[:-1].cumsum(axis=0).astype(np.float32)

    def _move_tables(self, features: _Features, by_block: np.ndarray) -> None:
        of_paths, of_words, _ = np.split(
            by_block, [_PATH_SIZE, _PATH_SIZE + _WORD_SIZE], axis=1
        )
        of_words = of_words / np.maximum(features.words.lengths, 1)[:, None]
        rows, starts, ends = features.placed_marks()
        running = np.insert(of_paths.cumsum(axis=0), 0, 0, axis=0)
        add_to_rows(self.path_table, rows, running[ends] - running[starts])
        add_to_rows(
            self.word_table, features.words.values, of_words[features.words.owners()]
        )


def _encode_markup_features(page: list[Block]) -> np.ndarray:
    """`_Features.marks` of one page: those of its paths, and three for each block itself."""
    marks, settings = build_tag_paths(page)
    numbers = [
        number for mark, start, end in marks for number in (_row(mark), start, end)
    ]
    for place, (setting, block) in enumerate(zip(settings, page)):
        for row in _leaf_embedding_indices(block.element.tag, setting.role):
            numbers += row, place, place + 1
    return np.array(numbers, np.int64).reshape(-1, 3)


@lru_cache(maxsize=2**8)
def _leaf_embedding_indices(tag: str, role: str) -> list[int]:
    return list(map(_row, (f"innermost:{role}", f"leaf:{tag}", f"leaf:{tag}:{role}")))


@lru_cache(maxsize=2**12)
def _row(mark: str) -> int:
    return crc32(mark.encode()) % _EMBEDDING_ROWS


def _sums(table: np.ndarray, rows: RaggedArray) -> np.ndarray:
    return RaggedArray(table.take(rows.values, axis=0), rows.offsets).sums()
