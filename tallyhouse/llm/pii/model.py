"""Model-based PII detection: a token-level prefilter followed by a semi-Markov CRF."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyhouse.llm.common.ragged import concat_ranges
from tallyhouse.llm.pii import segments
from tallyhouse.llm.pii.patterns import PII_TYPES, Span
from tallyhouse.llm.pii.screen import TokenPrefilter
from tallyhouse.llm.pii.semi_crf import CandidateSegments, Entity, SemiCRF
from tallyhouse.llm.pii.tokens import Tokens, concat_code_points, tokenise

Example = tuple[str, list[Span]]

_TRAINING_BATCH_SIZE = 48


@dataclass(frozen=True)
class SpanModel:
    """Predicts typed PII spans in full texts. Predictions for each text are independent."""

    screen: TokenPrefilter
    field: SemiCRF

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> Self:
        """Train on labelled texts. Spans that do not match a candidate segment are skipped."""
        _, tokens, _, in_entity = _tokenise_examples(examples)
        prefilter = TokenPrefilter.fit(tokens, in_entity)
        batches = [
            batch
            for start in range(0, len(examples), _TRAINING_BATCH_SIZE)
            for batch in _training_batches(
                examples[start : start + _TRAINING_BATCH_SIZE], prefilter
            )
        ]
        return cls(prefilter, SemiCRF.fit(batches, len(PII_TYPES)))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans from each text's highest-scoring segmentation."""
        code_points, text_starts = concat_code_points(texts)
        tokens = tokenise(code_points)
        spans_by_text = [[] for _ in texts]
        for windows in segments.batch_windows(self.screen.passes(tokens)):
            candidates = segments.candidates(code_points, tokens, windows)
            for window, offset, size, label in self.field.best_entities(candidates):
                first_token = windows.first[window] + offset
                if windows.core_start[window] <= first_token < windows.core_end[window]:
                    bounds = np.array(
                        [tokens.start[first_token], tokens.end[first_token + size - 1]]
                    )
                    row = np.searchsorted(text_starts, bounds[0], side="right") - 1
                    spans_by_text[row].append(
                        Span(
                            PII_TYPES[label - 1], *(bounds - text_starts[row]).tolist()
                        )
                    )
        return spans_by_text


def _tokenise_examples(
    examples: Sequence[Example],
) -> tuple[np.ndarray, Tokens, np.ndarray, np.ndarray]:
    """Return code points, tokens, (first token, size, label) per entity, and an in-entity mask."""
    code_points, text_starts = concat_code_points([text for text, _ in examples])
    tokens = tokenise(code_points)
    spans = [
        (offset + start, offset + end, PII_TYPES.index(kind) + 1)
        for offset, (_, text_spans) in zip(text_starts, examples)
        for kind, start, end in text_spans
    ]
    start, end, label = np.array(spans, np.int64).reshape(-1, 3).T
    first_token, end_token = np.searchsorted(tokens.start, [start, end])
    in_entity = np.zeros(len(tokens), bool)
    in_entity[concat_ranges(first_token, end_token - first_token)] = True
    return (
        code_points,
        tokens,
        np.column_stack([first_token, end_token - first_token, label]),
        in_entity,
    )


def _training_batches(
    examples: Sequence[Example], prefilter: TokenPrefilter
) -> Iterator[tuple[CandidateSegments, list[Entity]]]:
    """Yield CRF batches, adding adjacent tokens as negatives in case they pass at inference."""
    code_points, tokens, entities, in_entity = _tokenise_examples(examples)
    token_mask = prefilter.passes(tokens) | in_entity
    token_mask = (token_mask | np.roll(token_mask, 1) | np.roll(token_mask, -1)) & (
        tokens.shape != ord("\n")
    )
    labels = {
        (first_token, size): label for first_token, size, label in entities.tolist()
    }
    for windows in segments.batch_windows(token_mask):
        candidates = segments.candidates(code_points, tokens, windows)
        first_tokens = windows.first[candidates.sequence] + candidates.start
        positions = candidates.sequence, candidates.start, candidates.size, first_tokens
        yield candidates, [
            (sequence, start, size, labels[first_token, size])
            for sequence, start, size, first_token in np.transpose(positions).tolist()
            if (first_token, size) in labels
        ]
