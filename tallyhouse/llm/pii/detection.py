"""PII detection and masking over full documents. No step requires a shuffle.

Regex patterns produce the base spans, which are always kept. A semi-Markov CRF adds what they miss:
names, street addresses, account and ID numbers, dates of birth, credentials, and other formats of
the base PII types. The model scores every token of every text; see `screen`.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.common.batches import (
    text_or_empty,
    sanitize_utf8,
    with_batch_columns,
)
from tallyhouse.llm.pii.examples import generate_synthetic_examples
from tallyhouse.llm.pii.model import SpanModel
from tallyhouse.llm.pii.patterns import PII_TYPES, Span, find_base_spans

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_base": pa.bool_(),
        }
    )
)

_NUM_SYNTHETIC_EXAMPLES = 6000

# Prefilter: every base pattern match contains a digit or an `@`.
_DIGIT_OR_AT = "[0-9@]"

# A (span, is_base) pair.
Finding = tuple[Span, bool]


def find_pii(
    docs: DataFrame, model: SpanModel | None = None, text: str = "text"
) -> DataFrame:
    """Add a `spans` array of (`kind`, `start`, `end`, `is_base`), sorted by start, then kind.

    Offsets are in code points and `end` is exclusive. Spans may overlap. Null or empty text has no
    spans, and long text is not truncated. Rows are processed independently, including duplicates.
    Input columns are preserved, except one named `spans`. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model or built_in_model()
    )

    def detect_batch(texts: pa.Array) -> dict:
        spans = [
            [(*span, is_base) for span, is_base in findings]
            for findings in detect_spans(texts, broadcast_model.value)
        ]
        return {"spans": pa.array(spans, _ARROW_SPANS_TYPE)}

    return with_batch_columns(
        docs, text_or_empty(text), detect_batch, f"spans {_SPANS_TYPE}"
    )


def mask_pii(
    docs: DataFrame, model: SpanModel | None = None, text: str = "text"
) -> DataFrame:
    """Replace each span detected by `find_pii` with a type placeholder such as `<EMAIL>`.

    Overlapping spans are merged and take the type of the first. Null and empty text is unchanged,
    and long text is not truncated. Rows are masked independently, including duplicates. All other
    columns are preserved regardless of name. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model or built_in_model()
    )

    def mask_batch(texts: pa.Array) -> dict:
        findings = detect_spans(texts.fill_null(""), broadcast_model.value)
        masked = [
            _mask_text(texts[row].as_py(), spans)
            for row, spans in enumerate(findings)
            if spans
        ]
        has_pii = pa.array([bool(spans) for spans in findings])
        return {
            text: pc.replace_with_mask(texts, has_pii, pa.array(masked, texts.type))
        }

    return with_batch_columns(docs, sanitize_utf8(text), mask_batch, f"`{text}` string")


@cache
def built_in_model() -> SpanModel:
    """Return the default model, trained on synthetic examples once per process."""
    return SpanModel.fit(list(generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES)))


def detect_spans(texts: pa.Array, model: SpanModel) -> list[list[Finding]]:
    """Return the sorted PII findings for each text."""
    text_list = texts.to_pylist()
    may_match = pc.match_substring_regex(texts, _DIGIT_OR_AT).to_pylist()
    return [
        _merge_spans(
            find_base_spans(text) if should_search else [], model_spans, len(text)
        )
        for text, should_search, model_spans in zip(
            text_list, may_match, model.spans(text_list)
        )
    ]


def _merge_spans(
    base_spans: list[Span], model_spans: list[Span], text_length: int
) -> list[Finding]:
    """Combine the base spans with any model spans they do not fully cover."""
    covered = np.zeros(text_length, bool)
    for _, start, end in base_spans:
        covered[start:end] = True
    extra_spans = [
        span for span in model_spans if not covered[span.start : span.end].all()
    ]
    findings = [(span, True) for span in base_spans] + [
        (span, False) for span in extra_spans
    ]
    return sorted(
        findings,
        key=lambda finding: (finding[0].start, PII_TYPES.index(finding[0].kind)),
    )


def _mask_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for (kind, start, end), _ in findings:
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
