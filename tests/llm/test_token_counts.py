"""Test token counts against the tokenizer library applied to each unsplit text."""

from collections.abc import Callable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from tallyhouse.errors import InputError
from tallyhouse.llm import queries
from tallyhouse.llm.tokens import counts
from tallyhouse.llm.tokens.counts import BatchConfig, TokenCounter, count_tokens
from tallyhouse.llm.tokens.vocabulary import read_tokenizer_file
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows, get_physical_plan

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"  \n\t.,'!7éÉ×Σİ́\xa0▁語🙂\x00",
    *("the", "The", " of", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "<s>"),
]


@cache
def library_count(name: str) -> Callable[[str], int]:
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_proto=read_tokenizer_file(name))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@cache
def cutting_everywhere(name: str, reuse_words: bool) -> TokenCounter:
    batch_config = BatchConfig(segment_bytes=2, batch_bytes=40, reuse_words=reuse_words)
    return TokenCounter(
        name[name.index(".") :], read_tokenizer_file(name), batch_config
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5),
    st.booleans(),
)
def test_splitting_preserves_token_counts(name, texts, reuse_words):
    actual = cutting_everywhere(name, reuse_words)(pa.array(texts, pa.string()))
    assert actual.tolist() == list(map(library_count(name), texts))


def test_splits_only_long_texts_at_safe_boundaries():
    texts = pa.array(["ab cd", "", "ab cd ef gh ij", "abcdefghijklm no"])
    segments, offsets = counts.split_at_safe_boundaries(
        texts, lambda data: data[1:] == ord(" "), 5
    )
    assert segments.to_pylist() == [
        b"ab cd",
        b"ab cd",
        b" ef gh",
        b" ij",
        b"abcdefghijklm",
        b" no",
    ]
    assert offsets.tolist() == [0, 1, 1, 4, 6]


def test_batches_are_balanced_by_bytes_not_rows():
    batches = counts.balanced_batches(
        pa.array(["x" * 35] * 2 + ["x"] * 140), most_bytes=100
    )
    assert list(map(len, batches)) == [2, 70, 70]


def test_tokenizer_with_unknown_step_gets_unsplit_texts_without_padding_or_truncation():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Replace("one two", "three")
    tokenizer.enable_truncation(4)
    tokenizer.enable_padding(length=4)
    counter = TokenCounter(
        ".json", tokenizer.to_str().encode(), BatchConfig(segment_bytes=2)
    )
    assert counter(pa.array(["one two", " one two" * 9])).tolist() == [1, 9]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_count_tokens_handles_edge_cases(spark, name):
    docs = documents(spark, make_edge_case_rows()).selectExpr(
        "*", "'extra' AS n_tokens"
    )
    counts_df = count_tokens(docs, name)
    assert counts_df.columns == [*docs.columns, "n_bytes"]
    expected = [
        (doc_id, text, len((text or "").encode()), library_count(name)(text or ""))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows(counts_df["doc_id", "text", "n_bytes", "n_tokens"], expected)


def test_count_tokens_handles_empty_input_and_rejects_unsupported_format(spark):
    assert count_tokens(documents(spark, []), TOKENIZERS[0]).collect() == []
    with pytest.raises(InputError, match="must end in"):
        count_tokens(documents(spark, []), "byte_bpe_50k.tiktoken")


def test_job_counts_tokens_for_every_document_without_shuffle(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    token_counts = [library_count(TOKENIZERS[0])(doc["text"] or "") for doc in docs]
    actual = queries.token_counts(spark, data_dir, limit=token_counts[0])
    assert "Exchange" not in get_physical_plan(actual)
    expected = [
        (
            doc["doc_id"],
            len((doc["text"] or "").encode()),
            n_tokens,
            n_tokens > token_counts[0],
        )
        for doc, n_tokens in zip(docs, token_counts)
    ]
    assert_rows(actual, expected)
