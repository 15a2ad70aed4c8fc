"""Tests for word hashing, batch slicing, Bloom filters and connected components."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tallyhouse.llm.common import batches, bloom
from tallyhouse.llm.common.sampling import draw
from tallyhouse.llm.common.words import tokenize_alphanumeric, tokenize_whitespace
from tallyhouse.llm.dedup import components
from tests.llm.plain import find_component_ids
from tests.support import assert_rows, create_df


@given(st.lists(st.text("aAbé \n\x00", max_size=30), max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    hashes = tokenize_whitespace(pa.array(["skipped", *texts])[1:]).hashes()
    words = [text.encode().lower().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(
        zip(hashes.values.tolist(), (word for doc_words in words for word in doc_words))
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    hashes = tokenize_alphanumeric(
        pa.array(["«ÉCOLE»—Straße!!", "école straße"])
    ).hashes()
    assert hashes[0].tolist() == hashes[1].tolist()


def test_stems_match_iff_words_share_a_prefix():
    words = tokenize_alphanumeric(pa.array(["Insult insulting insist in"]))
    short_stems, long_stems = (set(words.stems(np.arange(4), size)) for size in (3, 6))
    assert (len(short_stems), len(long_stems)) == (
        2,
        3,
    ) and not short_stems & long_stems


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    # Synthetic input with a truncated multi-byte character.
    df = create_df(spark, "text binary", [(b"caf\xc3",), (None,)])
    text_col = batches.text_or_empty("text")
    result_df = batches.with_batch_columns(
        df, text_col, lambda texts: {"text": texts.to_pylist()}, "text string"
    )
    assert_rows(result_df, [("caf\N{REPLACEMENT CHARACTER}",), ("",)])


def test_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abc"] * 9 + ["x" * 50, "", None]
    chunks = list(batches.slices([pa.record_batch({"text": texts})], "text"))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 4


@pytest.mark.parametrize("filter_bytes, most_mistakes", [(2**27, 100), (2**13, 20_000)])
def test_duplicate_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, monkeypatch, filter_bytes, most_mistakes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    # One hot key covers a third of the rows, and 500 other keys are duplicated across partitions.
    df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "if(id < 40000, id % 39500, -1) v"
    )
    filtered_df = df.where(bloom.build_bloom_filter(df, col("v"), times=2))
    duplicates, false_positives = filtered_df.selectExpr(
        "count_if(v < 500)", "count_if(v >= 500)"
    ).first()
    assert duplicates == 21_000 and false_positives <= most_mistakes


@pytest.mark.parametrize("rows", [3, 100, 10**6])
def test_sample_selects_rows_with_lowest_hashes(spark, rows):
    df = spark.range(0, 20_000, numPartitions=5)
    expected = df.orderBy(xxhash64("id")).limit(rows).collect()
    assert draw(df, rows, "id").collect() == expected


def test_bloom_anti_join_keeps_only_unmatched_rows(spark):
    df = create_df(
        spark, "v string, k bigint", [("a", 1), ("b", 1), ("c", 2), ("d", None)]
    )
    excluded_keys_df = create_df(spark, "k int", [(1,), (1,), (7,), (None,)])
    assert_rows(bloom.bloom_anti_join(df, excluded_keys_df, "k"), [("c", 2)])


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_connected_components_match_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = find_component_ids(range(20), edges)
    assert components.label_components(left, right, 20).tolist() == list(
        expected.values()
    )


def test_connected_components_merge_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_BUCKET", 20)
    chain = Random(0).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
    ]
    result_df = components.connected_components(
        create_df(spark, "node bigint, root bigint", edges)
    )
    expected = find_component_ids({node for edge in edges for node in edge}, edges)
    assert_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )
