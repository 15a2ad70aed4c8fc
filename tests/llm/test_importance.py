"""Tests for importance resampling against a reference that materializes every word."""

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.catalog import get_equivalent_sql
from tallyhouse.llm import queries
from tallyhouse.llm.selection.importance import (
    sample_by_weight,
    importance_weights,
    resample,
)
from tallyhouse.llm.selection.ngrams import HashedNgrams
from tests.llm.corpora import documents, make_long_text, make_edge_case_rows
from tests.support import assert_matches_sql, assert_rows

TARGET = [(0, make_long_text(300, seed=7), None), (1, None, None)]
ROWS = [
    *make_edge_case_rows(),
    *((key, make_long_text(key % 9, key), None) for key in range(200, 260)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngrams(text: str | None, features: HashedNgrams) -> list[int]:
    words = split_words(text)
    return [
        crc32(" ".join(words[start : start + size]).encode()) % features.buckets
        for size in range(features.shortest, features.longest + 1)
        for start in range(len(words) - size + 1)
    ]


def by_hand(
    rows: list, target: list, features: HashedNgrams, percent: int, min_words: int
) -> list:
    src, tgt = (
        Counter(b for row in corpus for b in hash_ngrams(row[1], features))
        for corpus in (rows, target)
    )
    src_total = src.total() + features.buckets
    tgt_total = tgt.total() + features.buckets
    log_ratios = {
        b: floor(1000 * log((tgt[b] + 1) * src_total / ((src[b] + 1) * tgt_total)))
        for b in src
    }
    scored = []
    for key, text, _ in rows:
        buckets = hash_ngrams(text, features)
        key_hash = int(
            sha256(b"5" if key is None else b"5:%d" % key).hexdigest()[:8], 16
        )
        weight = sum(map(log_ratios.get, buckets))
        noise = floor(-1000 * log(-log((key_hash + 0.5) / 2**32)))
        scored.append(
            [key, len(split_words(text)), len(buckets), weight, weight + noise, None]
        )
    eligible = [row for row in scored if row[1] >= min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return scored


@given(
    st.lists(st.text("aZ09É_ .\n\x00\x7f\xa0", max_size=20), max_size=5),
    st.integers(1, 3),
)
def test_ngram_scan_matches_reference(texts, min_n):
    features = HashedNgrams(min_n, 3, 70_000)
    n_words, buckets = features.scan(pa.array(texts, pa.string()))
    assert n_words.tolist() == [len(split_words(text)) for text in texts]
    assert [doc_buckets.tolist() for doc_buckets in buckets] == [
        hash_ngrams(text, features) for text in texts
    ]


@pytest.mark.parametrize(
    "target, buckets", [(TARGET, 10_000), ([], 256)], ids=["target", "none"]
)
def test_handles_edge_case_rows(spark, target, buckets):
    features = HashedNgrams(1, 2, buckets)
    weights_df = importance_weights(
        documents(spark, ROWS), documents(spark, target), features
    )
    assert_rows(
        sample_by_weight(weights_df, 90, 3, seed=5),
        by_hand(ROWS, target, features, 90, 3),
    )


def test_breaks_ties_by_smallest_key(spark):
    df = spark.range(8).selectExpr(
        "nullif(id, 0) AS doc_id", "20L AS n_words", "0L AS weight"
    )
    tied_df = sample_by_weight(df).selectExpr("* EXCEPT (weight)", "-score AS weight")
    sampled_df = sample_by_weight(tied_df, percent=45).where("rank IS NOT NULL")
    assert_rows(
        sampled_df["doc_id", "score", "rank"], [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    )


def test_samples_documents_similar_to_target_and_preserves_schema(spark):
    similar_rows = [
        (key, "the harbour took in its first boats", "en") for key in (None, 900, 901)
    ]
    docs_df = documents(
        spark,
        [(key, make_long_text(30, key), None) for key in range(27)] + similar_rows,
    )
    target_df = documents(spark, [(0, "Boats took to the HARBOUR first. " * 200, None)])
    sampled_df = resample(docs_df, target_df, min_words=5)
    assert sampled_df.dtypes == docs_df.dtypes
    assert_rows([row[:3] for row in sampled_df.collect()], similar_rows)


def test_handles_empty_corpus_and_rejects_invalid_settings(spark):
    assert resample(documents(spark, []), documents(spark, TARGET)).isEmpty()
    with pytest.raises(ValueError, match="n-grams"):
        HashedNgrams(2, 1)
    with pytest.raises(ValueError, match="percent"):
        sample_by_weight(documents(spark, []), percent=101)


def test_job_matches_sql(spark, data_dir):
    job = queries.importance_sample
    assert_matches_sql(job(spark, data_dir), get_equivalent_sql(job), data_dir)
