"""Select documents similar to a target dataset using importance resampling (Xie et al., 2023).

The corpus and target are each modeled as a smoothed distribution over hashed n-grams. A document's
weight is the target-to-corpus log-likelihood ratio of its n-grams, in thousandths. Adding Gumbel
noise and taking the top scores samples without replacement, in proportion to the likelihood ratio.

Each text is scanned once and its buckets are materialized in the shared directory. Texts are never
shuffled. Each task emits one count per bucket, so very frequent words do not cause skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    isnotnull,
    left,
    lit,
    log,
    sha2,
    struct,
    when,
)

from tallyhouse.llm.common.batches import text_or_empty, with_batch_columns
from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.llm.selection.ngrams import HashedNgrams
from tallyhouse.models.vector_sums import VectorAggregator
from tallyhouse.operators.joins import join_many_to_many
from tallyhouse.operators.ranking import number_rows
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.workspace import materialize

_FIXED_POINT_SCALE = 1000


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, `n_words`, `n_features` and `weight` relative to `target`.

    All rows of both tables are counted, including duplicates, and texts are never truncated. A null
    or empty text has no features and a weight of 0. Keys may be null or duplicated. An empty target
    is treated as a uniform distribution. Other columns are ignored, and an empty corpus returns no
    rows.
    """
    featurize_docs = partial(
        _featurize_and_count,
        docs.select(key, text_or_empty(text).alias("_text")),
        features,
    )
    featurize_target = partial(
        _featurize_and_count,
        target.select(text_or_empty(text).alias("_text")),
        features,
    )
    (featurized, corpus_counts), (_, target_counts) = run_concurrently(
        docs.sparkSession, featurize_docs, featurize_target
    )
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        bucket_log_ratios(corpus_counts, target_counts)
    )

    def compute_weights(serialized: pa.Array) -> dict:
        buckets = RaggedArray.of_bytes(serialized, features.dtype)
        weights = RaggedArray(log_ratios.value[buckets.values], buckets.offsets).sums()
        return {"n_features": buckets.lengths, "weight": weights}

    weighted = with_batch_columns(
        featurized, col("_buckets"), compute_weights, "n_features bigint, weight bigint"
    )
    return weighted.drop("_buckets")


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's smoothed target-to-corpus log ratio in fixed point, rounded down."""
    smoothed_corpus = corpus_counts + 1.0
    smoothed_target = target_counts + 1.0
    ratios = (
        smoothed_target
        * smoothed_corpus.sum()
        / (smoothed_corpus * smoothed_target.sum())
    )
    return np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def sample_by_weight(
    weights: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add a `score` to every row from `importance_weights` and a `rank` to the sampled rows.

    Samples `percent` percent of the rows with at least `min_words` words, rounded down. Ranks start
    at 1 in descending score order. Ties are broken by ascending key with nulls last, and duplicate
    rows get distinct ranks. The noise is a hash of the seed and key, so sampling is deterministic.
    Existing `score` and `rank` columns are replaced, and empty input returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    score = col("weight") + _gumbel_noise(seed, key)
    scored = materialize(weights.drop("rank").withColumn("score", score))
    is_eligible = col("n_words") >= min_words
    eligible = scored.where(is_eligible)

    order = [desc("score"), asc_nulls_last(key), "n_words"]
    numbered, n_eligible = run_concurrently(
        weights.sparkSession, partial(number_rows, eligible, order), eligible.count
    )
    rank = when(col("row_no") <= percent * n_eligible // 100, col("row_no"))
    ranked = numbered.select(*scored.columns, rank.alias("rank"))
    return ranked.unionByName(scored.where(~is_eligible), allowMissingColumns=True)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    features: HashedNgrams = HashedNgrams(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that `sample_by_weight` selects based on their `importance_weights`.

    All input columns are preserved, regardless of name. Rows sharing a key, including a null key,
    are kept or dropped together. Nulls, long texts, ties and empty input are handled as in those
    two functions.
    """
    weights = importance_weights(docs, target, features, key, text)
    sampled = sample_by_weight(weights, percent, min_words, seed, key).where(
        isnotnull("rank")
    )
    sampled_keys = materialize(sampled.select(col(key).alias("key")).distinct())
    keyed_docs = docs.select(col(key).alias("key"), struct("*").alias("row"))
    return join_many_to_many(keyed_docs, sampled_keys, ["key"], "inner").select("row.*")


def _featurize_and_count(
    texts: DataFrame, features: HashedNgrams
) -> tuple[DataFrame, np.ndarray]:
    """Materialize `n_words` and `_buckets` for each `_text`, and count the features per bucket."""

    def hash_ngrams(batch: pa.Array) -> dict:
        n_words, buckets = features.scan(batch)
        return {"n_words": n_words, "_buckets": buckets.to_binary()}

    def accumulate_counts(batch: pa.RecordBatch, total: np.ndarray) -> None:
        buckets = RaggedArray.of_bytes(batch["_buckets"], features.dtype)
        total += np.bincount(buckets.values, minlength=features.buckets)

    hashed = with_batch_columns(
        texts, col("_text"), hash_ngrams, "n_words bigint, _buckets binary"
    )
    featurized = materialize(hashed.drop("_text"))
    return featurized, VectorAggregator(featurized.select("_buckets")).add_up(
        accumulate_counts, features.buckets
    )


def _gumbel_noise(seed: int, key: str) -> Column:
    digest = sha2(concat_ws(":", lit(seed), col(key).cast("string")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))
