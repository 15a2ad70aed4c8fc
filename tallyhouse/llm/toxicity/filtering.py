"""Score a corpus for toxicity and filter it using per-language thresholds.

Scores depend only on the text. The language determines which threshold is applied.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, nvl

from tallyhouse.llm.common.batches import (
    release_memory,
    text_or_empty,
    with_batch_columns,
)
from tallyhouse.llm.common.bloom import bloom_anti_join
from tallyhouse.llm.toxicity.network import TextCNN, EncodedTexts
from tallyhouse.llm.toxicity.thresholds import calibrate_thresholds
from tallyhouse.llm.toxicity.training import TrainingExamples, SampleLimits, draw_sample
from tallyhouse.operators.joins import join_lookup
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.results import create_small_df
from tallyhouse.sources.workspace import materialize, materialize_for_join


def with_toxicity_score(
    docs: DataFrame, model: TextCNN, text: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full text, treating null text as empty.

    Rows, including duplicates, are scored independently. An existing `score` column is replaced,
    and all others are preserved. Empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict:
        return {"score": broadcast_model.value.probabilities(EncodedTexts.of(texts))}

    return with_batch_columns(docs, text_or_empty(text), score_batch, "score double")


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Train a classifier, score every document and apply calibrated thresholds.

    Returns `doc_id`, `lang`, `score`, `threshold` and `rejected` for each input row.

    The classifier is trained on a sample of `labels` (`doc_id`, `toxic`). Thresholds are calibrated
    on all labels, using held-out scores for documents in the training sample.

    Scores at or above the threshold are rejected. Null and unlabelled languages use the threshold
    pooled across all languages, and nothing is rejected if there are no labels. Texts are scored
    in full, and null text is treated as empty. Duplicate rows are preserved. Other columns are
    ignored, and empty input produces no rows.
    """
    spark = docs.sparkSession
    examples = TrainingExamples.of(draw_sample(docs, labels, limits))
    release_memory()
    scored = with_toxicity_score(
        docs.select("doc_id", "lang", "text"), examples.fit()
    ).drop("text")
    scores, held_out = run_concurrently(
        spark, lambda: materialize(scored), examples.unseen_scores
    )

    rows = (
        {"doc_id": key, "unseen": score}
        for key, score in zip(examples.doc_ids, held_out)
    )
    held_out_df = broadcast(
        create_small_df(spark, rows, "doc_id bigint, unseen double")
    )
    calibration_df = scores.join(held_out_df, "doc_id", "left").withColumn(
        "score", nvl("unseen", "score")
    )
    thresholds, pooled_threshold = calibrate_thresholds(calibration_df, labels)
    with_thresholds = join_lookup(scores, materialize_for_join(thresholds), ["lang"])
    return with_thresholds.fillna(pooled_threshold, ["threshold"]).selectExpr(
        "doc_id", "lang", "score", "threshold", "score >= threshold AS rejected"
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Drop all rows whose `doc_id` (null-safe) has any text rejected by `classify_toxicity`.

    All columns are preserved regardless of name, and duplicate rows are kept or dropped together.
    Null, empty and long texts and threshold ties are handled as in `classify_toxicity`. Empty
    input produces no rows.
    """
    return bloom_anti_join(
        docs, classify_toxicity(docs, labels, limits).where("rejected"), "doc_id"
    )
