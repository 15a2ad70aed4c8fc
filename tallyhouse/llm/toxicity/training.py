"""Bounded sampling of labelled documents for training the toxicity classifier."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, octet_length

from tallyhouse.llm.common.batches import Batches, release_memory, slices, text_or_empty
from tallyhouse.llm.common.sampling import draw
from tallyhouse.llm.dedup.shingles import build_shingle_sets
from tallyhouse.llm.toxicity.network import TextCNN, EncodedTexts
from tallyhouse.sources.workspace import materialize

NUM_FOLDS = 3

# Bottom-k signature size. Texts sharing most of their k lowest shingle hashes are near-duplicates.
_SIGNATURE_SIZE = 8


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Sampled texts are never truncated.

    Attributes:
        text_bytes: the maximum total size of all texts.
        longest_bytes: the maximum size of one text. Longer ones would displace too many others.
    """

    toxic_rows: int = 2_500
    clean_rows: int = 5_500
    text_bytes: int = 32 * 2**20
    longest_bytes: int = 2 * 2**20


def is_held_out() -> Column:
    """Return whether a `doc_id` is in the 20% holdout set used to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Drop labels other than 0 or 1 and keep the highest `toxic` value per `doc_id`."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def draw_sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> pa.Table:
    """Return the `doc_id`, `toxic` and `text` of a deterministic, hash-based document sample."""
    doc_labels = materialize(clean_labels(labels).join(docs, "doc_id", "left_semi"))
    toxic, clean = (
        draw(doc_labels.where(col("toxic") == label), max_rows, "doc_id")
        for label, max_rows in ((1, limits.toxic_rows), (0, limits.clean_rows))
    )
    size = octet_length("text")
    sample = materialize(
        docs.select("doc_id", text_or_empty("text").alias("text"))
        .join(broadcast(toxic.union(clean)), "doc_id")
        .where(size <= limits.longest_bytes)
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    # This unpartitioned window is safe because the sample has a bounded number of rows.
    within_budget = (
        F.sum(size).over(Window.orderBy(F.hash("doc_id"), "doc_id"))
        <= limits.text_bytes
    )
    selected_ids = sample.select("doc_id", within_budget.alias("fits")).where("fits")
    return (
        sample.join(broadcast(selected_ids), "doc_id", "left_semi")
        .orderBy("doc_id")
        .toArrow()
    )


@dataclass(frozen=True)
class TrainingExamples:
    """An encoded training sample: each document's ID, text and label."""

    doc_ids: list[int]
    texts: EncodedTexts
    labels: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table) -> Self:
        """Encode a sample, dropping near-duplicates so their words do not all appear predictive."""
        doc_ids = []
        labels = []
        texts = [EncodedTexts.of(pa.array([], pa.string()))]
        for batch in _drop_near_duplicates(slices(sample.to_batches(), "text")):
            doc_ids += batch["doc_id"].to_pylist()
            labels += batch["toxic"].to_pylist()
            texts.append(EncodedTexts.of(batch["text"]))
        # Free the raw text before copying the token IDs. Callers rarely hold another reference.
        sample = batch = None
        release_memory()
        return cls(doc_ids, EncodedTexts.joined(texts), np.array(labels, np.int64))

    def fit(self) -> TextCNN:
        """Train on all examples. With one class the model always predicts it; with none, clean."""
        return TextCNN.fit(self.texts, self.labels)

    def unseen_scores(self) -> np.ndarray:
        """Return each example's out-of-fold score, to estimate performance on unseen text."""
        scores = np.empty(len(self.labels))
        folds = np.arange(len(self.labels)) % NUM_FOLDS
        for fold in range(NUM_FOLDS):
            val_idx = np.flatnonzero(folds == fold)
            train_idx = np.flatnonzero(folds != fold)
            train_texts = self.texts.take(train_idx)
            val_texts = self.texts.take(val_idx)
            scores[val_idx] = TextCNN.fit(
                train_texts, self.labels[train_idx]
            ).probabilities(val_texts)
        return scores


def _drop_near_duplicates(batches: Batches) -> Batches:
    seen: set[int] = set()
    for batch in batches:
        is_new = []
        for shingles, label in zip(
            build_shingle_sets(batch["text"], 3), batch["toxic"].to_pylist()
        ):
            signature = set((shingles[:_SIGNATURE_SIZE] ^ label).tolist())
            is_new.append(2 * len(signature & seen) <= len(signature))
            seen |= signature
        yield batch.filter(is_new)
