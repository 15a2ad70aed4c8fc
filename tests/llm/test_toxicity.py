"""Tests for the toxicity classifier. All toxic texts here are synthetic."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.common import prose
from tallyhouse.llm.toxicity import filtering, network
from tallyhouse.llm.toxicity.network import EncodedTexts
from tallyhouse.llm.toxicity.thresholds import calibrate_thresholds
from tallyhouse.llm.toxicity.training import TrainingExamples, SampleLimits, draw_sample
from tests.llm.corpora import documents, make_long_text, make_edge_case_rows
from tests.llm.plain import argmax_abs, slope
from tests.support import assert_rows, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts(count: int, seed: int) -> list[tuple[str, int]]:
    rng, rows = Random(seed), []
    for i in range(count):
        is_toxic = i % 4 == 0
        insults = rng.choices(["nitwit", "Dunce!", "BLOCKHEAD"], k=3 * is_toxic)
        words = prose.words(rng, 5, 120).split() + insults
        rows.append((" ".join(rng.sample(words, len(words))), int(is_toxic)))
    return rows


def make_examples(rows: list[tuple[str, int]]) -> TrainingExamples:
    columns = [range(len(rows)), *zip(*rows)]
    return TrainingExamples.of(
        pa.table(list(map(list, columns)), names=["doc_id", "text", "toxic"])
    )


@pytest.fixture(scope="module")
def model() -> network.TextCNN:
    return make_examples(make_labelled_texts(400, seed=0)).fit()


def test_accuracy_on_held_out_texts(model):
    texts, labels = zip(*make_labelled_texts(400, seed=1))
    assert (
        np.mean(
            (model.probabilities(EncodedTexts.of(pa.array(texts))) >= 0.5) == labels
        )
        > 0.98
    )


def test_score_is_independent_of_batch_and_chunk_size(model, monkeypatch):
    texts = [text for text, _ in make_labelled_texts(12, seed=2)] + [""]
    unbatched = [
        model.probabilities(EncodedTexts.of(pa.array([text])))[0] for text in texts
    ]
    monkeypatch.setattr(network, "_WORDS_AT_ONCE", 7)
    assert model.probabilities(EncodedTexts.of(pa.array(texts))) == pytest.approx(
        unbatched, rel=1e-4
    )


@pytest.mark.parametrize(
    "text", ["", "dunce", "What a NITWIT, and what a blockhead he is"]
)
def test_score_matches_loop_based_reference(model, text):
    def embed(word: str) -> np.ndarray:
        return model.table[EncodedTexts.of(pa.array([word])).rows[0]].sum(axis=0)

    embeddings = list(map(embed, text.replace(",", "").split()))
    weights = model.weights
    logit = weights["output_bias"][0]
    for i, width in enumerate(
        np.repeat(network.KERNEL_WIDTHS, network.FILTERS_PER_WIDTH)
    ):
        max_pooled = 0.0
        for start in range(len(embeddings)):
            window = zip(weights["filters"][i], embeddings[start : start + width])
            max_pooled = max(
                max_pooled, weights["filter_bias"][i] + sum(a @ b for a, b in window)
            )
        logit += weights["output"][i] * max_pooled
    actual = model.probabilities(EncodedTexts.of(pa.array([text])))
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))], rel=1e-4)


def test_gradients_match_finite_differences(model):
    texts = EncodedTexts.of(pa.array(["what a nitwit he is", "dunce"]))
    labels = np.array([0, 0])

    def loss() -> float:
        return -np.log1p(-model.probabilities(texts)).sum()

    rows, embedding_grads, weight_grads = model.gradients(texts, labels)
    for name, gradient in weight_grads.items():
        index = argmax_abs(gradient)
        expected = slope(loss, model.weights[name], index, 1e-3)
        assert gradient[index] == pytest.approx(expected, rel=0.02)
    row = texts.rows[texts.words[1][0], 0]
    expected = slope(loss, model.table, (row, 0), 1e-3)
    row_grads = embedding_grads.reshape(-1, network.EMBEDDING_DIM)[rows.ravel() == row]
    assert row_grads[:, 0].sum() == pytest.approx(expected, rel=0.02)


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words():
    benign_text = make_long_text(80, seed=5)
    near_duplicates = [(f"{benign_text} nitwit {i}", 1) for i in range(60)]
    model = make_examples(make_labelled_texts(400, seed=0) + near_duplicates).fit()
    assert model.probabilities(EncodedTexts.of(pa.array([benign_text])))[0] < 0.5


def test_out_of_fold_score_does_not_leak_own_label():
    (text, label), *others = make_labelled_texts(60, seed=3)
    original, flipped = (
        make_examples([(text, y), *others]).unseen_scores() for y in (label, 1 - label)
    )
    assert original[0] == flipped[0] and original[1] != flipped[1]


def test_sample_respects_limits_without_truncating_texts(spark):
    docs = documents(
        spark,
        [(doc_id, "x" * (10 if doc_id % 10 else 99), None) for doc_id in range(200)],
    )
    labels = create_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(400)]
    )
    row_limited = draw_sample(docs, labels, SampleLimits(toxic_rows=7, clean_rows=11))
    assert sorted(row_limited["toxic"].to_pylist()) == [0] * 11 + [1] * 7
    byte_limited = draw_sample(
        docs, labels, SampleLimits(text_bytes=305, longest_bytes=98)
    )
    assert byte_limited["text"].to_pylist() == ["x" * 10] * 30


def test_per_language_thresholds_separate_classes(spark):
    scores = {
        "de": (0.105, 0.305),
        "en": (0.2, 0.9),
        "fr": (0.695, 1.0),
        None: (0.0, 0.1),
    }
    rows = [
        (lang, score, label)
        for lang in scores
        for label, score in enumerate(scores[lang])
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(rows * 25 + [("es", 0.0, 0), ("es", 0.1, 1)])
    ]
    df = create_df(spark, "doc_id bigint, lang string, score double, toxic int", rows)
    thresholds, pooled_threshold = calibrate_thresholds(df.drop("toxic"), df)
    assert pooled_threshold == 0.3
    assert_rows(thresholds, [("de", 0.3), ("en", 0.3), ("fr", 0.7), ("es", 0.3)])


def test_language_overrides_pooled_threshold_given_enough_evidence(spark):
    rows = [("many", 0.1, 0), ("many", 0.45, 0), ("many", 0.9, 1)] * 30
    rows += [("one", 0.3, 1)] + [("two", 0.3, 1)] * 2
    schema = "lang string, score double, toxic int, doc_id bigint"
    df = create_df(spark, schema, [(*row, doc_id) for doc_id, row in enumerate(rows)])
    thresholds, pooled_threshold = calibrate_thresholds(df.drop("toxic"), df)
    assert pooled_threshold == 0.5
    assert_rows(thresholds, [("many", 0.5), ("one", 0.5), ("two", 0.3)])


def test_drop_toxic_keeps_edge_cases_and_detects_insult_at_end_of_long_text(spark):
    training = list(enumerate(make_labelled_texts(400, seed=0), 1000))
    rows = [
        *make_edge_case_rows(),
        (200, make_long_text(40_000) + " nitwit dunce blockhead", "xx"),
    ]
    docs = documents(
        spark, rows + [(doc_id, text, "en") for doc_id, (text, _) in training]
    )
    labels = [(doc_id, label) for doc_id, (_, label) in training] + [
        (None, 1),
        (0, None),
        (1000, 0),
    ]
    limits = SampleLimits(toxic_rows=80, clean_rows=200)
    filtered_df = filtering.drop_toxic(
        docs, create_df(spark, LABELS_SCHEMA, labels), limits
    )
    assert filtered_df.dtypes == docs.dtypes
    clean_rows = [
        (doc_id, text, "en") for doc_id, (text, label) in training if not label
    ]
    assert_rows(
        [row[:3] for row in filtered_df.collect()], make_edge_case_rows() + clean_rows
    )


def test_rejects_nothing_without_labels(spark):
    actual = filtering.classify_toxicity(
        documents(spark, make_edge_case_rows()), create_df(spark, LABELS_SCHEMA, [])
    ).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert all(0 < row.score < 0.5 and not row.rejected for row in actual)


def test_job_beats_constant_baseline_on_held_out_labels(spark, data_dir):
    larger_dir = data_dir.removesuffix("0.01") + "0.1"
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, larger_dir).collect()
    }
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = pq.read_table(f"{larger_dir}/labels.parquet").to_pylist()
    pairs = [(scores[row["doc_id"]], row["toxic"]) for row in labels]
    for label, min_recall in ((0, 0.98), (1, 0.8)):
        correct = [
            row.predicted == label
            for row, toxic in pairs
            if row.held_out and toxic == label
        ]
        assert np.mean(correct) > min_recall
