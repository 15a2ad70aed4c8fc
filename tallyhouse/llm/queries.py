"""Corpus jobs, each applying one operator to a full table in a data directory.

Jobs with large outputs report checksums instead, which can be used to validate later runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import chat
from tallyhouse.llm.dedup import embeddings, exact, jaccard
from tallyhouse.llm.html import extraction
from tallyhouse.llm.pii import detection
from tallyhouse.llm.pii.patterns import BASE_PII_TYPES
from tallyhouse.llm.selection import clustering, importance
from tallyhouse.llm.selection.ngrams import HashedNgrams
from tallyhouse.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from tallyhouse.llm.tokens import counts, files, packing, pieces
from tallyhouse.llm.tokens.units import ID_BYTES
from tallyhouse.llm.toxicity import filtering
from tallyhouse.llm.toxicity.thresholds import DEFAULT_THRESHOLD
from tallyhouse.llm.toxicity.training import is_held_out
from tallyhouse.sources.workspace import output_folder


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans and count the pattern-confirmed ones by type."""
    pii_df = detection.find_pii(DOCUMENTS.read(spark, data_dir))
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("bigint")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_PII_TYPES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as compressed token ids, then read back and summarize each one."""
    tokens_dir = f"{output_folder(spark, output_dir)}/tokens"
    files.write_token_files(
        DOCUMENTS.read(spark, data_dir), tokens_dir, tokenizer, end_id
    )
    return files.read_documents(spark, tokens_dir).select(
        "doc_id",
        "start",
        expr(f"length(ids) DIV {ID_BYTES}").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extraction.extract_main_text(PAGES.read(spark, data_dir))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_copies(
    spark: SparkSession, data_dir: str, width: int = 4, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    docs = DOCUMENTS.read(spark, data_dir)
    return jaccard.cluster_by_jaccard(docs, width, percent, count_links=False)


def embedding_copies(
    spark: SparkSession, data_dir: str, cosine: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity, keeping one per cluster."""
    return embeddings.cluster_by_cosine(
        EMBEDDINGS.read_as_stored(spark, data_dir), cosine
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels outside the holdout set."""
    labels = LABELS.read(spark, data_dir).where(~is_held_out())
    return filtering.classify_toxicity(DOCUMENTS.read(spark, data_dir), labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group case-insensitive exact duplicates, marking the last of each group to keep."""
    return exact.mark_exact_duplicates(DOCUMENTS.read(spark, data_dir))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with its loss spans."""
    rendered = chat.render_per_participant(CONVERSATIONS.read(spark, data_dir))
    spans = transform("loss_spans", lambda span: concat_ws(":", span.start, span.end))
    return rendered.select(
        "conv_id",
        "part",
        "perspective",
        size("messages").cast("bigint").alias("n_turns"),
        "text",
        array_join(spans, ",").alias("loss_spans"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Round-trip every document through SentencePiece and hash the ids and decoded text."""
    encoded = pieces.encode_pieces(
        DOCUMENTS.read(spark, data_dir), model, round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 1,
    capacity: int = 2048,
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each chunk."""
    packed = packing.pack_documents(
        DOCUMENTS.read(spark, data_dir), tokenizer, end_id, capacity
    )
    return packing.with_checksum(packed).drop("ids")


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    percent: int = 10,
    min_words: int = 20,
    longest_ngram: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """Weight every document by its similarity to the benchmark texts and rank those sampled."""
    docs = DOCUMENTS.read(spark, data_dir)
    target = BENCHMARK.read(spark, data_dir)
    weights = importance.importance_weights(
        docs, target, HashedNgrams(1, longest_ngram, 10_000)
    )
    return importance.sample_by_weight(weights, percent, min_words, seed).drop(
        "n_words"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the context length limit."""
    counts_df = counts.count_tokens(DOCUMENTS.read(spark, data_dir), tokenizer)
    over_limit = col("n_tokens") > limit
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 16,
    iterations: int = 3,
    dimensions: int = 64,
) -> DataFrame:
    """Cluster the embeddings with k-means and report each cluster's inertia."""
    vectors = EMBEDDINGS.read_as_stored(spark, data_dir)
    assignments, centroids = clustering.cluster_embeddings(
        vectors, clusters, iterations, dimensions
    )
    return clustering.with_inertia(assignments, centroids)
