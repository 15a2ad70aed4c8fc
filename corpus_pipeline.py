"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the document schema. Each result is written to shared storage as Parquet and read
back, so losing an executor requires recomputing at most part of one stage.

Every stage processes texts without truncation and returns empty output for empty input. Extra
columns of any name, including their nulls, pass through unchanged until packing drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.dedup.exact import drop_exact_duplicates
from tallyhouse.llm.dedup.jaccard import drop_near_duplicates
from tallyhouse.llm.pii.detection import mask_pii
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.llm.tokens.packing import pack_documents, with_checksum
from tallyhouse.llm.toxicity.filtering import drop_toxic
from tallyhouse.llm.toxicity.training import is_held_out
from tallyhouse.sources.folders import remove_owned_folder
from tallyhouse.sources.workspace import scratch_folder, temporary_tables

TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold.

    Null text is scored as empty, and a null language uses the pooled threshold. Rows with the same
    `doc_id`, including null, are kept or dropped together.
    """
    return drop_toxic(docs, LABELS.read(spark, sf_dir).where(~is_held_out()))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by case-insensitive text, keeping the largest `doc_id`.

    Null and empty texts are treated as equal. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 80%.
    Rows with null or blank text, or a null `doc_id`, are always kept. Rows with the same `doc_id`
    are kept or dropped together.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`.

    All rows are kept, including duplicates. Null text stays null and has a null length.
    """
    return mask_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token IDs into chunks, each with a checksum and a sequence position.

    Null or empty text yields only the end token. Rows with a null or duplicate `doc_id` are also
    packed.
    """
    return with_checksum(pack_documents(docs, TOKENIZER, END_ID, SEQUENCE_TOKENS))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed chunks.

    After a stage is written, its temporary tables and the previous stage's output are deleted.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = scratch_folder(spark)
        with temporary_tables(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(stage_dir)
        if previous_dir:
            remove_owned_folder(spark, previous_dir)
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir)
        previous_dir = stage_dir
    return docs
