"""Exact deduplication using two passes through a Bloom filter.

The first pass records the filter bits that are set at least twice. In the second pass, a row that
maps to any other bit is guaranteed to be unique and skips the shuffle; only the remaining
candidates are grouped by SHA-256. Hot keys are pre-aggregated per task and joined back in slices.

Texts are compared after ASCII lowercasing. Null is treated as empty and invalid UTF-8 bytes as
U+FFFD, so texts that differ only in such bytes are considered equal.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lower,
    max_by,
    sha2,
    struct,
    translate,
    unhex,
)

from tallyhouse.llm.common.batches import text_or_empty
from tallyhouse.llm.common.bloom import build_bloom_filter
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.workspace import materialize


def mark_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's key, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Among duplicate texts of any length, the row with the largest key is kept; null keys sort first.
    Every occurrence of a repeated row is counted and returned. Other columns are ignored, and
    empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(col(key).alias("id"), _digest(text).alias("digest"))
    )
    is_candidate = build_bloom_filter(fingerprints, col("digest"), times=2)
    candidates = materialize(fingerprints.where(is_candidate))
    groups = candidates.groupBy("digest").agg(
        F.max("id").alias("last"), count("*").alias("rows")
    )
    joined = join_lookup(candidates, materialize(groups.where("rows > 1")), ["digest"])
    all_rows = fingerprints.where(~is_candidate).unionByName(
        joined, allowMissingColumns=True
    )
    marked = all_rows.selectExpr(
        "*", "nvl(last, id) AS keep_id", "nvl(rows, 1) AS group_size"
    )
    return marked.select(
        col("id").alias(key),
        "keep_id",
        "group_size",
        expr("id <=> keep_id").alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, with all columns. Repeated rows appear once.

    Any column names are supported. One row is kept for all null and empty texts, and one for rows
    that tie on text and key. Long texts are compared in full, and empty input returns no rows.
    """
    # Unicode lowercasing is much cheaper than ASCII-only, and can only add false positives.
    is_candidate = build_bloom_filter(docs, lower(text_or_empty(text)), times=2)
    max_key_row = max_by(struct("*"), struct(key)).alias("last")
    deduplicated = (
        docs.where(is_candidate)
        .groupBy(_digest(text))
        .agg(max_key_row)
        .select("last.*")
    )
    return docs.where(~is_candidate).union(deduplicated)


def _digest(text: str) -> Column:
    lowercased = translate(text_or_empty(text), ascii_uppercase, ascii_lowercase)
    return unhex(sha2(lowercased, 256))
