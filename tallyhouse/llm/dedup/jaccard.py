"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Prune documents with more unshared shingles than the threshold allows. This eliminates most.
2. Deduplicate identical shingle sets, keeping one representative of each.
3. Sort each set by shingle frequency and choose its prefix length (see `prefixes`).
4. Group sets with enough prefix overlap into bounded tiles and verify them (see `tiles`).
5. Compute connected components from the links (see `classes`).

No step truncates or samples, so there are no false negatives.
"""

from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct

from tallyhouse.llm.common.batches import (
    bucket_count,
    repartition_by_bucket,
    hash_bucket,
    text_or_empty,
    with_batch_columns,
)
from tallyhouse.llm.common.bloom import bloom_join, bloom_anti_join
from tallyhouse.llm.dedup import shingles
from tallyhouse.llm.dedup.classes import assign_components, with_representatives
from tallyhouse.llm.dedup.prefixes import PREFIXES_SCHEMA, PrefixFilter
from tallyhouse.llm.dedup.tiles import find_links
from tallyhouse.sources.workspace import materialize

_SHINGLE_SUMMARY_SCHEMA = "size bigint, digest binary"


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return each row's integer key, `n_shingles`, `component_id` and, optionally, `n_links`.

    Two documents are linked if the Jaccard similarity of their `width`-word shingle sets is at
    least `percent` (inclusive). `component_id` is the smallest key in the connected component, and
    `n_links` counts the other directly linked documents. Omitting it makes large clusters cheaper.

    Texts are never truncated. Null or blank texts have no shingles and no links. Rows with a null
    key have no links and a null component. For duplicate keys, one row is compared and all receive
    its result. Other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word or more, and percent must be from 1 to 100"
        )
    texts = docs.select(
        col(key).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    summarized = with_batch_columns(
        texts,
        col("text"),
        partial(_summarize_shingles, width=width),
        _SHINGLE_SUMMARY_SCHEMA,
    )
    summaries = materialize(summarized.drop("text"))
    keyed_texts = texts.where(isnotnull("id"))

    members = with_representatives(
        _filter_candidates(keyed_texts, summaries, width, percent)
    )
    prefix_filter = PrefixFilter(percent)
    prefixes = materialize(
        _build_prefixes(keyed_texts, members.where("id = leader"), width, prefix_filter)
    )
    components = assign_components(
        members, find_links(prefixes, prefix_filter, count_links)
    )
    clusters = summaries.join(components, "id", "left").select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows with the smallest key in each `cluster_by_jaccard` cluster, with all columns.

    Any column names are supported. Rows with a null or blank text, or a null key, are always kept.
    Rows that share a key are kept or dropped together, long texts are never truncated, and the
    `percent` threshold is inclusive. Empty input returns no rows.
    """
    clusters = cluster_by_jaccard(docs, width, percent, key, text, count_links=False)
    return bloom_anti_join(docs, clusters.where(col(key) != col("component_id")), key)


def _summarize_shingles(texts: pa.Array, width: int, with_sets: bool = False) -> dict:
    sets = shingles.build_shingle_sets(texts, width)
    digests = pa.array(
        [blake2b(shingle_set, digest_size=16).digest() for shingle_set in sets],
        pa.binary(),
    )
    summary = {"size": sets.lengths, "digest": digests}
    return summary | {"shingles": sets.to_lists()} if with_sets else summary


def _filter_candidates(
    texts: DataFrame, summaries: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the `id`, `digest` and `size` of documents with few enough unshared shingles to match."""
    total_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    # Checking twice the slack fraction prunes documents in which at least half the shingles are unshared.
    unshared_counts = shingles.count_unshared_shingles(
        texts, width, min(1, 2 * (101 - percent) / 100), total_shingles
    )
    documents = (
        summaries.where("id IS NOT NULL AND size > 0")
        .groupBy("id")
        .agg(F.min(struct("digest", "size")).alias("set"), count("*").alias("rows"))
    )
    # The count for a duplicate id may span several texts, so it cannot be used for pruning.
    is_candidate = f"rows > 1 OR 100 * nvl(private, 0) <= set.size * {100 - percent}"
    return (
        documents.join(unshared_counts, "id", "left")
        .where(is_candidate)
        .select("id", "set.*")
    )


def _build_prefixes(
    texts: DataFrame,
    representatives: DataFrame,
    width: int,
    prefix_filter: PrefixFilter,
) -> DataFrame:
    """Sort each representative's shingles by frequency across representatives and choose its prefix."""
    total_shingles = representatives.agg(F.sum("size")).first()[0]
    buckets = bucket_count(
        texts.sparkSession, total_shingles, shingles.SHINGLES_PER_BUCKET
    )
    expected_digests = representatives.select(
        "id", "copies", col("digest").alias("wanted")
    )
    bucketed = bloom_join(texts, expected_digests, "id").withColumn(
        "bucket", hash_bucket(buckets, "id")
    )
    shingled = with_batch_columns(
        repartition_by_bucket(bucketed, buckets),
        col("text"),
        partial(_summarize_shingles, width=width, with_sets=True),
        f"{_SHINGLE_SUMMARY_SCHEMA}, shingles array<bigint>",
    )
    materialized = materialize(shingled.drop("text"))
    sets = materialized.where("digest = wanted").select(
        "bucket", "id", "copies", "shingles"
    )
    grouped_sets, grouped_counts = (
        repartition_by_bucket(df, buckets).groupBy("bucket")
        for df in (sets, shingles.count_shared_shingles(sets, buckets))
    )
    return grouped_sets.cogroup(grouped_counts).applyInArrow(
        lambda bucket_sets, frequencies: prefix_filter.choose_prefixes(
            bucket_sets, frequencies
        ),
        PREFIXES_SCHEMA,
    )
