"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tallyhouse.catalog import get_equivalent_sql
from tallyhouse.llm import queries
from tallyhouse.llm.dedup import jaccard, tiles
from tallyhouse.llm.dedup.prefixes import MAX_MATCHES, PrefixFilter
from tallyhouse.llm.dedup.shingles import build_shingle_sets
from tests.llm.corpora import documents, make_long_text, make_edge_case_rows
from tests.llm.plain import shingles, find_component_ids
from tests.support import assert_matches_sql, assert_rows


def make_near_duplicates() -> list[tuple]:
    """Build near-duplicate groups with similarities on both sides of any threshold.

    One group is very large, and many documents share a boilerplate line.
    """
    rng, texts = Random(1), []
    for seed, (num_words, num_copies) in enumerate(
        [(60, 150), (300, 12), (8, 9), *[(40, 4)] * 40]
    ):
        for _ in range(num_copies):
            variant = make_long_text(num_words, seed).split()[
                : num_words - rng.choice((0, 0, num_words // 8))
            ]
            for _ in range(rng.choice((0, 1, 1, 2, 4))):
                variant[rng.randrange(len(variant))] = rng.choice("xyz")
            texts.append(
                " ".join(variant)
                + rng.choice(("", "", "\nall rights are reserved here"))
            )
    return [
        (key, text, "en") for key, text in zip(rng.sample(range(-500, 500), 400), texts)
    ]


def brute_force_clusters(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = {key: shingles(text, width) for key, text, _ in rows}
    bit_positions = {
        shingle: n for n, shingle in enumerate(set().union(*shingle_sets.values()))
    }
    bitsets = {
        key: sum(1 << bit_positions[shingle] for shingle in shingle_set)
        for key, shingle_set in shingle_sets.items()
    }
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(bitsets.items(), 2)
        if a and 100 * (a & b).bit_count() >= percent * (a | b).bit_count()
    ]
    roots = find_component_ids(shingle_sets, edges)
    degrees = Counter(key for edge in edges for key in edge)
    return [
        (key, len(shingle_sets[key]), roots[key], degrees[key]) for key in shingle_sets
    ]


@given(st.lists(st.text("abAÉ \n", max_size=25), max_size=5), st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashed_sets = [
        hashes.tolist()
        for hashes in build_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    reference_sets = [shingles(text, width) for text in texts]
    assert all(hashes == sorted(set(hashes)) for hashes in hashed_sets)
    overlaps = [len(set(a) & set(b)) for a in hashed_sets for b in hashed_sets]
    assert overlaps == [len(a & b) for a in reference_sets for b in reference_sets]


def test_prefix_is_extended_only_while_cost_decreases():
    cheapest_matches = PrefixFilter(80).cheapest_matches
    assert cheapest_matches(np.array([1] * 21 + [900] * 79)) == 0
    assert cheapest_matches(np.array([1] * 20 + [2] + [900] * 79)) == 1
    assert cheapest_matches(np.array([30] * 24 + [90_000] * 76)) == 4
    assert cheapest_matches(np.array([30] * 100)) == MAX_MATCHES


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 55)])
def test_links_are_counted_exactly_once_across_blocks(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(tiles, "SETS_PER_BLOCK", 10)
    rows = make_near_duplicates()
    result_df = jaccard.cluster_by_jaccard(documents(spark, rows), width, percent)
    assert_rows(result_df, brute_force_clusters(rows, width, percent))


def test_deduplication_keeps_smallest_key_per_component(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SETS_PER_BLOCK", 10)
    rows = make_near_duplicates()
    deduped_df = jaccard.drop_near_duplicates(documents(spark, rows)).select("doc_id")
    assert_rows(
        deduped_df, {(root,) for _, _, root, _ in brute_force_clusters(rows, 5, 80)}
    )


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of set-to-tile assignments for each join in the test."""
    counts, original_visits = [], tiles._visits

    def spy_visits(df: DataFrame) -> DataFrame:
        counts.append(original_visits(df).count())
        return original_visits(df)

    monkeypatch.setattr(tiles, "_visits", spy_visits)
    return counts


def test_tile_assignments_scale_linearly_with_near_duplicate_group_size(spark, visits):
    rng = Random(2)
    rows = []
    base_words = make_long_text(300).split()
    for key in range(4_000):
        edit_positions = set(rng.sample(range(300), 4))
        words = (
            f"edit{key}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )
        rows.append((key, " ".join(words), None))
    for size in (4_000, 1_000):
        result_df = jaccard.cluster_by_jaccard(
            documents(spark, rows[:size]), 4, 85, count_links=False
        )
    assert_rows(
        result_df, [row[:3] for row in brute_force_clusters(rows[:1_000], 4, 85)]
    )
    assert visits[0] <= 5 * max(visits[1], 100)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark, visits):
    base_text = make_long_text(100)
    rows = [(key, f"{base_text} visitor {key}", None) for key in range(3_000)]
    result_df = jaccard.cluster_by_jaccard(documents(spark, rows))
    assert_rows(
        result_df.groupBy("component_id", "n_links").count(), [(0, 2_999, 3_000)]
    )
    assert visits == [0]


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        *make_edge_case_rows(),
        (200, nine_words, None),
        (201, nine_words[:-2], None),
        (202, nine_words[:-4], None),
        (203, make_long_text(40_000) + " and a new end", None),
        (204, "a text without a key", None),
    ]
    reference_rows = brute_force_clusters(
        [row for row in rows if row[0] not in (None, 102)], 5, 80
    )
    assert {(200, 5, 200, 1), (201, 4, 200, 1), (202, 3, 202, 0), (5, 1, 4, 1)} < set(
        reference_rows
    )
    duplicate_or_null_key_rows = [
        (101, 1, 101, 0),
        (102, 1, 102, 0),
        (102, 1, 102, 0),
        (None, 1, None, 0),
    ]
    assert_rows(
        jaccard.cluster_by_jaccard(documents(spark, rows)),
        reference_rows + duplicate_or_null_key_rows,
    )


def test_job_matches_sql(spark, data_dir):
    job = queries.near_copies
    assert_matches_sql(job(spark, data_dir), get_equivalent_sql(job), data_dir)


def test_handles_empty_input(spark):
    assert jaccard.cluster_by_jaccard(documents(spark, [])).isEmpty()
