"""Tests for product-quantised near-duplicate search against a brute-force all-pairs comparison."""

from unittest.mock import Mock

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.dedup import embeddings
from tallyhouse.llm.dedup.balls import BallIndex
from tallyhouse.llm.dedup.embeddings import (
    IndexSettings,
    cluster_by_cosine,
    measure_recall,
)
from tallyhouse.llm.dedup.quantiser import Quantiser, normalize_rows
from tallyhouse.llm.tables import EMBEDDINGS
from tests.llm.corpora import with_conflicting_columns
from tests.llm.plain import find_component_ids
from tests.support import assert_rows, append_parquet_file, create_df

SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_rows(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_lookup_table_distances_are_within_quantisation_error():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(800, 30)))
    quantiser = Quantiser.fit(unit_vectors, lists=9, cosine=0.95, recall=0.9)
    members = unit_vectors[quantiser.nearest_lists(unit_vectors)[:, 0] == 4]
    codes, error = quantiser.encode(members, np.full(len(members), 4))
    exact = np.linalg.norm(members[:, None] - unit_vectors, axis=2)
    assert (
        abs(quantiser.distances(codes, unit_vectors, 4) ** 0.5 - exact)
        <= error[:, None] + 1e-4
    ).all()
    assert error.mean() < 0.45


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(3000, 64)))
    above = rotate_vectors(base[:1000], 0.951, rng)
    below = rotate_vectors(base[-500:], 0.949, rng)
    vectors = np.vstack([base, above, below])
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = cluster_by_cosine(
        df, index=IndexSettings(sample_rows=2000, list_rows=50)
    )
    counts = np.array([row.n_links for row in result_df.orderBy("vec_id").collect()])
    true_counts = brute_force_adjacency(vectors).sum(axis=1)
    assert (counts <= true_counts).all() and counts.sum() >= 0.95 * true_counts.sum()
    assert (
        measure_recall(df, result_df, every=5)
        == counts[::5].sum() / true_counts[::5].sum()
    )


@pytest.mark.parametrize("dimensions", [64, 256])
def test_held_out_recall_with_index_sized_for_billions_of_rows(dimensions):
    rng = np.random.default_rng(3)
    sample, held_out = np.split(
        normalize_rows(rng.normal(size=(9_000, dimensions))), [8_000]
    )
    quantiser = Quantiser.fit(sample, lists=4e6, cosine=0.95, recall=0.98)
    assert (
        quantiser._share_meeting(held_out, rotate_vectors(held_out, 0.951, rng)) >= 0.95
    )


def test_mixed_dimensions_match_brute_force_and_sample_only_once(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = []
    expected = []
    for dim in range(1, 121):
        centre = rng.normal(size=dim)
        cluster = centre + rng.normal(0, 0.22, (50 if dim == 64 else 1 + dim % 6, dim))
        adjacency = brute_force_adjacency(cluster)
        keys = range(len(vectors), len(vectors) + len(cluster))
        roots = find_component_ids(
            keys, (np.argwhere(adjacency) + len(vectors)).tolist()
        )
        counts = zip(keys, adjacency.sum(axis=1).tolist())
        expected += [
            (key, count, roots[key], roots[key] == key) for key, count in counts
        ]
        vectors += cluster.tolist()
    monkeypatch.setattr(embeddings, "draw", Mock(wraps=embeddings.draw))
    assert_rows(
        cluster_by_cosine(create_df(spark, SCHEMA, enumerate(vectors))), expected
    )
    assert embeddings.draw.call_count == 1


def test_job_finds_injected_duplicates_and_pair_at_threshold(spark, tmp_path):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(1_500, 64)))
    # This pair's cosine similarity is 19 / 20, exactly the threshold.
    boundary_pair = np.pad([[1, 0, 0, 0, 0], [19, 6, 1, 1, 1]], ((0, 0), (0, 59)))
    injected = [rotate_vectors(base[:40], cosine, rng) for cosine in (0.99, 0.98, 0.94)]
    vectors = (
        np.vstack([boundary_pair, base, *injected]).astype(np.float32).astype(float)
    )
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(norms), dtype=bool
    )
    assert adjacency[0, 1]
    roots = find_component_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    append_parquet_file(tmp_path, EMBEDDINGS, enumerate(vectors.tolist()))
    assert_rows(
        queries.embedding_copies(spark, str(tmp_path)),
        [
            (key, int(adjacency[key].sum()), root, key == root)
            for key, root in roots.items()
        ],
    )


def test_link_counts_are_exact_for_large_cluster_spanning_tiles(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "MEMBERS_PER_TILE", 40)
    monkeypatch.setattr(embeddings, "QUERIES_PER_TILE", 150)
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(300, 18)))
    near_duplicates = rotate_vectors(base[[0] * 200], 0.975, rng)
    vectors = rng.permutation(
        np.vstack([base, near_duplicates, near_duplicates[[0] * 50], 7 * base[1:9]])
    )
    adjacency = brute_force_adjacency(vectors)
    roots = find_component_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert_rows(
        cluster_by_cosine(df, index=IndexSettings(list_rows=130, recall=1.0)),
        [
            (key, int(adjacency[key].sum()), root, key == root)
            for key, root in roots.items()
        ],
    )


def test_link_counts_are_exact_for_overlapping_dense_clusters_and_neighbours(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "MEMBERS_PER_TILE", 100)
    monkeypatch.setattr(embeddings, "QUERIES_PER_TILE", 150)
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.normal(size=(200, 8)))
    centres = np.vstack([base[:2], rotate_vectors(base[:1], 0.94, rng)])
    clusters = rotate_vectors(centres.repeat(150, axis=0), 0.998, rng)
    neighbours = [
        rotate_vectors(centres.repeat(15, axis=0), cosine, rng)
        for cosine in (0.988, 0.987, 0.951, 0.9)
    ]
    vectors = rng.permutation(np.vstack([base, clusters, clusters[::40], *neighbours]))
    assert len(BallIndex.fit(vectors, 0.95)[0].pivots) >= 3

    adjacency = brute_force_adjacency(vectors)
    roots = find_component_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert_rows(
        cluster_by_cosine(df),
        [
            (key, int(adjacency[key].sum()), root, key == root)
            for key, root in roots.items()
        ],
    )


@pytest.mark.parametrize("others", [0, 500])
def test_dense_cluster_members_are_not_assigned_to_tiles(spark, monkeypatch, others):
    assignment_counts = []
    original_tiles = embeddings._tiles

    def spy_tiles(indexed_df):
        assignment_counts.append(original_tiles(indexed_df).where("id < 6000").count())
        return original_tiles(indexed_df)

    monkeypatch.setattr(embeddings, "_tiles", spy_tiles)
    rng = np.random.default_rng(6)
    base = normalize_rows(rng.normal(size=(1 + others, 32)))
    vectors = np.vstack([rotate_vectors(base[[0] * 6000], 0.995, rng), base[1:]])
    result_df = cluster_by_cosine(create_df(spark, SCHEMA, enumerate(vectors.tolist())))
    singletons = [(key, 0, key, True) for key in range(6000, len(vectors))]
    assert_rows(
        result_df, [(key, 5999, 0, key == 0) for key in range(6000)] + singletons
    )
    assert assignment_counts == [0]


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [2.0, 0.0, 0.1]),
        (25, [5.0]),
        (None, [1.0, 0.0]),
    ]
    expected = [
        *((key, 0, key, True) for key in [*range(len(invalid_vectors)), 25]),
        *[(20, 2, 20, True)] * 2,
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
        (None, 0, None, True),
    ]
    assert_rows(
        cluster_by_cosine(with_conflicting_columns(create_df(spark, SCHEMA, rows))),
        expected,
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_by_cosine(create_df(spark, SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="cosine"):
        cluster_by_cosine(create_df(spark, SCHEMA, []), cosine=1.5)
