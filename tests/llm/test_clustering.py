"""Tests for integer k-means against a pure Python, arbitrary-precision reference."""

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.selection.clustering import (
    assign_clusters,
    cluster_embeddings,
    squared_distances,
    with_inertia,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, create_df, get_physical_plan

POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-(2**40), 2**40)), min_size=1
)
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [1.0, None],
    [nan, 1.0],
    [1.0, -inf],
]
RANDOM_POINTS = list(
    enumerate(np.random.default_rng(0).normal(size=(80, 2)).tolist(), 100)
)

CASES = {
    "odd rows": [
        *enumerate(INVALID_VECTORS),
        *RANDOM_POINTS,
        *RANDOM_POINTS[:3],
        (None, [-1e-300, -0.0]),
    ],
    "equal centroids, of which some stay empty": [
        (key, [key % 2, -0.3]) for key in range(30)
    ],
    "ties": [(key, [key % 5 / 64, key % 3 / 64]) for key in range(45)],
    "sums beyond a long": [
        *RANDOM_POINTS[:9],
        (1, [3e38, 0.0]),
        (2, [-1e17, 1e17]),
        (3, [1e7, 0.0]),
    ],
    "fewer vectors than clusters": RANDOM_POINTS[:2],
    "no usable vector": list(enumerate(INVALID_VECTORS)),
    "no rows": [],
}


def distance(left, right) -> int:
    return sum((a - b) ** 2 for a, b in zip(left, right))


def by_hand(rows: list[tuple], num_clusters: int, dimensions: int) -> list[tuple]:
    points = [
        (key, [floor(64 * x) for x in vector])
        for key, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and isfinite(x) for x in vector)
    ]
    points.sort(
        key=lambda row: (row[0] is None, sha256(f"1:{row[0]}".encode()).hexdigest())
    )
    centroids = [point for _, point in points[:num_clusters]]

    def assign_points() -> list[tuple[int, int]]:
        return [
            min((distance(point, c), n) for n, c in enumerate(centroids))
            for _, point in points
        ]

    for _ in range(3):
        assignments = assign_points()
        for cluster_id in {cluster_id for _, cluster_id in assignments}:
            members = [
                point
                for (_, point), (_, n) in zip(points, assignments)
                if n == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]

    assignments, result = assign_points(), []
    for (key, _), (min_distance, cluster_id) in zip(points, assignments):
        sums = (
            min_distance,
            sum(d for d, n in assignments if n == cluster_id),
            sum(d for d, _ in assignments),
        )
        digest = sha256(",".join(map(str, centroids[cluster_id])).encode()).hexdigest()
        result.append(
            (
                key,
                cluster_id,
                *(value if value < 2**63 else None for value in sums),
                digest,
            )
        )
    return result


@given(POINTS, POINTS)
def test_lookup_table_distances_are_exact(points, centroids):
    actual = squared_distances(np.array(points, float), np.array(centroids))
    assert actual.tolist() == [
        [distance(point, c) for c in centroids] for point in points
    ]


@pytest.mark.parametrize("case", CASES)
def test_edge_cases_match_reference(spark, case):
    df = create_df(spark, "vec_id bigint, embedding array<double>", CASES[case])
    df = with_conflicting_columns(df).selectExpr("*", "0 AS point", "0 AS cluster")
    result_df = with_inertia(
        *cluster_embeddings(df.repartition(3), clusters=4, dimensions=2)
    )
    assert_rows(result_df, by_hand(CASES[case], 4, 2))


def test_assigns_new_vectors_to_nearest_centroid(spark):
    centroids = np.array([[0, 0], [64, 0], [64, 0]])
    rows = [*enumerate(INVALID_VECTORS), (7, [0.5, 0.0]), *[(None, [1.0, -0.01])] * 2]
    df = with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", rows)
    )
    result_df = assign_clusters(df, centroids)
    assert_rows(result_df, [(7, 0, 32**2), (None, 1, 1), (None, 1, 1)])
    assert "Exchange" not in get_physical_plan(result_df)
    assert assign_clusters(df.limit(0), centroids).isEmpty()
    with pytest.raises(ValueError, match="centroid"):
        assign_clusters(df, centroids[:0])


def test_job_matches_reference(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert_rows(queries.embedding_clusters(spark, data_dir), by_hand(rows, 16, 64))
