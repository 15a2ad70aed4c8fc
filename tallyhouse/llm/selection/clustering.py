"""K-means on integer-quantized embeddings, using scalar lookup tables for distances.

Quantized components have low cardinality. For each dimension, a task precomputes the squared
difference between every distinct value and every centroid, then sums table rows to get distances.

Integer arithmetic makes the result independent of partitioning and retries. Each iteration is one
pass and shuffles no vectors: tasks emit only partial sums per cluster, regardless of cluster size.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    forall,
    lit,
    rint,
    sha2,
    transform,
)

from tallyhouse.llm.common.batches import (
    Batches,
    map_batches,
    slices,
    with_batch_columns,
)
from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.sources.results import create_small_df
from tallyhouse.sources.workspace import materialize

_MAX_LONG = 2**63 - 1

# Partial sums are split into limbs of this base so aggregating them across tasks cannot overflow.
_LIMB_BASE = 2**32

_CLUSTER_SCHEMA = (
    "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
)


def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int = 16,
    iterations: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
    key: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Return each valid vector's key, `cluster` and squared `distance`, plus the centroid matrix.

    Each component `x` is quantized to `floor(scale * x)`. The initial centroids are the vectors
    with the smallest SHA-256 of `<seed>:<key>`. Each iteration sets them to the floored mean of
    their cluster; an empty cluster keeps its centroid. Distance ties go to the lowest cluster id.

    Vectors are dropped if they are null, have a length other than `dimensions`, or contain a null
    or a value that is not finite after scaling. Large components stay exact, and a distance that
    overflows a long is null. Duplicate rows each count, and rows with a null key are chosen last as
    initial centroids. With fewer vectors than clusters, each vector seeds its own cluster. Other
    columns are ignored, and empty input returns no rows.
    """
    if min(clusters, dimensions, scale) < 1 or iterations < 0:
        raise ValueError(
            "clusters, dimensions and scale must be positive, iterations 0 or more"
        )
    points = materialize(_quantize_vectors(embeddings, dimensions, scale, key, vector))
    centroids = _init_centroids(points, clusters, seed).reshape(-1, dimensions)
    for _ in range(iterations if len(centroids) else 0):
        centroids = _update_centroids(centroids, points)
    return _assign_points(points, centroids, key), centroids


def assign_clusters(
    embeddings: DataFrame,
    centroids: np.ndarray,
    scale: int = 64,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Assign new vectors to centroids from `cluster_embeddings`, in one pass with no shuffle.

    `scale` must match the value used to fit the centroids. The output schema and the handling of
    invalid vectors, ties, duplicates, other columns and empty input match `cluster_embeddings`.
    """
    if not len(centroids):
        raise ValueError("there must be at least one centroid")
    return _assign_points(
        _quantize_vectors(embeddings, centroids.shape[1], scale, key, vector),
        centroids,
        key,
    )


def with_inertia(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add `cluster_inertia`, `inertia` and `centroid_sha256` to the output of `cluster_embeddings`.

    The first two are the per-cluster and overall sums of distances, or null on long overflow.
    The hash covers the centroid's comma-separated components. Empty input returns no rows.
    """
    assignments = materialize(assignments)
    distance = coalesce(
        col("distance").cast("decimal(38,0)"), expr(f"{_MAX_LONG + 1}BD")
    )
    sums = dict(assignments.groupBy("cluster").agg(F.sum(distance)).collect())
    inertia = _long_or_none(sum(map(int, sums.values())))
    summary_rows = (
        {
            "cluster": cluster,
            "cluster_inertia": _long_or_none(int(total)),
            "inertia": inertia,
            "centroid_sha256": sha256(
                ",".join(map(str, centroids[cluster])).encode()
            ).hexdigest(),
        }
        for cluster, total in sums.items()
    )
    summary = create_small_df(assignments.sparkSession, summary_rows, _CLUSTER_SCHEMA)
    joined = assignments.join(broadcast(summary), "cluster")
    return joined.select(*assignments.columns, *summary.columns[1:])


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances between integer-valued points and centroids via lookup tables."""
    points, centroids = _as_integers(points, centroids)
    distances = np.zeros((len(points), len(centroids)), points.dtype)
    for point_values, centroid_values in zip(points.T, centroids.T):
        unique_values, indices = np.unique(point_values, return_inverse=True)
        lookup_table = (unique_values[:, None] - centroid_values) ** 2
        distances += lookup_table.take(indices, axis=0)
    return distances


def _quantize_vectors(
    df: DataFrame, dimensions: int, scale: int, key: str, vector: str
) -> DataFrame:
    """Return `id` and the quantized `point` for valid rows, using doubles to fit any magnitude."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return rint(scaled) - (rint(scaled) > scaled).cast("double")

    # Spark orders NaN above infinity, so one comparison filters out both.
    is_finite = forall(
        vector, lambda component: F.abs(component.cast("double") * scale) < inf
    )
    valid_df = df.where((array_size(vector) == dimensions) & is_finite)
    return valid_df.select(
        col(key).alias("id"), transform(vector, quantize).alias("point")
    )


def _init_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    seeded_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    initial_rows = (
        points.orderBy(seeded_hash.asc_nulls_last(), "point").limit(clusters).collect()
    )
    return _as_integers(np.array([row.point for row in initial_rows]))[0]


def _update_centroids(centroids: np.ndarray, points: DataFrame) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    sum_partition = partial(_partial_cluster_sums, centroids=centroids)
    limbs_df = map_batches(
        points.select("point"), sum_partition, "cell bigint, place int, digit bigint"
    )
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cell, limb_index, total in (
        limbs_df.groupBy("cell", "place").sum("digit").collect()
    ):
        sums.flat[cell] += total * _LIMB_BASE**limb_index
    counts = sums[:, -1:]
    return _as_integers(
        np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
    )[0]


def _partial_cluster_sums(batches: Batches, centroids: np.ndarray) -> Batches:
    """Yield a partition's matrix of per-cluster sums as limbs, with counts in the last column."""
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for batch in slices(batches, "point"):
        (points,) = _as_integers(_to_matrix(batch["point"]))
        batch_sums = np.zeros(sums.shape, points.dtype)
        points_with_count = np.insert(points, points.shape[1], 1, axis=1)
        np.add.at(
            batch_sums,
            squared_distances(points, centroids).argmin(axis=1),
            points_with_count,
        )
        sums += batch_sums.astype(object)
    for limb_index, limbs in enumerate(_split_into_limbs(sums.ravel())):
        cells = np.flatnonzero(limbs)
        limb_indices = np.full(len(cells), limb_index, np.int32)
        yield pa.record_batch(
            {"cell": cells, "place": limb_indices, "digit": limbs[cells]}
        )


def _assign_points(points: DataFrame, centroids: np.ndarray, key: str) -> DataFrame:
    assign_nearest = partial(_assign_batch, centroids=centroids)
    assignments = with_batch_columns(
        points, col("point"), assign_nearest, "cluster int, distance bigint"
    )
    return assignments.select(col("id").alias(key), "cluster", "distance")


def _assign_batch(lists: pa.Array, centroids: np.ndarray) -> dict:
    distances = squared_distances(_to_matrix(lists), centroids)
    min_distances = pa.array(
        map(_long_or_none, distances.min(axis=1).tolist()), pa.int64()
    )
    return {
        "cluster": distances.argmin(axis=1).astype(np.int32),
        "distance": min_distances,
    }


def _as_integers(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast to int64 if no distance between rows can overflow, otherwise to Python integers."""
    max_safe_value = isqrt(_MAX_LONG // max(matrices[0].shape[-1], 1)) // 2
    if all(np.abs(matrix).max(initial=0) <= max_safe_value for matrix in matrices):
        return [matrix.astype(np.int64) for matrix in matrices]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def _split_into_limbs(numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Yield limbs in base `_LIMB_BASE`, least significant first, each with its integer's sign."""
    signs = np.sign(numbers)
    remaining = np.abs(numbers)
    while remaining.any():
        yield (signs * (remaining % _LIMB_BASE)).astype(np.int64)
        remaining = remaining // _LIMB_BASE


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return RaggedArray.of_lists(lists).values.reshape(len(lists), -1)


def _long_or_none(number: int) -> int | None:
    return number if number <= _MAX_LONG else None
