"""Distributed connected components for graphs too large for a single machine.

Edges point from a node to one with a smaller ID. Each iteration merges edges within size-bounded
buckets of nodes, then applies pointer jumping, until every component is a star. These are the two
steps of Kiveris et al. (2014), and the number of iterations grows with log(nodes).
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit

from tallyhouse.llm.common.batches import hash_bucket, map_buckets
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.workspace import materialize

EDGES_PER_BUCKET = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (`node`, `root`) edges to one row per node, pointing to its component's minimum ID.

    The minimum node itself is omitted. Each iteration is materialized to the shared directory.
    """
    edges = edges.where("node != root").select("node", "root")
    num_buckets = max(1, ceil(edges.count() / EDGES_PER_BUCKET))
    while True:
        bucketed_df = edges.withColumn("bucket", hash_bucket(num_buckets, "node"))
        edges = materialize(
            map_buckets(
                bucketed_df, num_buckets, _to_star_edges, "node bigint, root bigint"
            )
        )
        unconverged_df = materialize(_find_unconverged_nodes(edges))
        if unconverged_df.isEmpty():
            return edges.distinct()
        joined_df = join_lookup(edges, unconverged_df, ["root"])
        edges = joined_df.select("node", coalesce("next_root", "root").alias("root"))


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _to_star_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_components(*np.split(node_indices, 2), len(nodes))]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum root of each node that has multiple roots or is an intermediate root."""
    endpoints_df = edges.union(edges.select("root", lit(None)))
    return (
        endpoints_df.groupBy("node")
        .agg(
            F.min("root").alias("next_root"),
            F.max("root").alias("last_root"),
            bool_or(isnull("root")).alias("is_root"),
        )
        .where("next_root IS NOT NULL AND (is_root OR next_root < last_root)")
        .select(col("node").alias("root"), "next_root")
    )
