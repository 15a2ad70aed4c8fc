"""Cluster near-duplicates from similarity links without materializing all pairs.

Exact duplicates are first grouped under one representative (`leader`), and only representatives
are compared. Comparisons run in size-bounded tiles, with each pair in at most one tile. A tile
emits one row per linked item, with its link count and the smallest ID connected to it in that tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm.dedup.components import connected_components, label_components
from tallyhouse.llm.dedup.groups import with_group_totals
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.workspace import materialize

LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"


def with_representatives(items_df: DataFrame) -> DataFrame:
    """Add the minimum ID (`leader`) and row count (`copies`) per `digest`, then materialize.

    The `id` column must be unique.
    """
    aggregations = {"leader": (F.min, "id"), "copies": (F.sum, lit(1))}
    return materialize(with_group_totals(items_df, "digest", "id", **aggregations))


def summarize_tile_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Aggregate the links between rows `left[i]` and `right[i]` of a tile sorted by `id`."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = ids[label_components(left, right, len(ids))]
    is_linked = n_links > 0
    return pa.table(
        {
            "node": ids[is_linked],
            "root": roots[is_linked],
            "n_links": n_links[is_linked],
        }
    )


def assign_components(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return `id`, `component_id` and `n_links` per member from all representatives' tile links."""
    links_df = materialize(links_df)
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    representatives_df = link_counts_df.join(
        connected_components(links_df), "node", "left"
    )
    lookup_df = materialize(representatives_df.withColumnRenamed("node", "leader"))
    return join_lookup(members_df, lookup_df, ["leader"]).selectExpr(
        "id",
        "coalesce(root, leader) AS component_id",
        "copies - 1 + nvl(n_links, 0) AS n_links",
    )
