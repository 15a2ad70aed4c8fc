"""Near-duplicate detection by embedding cosine similarity, using a product-quantised (IVF-PQ) index.

Each distinct vector is assigned to its nearest inverted list and probes a few lists. Candidates
are selected by distance table lookups on the members' PQ codes, allowing for each member's
quantisation error to avoid false negatives, then verified by exact cosine similarity. Only the
choice of probed lists can lose recall. Oversized lists are split into tiles to bound the number of
vectors per task.

A large cluster of near-identical vectors gets a dedicated list with a negative ID; see `balls`.
Its members are already known to be linked, so only the surrounding vectors probe that list.

Each vector dimension has a separate index. Rare dimensions, whose vectors fit in one tile, are
indexed and searched within a single task, so any number of them adds only one extra pass.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.common.batches import (
    Batches,
    map_batches,
    map_groups,
    with_batch_columns,
)
from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.llm.common.sampling import draw
from tallyhouse.llm.dedup.balls import BallIndex
from tallyhouse.llm.dedup.classes import (
    LINKS_SCHEMA,
    assign_components,
    summarize_tile_links,
    with_representatives,
)
from tallyhouse.llm.dedup.quantiser import Quantiser, scale_rows, normalize_rows
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.results import create_small_df
from tallyhouse.sources.workspace import materialize

MEMBERS_PER_TILE = 1024
QUERIES_PER_TILE = 8192

_QUERY_BATCH_SIZE = 512

# Allows for float32 rounding error in the distances.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index.

    Attributes:
        sample_rows: maximum number of vectors used to train the centroids. All vectors are indexed.
        sample_values: maximum total number of elements in the training sample (32 MB as float32).
        list_rows: target average number of vectors per inverted list.
        recall: target recall for pairs exactly at the similarity threshold. Recall is higher for
            more similar pairs.
    """

    sample_rows: int = 50_000
    sample_values: int = 2**23
    list_rows: int = 512
    recall: float = 0.98


def cluster_by_cosine(
    embeddings: DataFrame,
    cosine: float = 0.95,
    index: IndexSettings = IndexSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster embeddings and return each row's integer key, `n_links`, `component_id` and `kept`.

    Candidate pairs are linked if their similarity, computed in double precision, is at least
    `cosine`. `component_id` is the smallest key in the connected component, and the row with that
    key is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Rows with a null key are kept, with a null component.
    For duplicate keys, one row is compared and all receive its result. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < cosine <= 1:
        raise ValueError(f"the cosine must be above 0 and at most 1, not {cosine}")
    valid_vectors = _select_valid_vectors(embeddings, key, vector).withColumn(
        "digest", array(xxhash64("vector"), xxhash64(size("vector"), "vector"))
    )
    members = with_representatives(
        valid_vectors.groupBy("id").agg(F.min("digest").alias("digest"))
    )
    representatives = valid_vectors.join(members.where("id = leader"), ["id", "digest"])
    distinct_vectors = materialize(
        representatives.dropDuplicates(["id", "digest"]).drop("digest", "leader")
    )

    components = assign_components(
        members, _find_links_by_dimension(distinct_vectors, cosine, index)
    )
    all_ids = embeddings.select(col(key).cast("bigint").alias("id"))
    return all_ids.join(components, "id", "left").select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
        expr("component_id IS NULL OR component_id = id").alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    cosine: float = 0.95,
    every: int = 50,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Return the fraction of true links found by `cluster_by_cosine`, or 1 if there are none.

    Rows whose key is a multiple of `every` are compared against all rows by brute force, one
    bounded block of queries per pass. Keys must be unique.
    """
    vectors = _select_valid_vectors(embeddings, key, vector)
    is_query = col("id") % every == 0
    true_links = 0
    for dim, n_queries in (
        vectors.where(is_query).groupBy(size("vector")).count().collect()
    ):
        same_dim_vectors = vectors.where(size("vector") == dim)
        n_blocks = ceil(n_queries / QUERIES_PER_TILE)
        for block in range(n_blocks):
            queries = same_dim_vectors.where(
                is_query & (pmod(xxhash64("id"), n_blocks) == block)
            )
            true_links += _count_close_pairs(
                queries.toArrow(), same_dim_vectors, cosine
            )
    found_links = clusters.where(col(key) % every == 0).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links else 1.0


def _select_valid_vectors(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = embeddings.select(
        col(key).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    # Spark orders NaN above infinity, so a single comparison rejects both.
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors.where(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _find_links_by_dimension(
    vectors: DataFrame, cosine: float, index: IndexSettings
) -> DataFrame:
    """Find tile links among distinct vectors. The most common dimension is never treated as rare."""
    dim_col = size("vector")
    count_and_dim = struct("count", "length")
    dim_counts = vectors.groupBy(dim_col.alias("length")).count().where("count > 1")
    multi_tile_agg = collect_list(when(col("count") > MEMBERS_PER_TILE, count_and_dim))
    n_dims, most_common, multi_tile_dims = dim_counts.agg(
        count("*"), F.max(count_and_dim), multi_tile_agg
    ).first()
    if not n_dims:
        return create_small_df(vectors.sparkSession, [], LINKS_SCHEMA)

    links = []
    common_dims = {dim: n_rows for n_rows, dim in (most_common, *multi_tile_dims)}
    for dim, n_rows in common_dims.items():
        same_dim_vectors = vectors.where(dim_col == dim)
        links.append(
            _links(
                same_dim_vectors,
                *_fit_index(same_dim_vectors, n_rows, dim, cosine, index),
            )
        )
    if n_dims > len(common_dims):
        rare_dim_vectors = vectors.where(~dim_col.isin(*common_dims)).withColumn(
            "length", dim_col
        )
        search_group = partial(_index_and_search, cosine=cosine)
        links.append(
            map_groups(rare_dim_vectors, ["length"], search_group, LINKS_SCHEMA)
        )
    return reduce(DataFrame.union, links)


def _fit_index(
    vectors: DataFrame, rows: int, length: int, cosine: float, index: IndexSettings
) -> tuple[Quantiser, BallIndex]:
    """Fit the balls, then fit centroids and probes on the remaining vectors, as only those use them."""
    sample_rows = max(2, min(index.sample_rows, index.sample_values // length))
    batches = draw(vectors, sample_rows, "id").toArrow().to_batches(_QUERY_BATCH_SIZE)
    sample = np.concatenate(
        [_units(batch["vector"]).astype(np.float32) for batch in batches]
    )
    balls, is_outside_balls = BallIndex.fit(sample, cosine)
    n_lists = rows * is_outside_balls.mean() / index.list_rows
    sample = sample[is_outside_balls] if is_outside_balls.sum() > 1 else sample
    return (
        replace(
            Quantiser.fit(sample, n_lists, cosine, index.recall), extra=balls.pivots
        ),
        balls,
    )


def _links(
    vectors: DataFrame, fitted_quantiser: Quantiser, balls: BallIndex
) -> DataFrame:
    """Find tile links among distinct vectors of the same dimension."""
    quantiser_bc = vectors.sparkSession.sparkContext.broadcast(fitted_quantiser)
    index_batch = partial(_index_vectors, quantiser=quantiser_bc, balls=balls)
    index_schema = "probed array<bigint>, codes binary, error float"
    indexed = materialize(
        with_batch_columns(vectors, col("vector"), index_batch, index_schema)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search(tile, quantiser_bc.value, balls.cosine)

    tile_links = map_groups(
        _tiles(indexed), ["list", "tile"], search_tile, LINKS_SCHEMA
    )
    return (
        tile_links.union(_links_within_balls(indexed))
        if len(balls.pivots)
        else tile_links
    )


def _index_vectors(vectors: pa.Array, quantiser: Broadcast, balls: BallIndex) -> dict:
    """Encode vectors. `probed` holds each vector's assigned list, then the other lists it probes."""
    unit_vectors = _units(vectors)
    nearest_lists = quantiser.value.nearest_lists(unit_vectors)
    is_member, probes_ball = balls.place(unit_vectors)
    ball_lists = np.broadcast_to(~np.arange(len(balls.pivots)), is_member.shape)
    is_outside_balls = np.broadcast_to(
        ~is_member.any(axis=1, keepdims=True), nearest_lists.shape
    )
    mask = np.hstack([is_member, is_outside_balls, probes_ball])
    probed = RaggedArray.of_lengths(
        np.hstack([ball_lists, nearest_lists, ball_lists])[mask], mask.sum(axis=1)
    )
    codes, error = quantiser.value.encode(
        unit_vectors, probed.values[probed.offsets[:-1]]
    )
    return {
        "probed": probed.to_lists(),
        "codes": _rows(codes).to_binary(),
        "error": error,
    }


def _links_within_balls(indexed: DataFrame) -> DataFrame:
    """Link all members of each ball to each other. Broadcasts one row per ball, at most `MAX_PIVOTS`."""
    members = indexed.selectExpr("probed[0] AS list", "id", "copies").where("list < 0")
    totals = members.groupBy("list").agg(
        F.min("id").alias("root"), F.sum("copies").alias("rows")
    )
    return members.join(broadcast(totals), "list").selectExpr(
        "id", "root", "rows - copies"
    )


def _tiles(indexed: DataFrame) -> DataFrame:
    """Replicate each vector to every tile in which it is a member, a query or both.

    Each list is partitioned into a grid of tiles, with members split across rows and queries across
    columns. Codes and probes are populated for members only.
    """
    probes = indexed.selectExpr("*", "posexplode(probed) AS (rank, list)")
    probes = probes.withColumn("searches", expr("rank > 0 OR list >= 0"))
    grids = probes.groupBy("list").agg(
        F.ceil(count_if(col("rank") == 0) / MEMBERS_PER_TILE).alias("height"),
        F.ceil(count_if("searches") / QUERIES_PER_TILE).alias("width"),
    )
    oversized_lists = materialize(grids.where("height > 1 OR width > 1"))
    assignments = (
        join_lookup(probes, oversized_lists, ["list"])
        .fillna(1, ["height", "width"])
        .where("height > 0 AND width > 0")
        .selectExpr(
            "*", "pmod(xxhash64(id), height) AS row", "pmod(hash(id), width) AS col"
        )
    )
    query_tiles = (
        "if(searches, sequence(col, col + (height - 1) * width, width), array())"
    )
    member_tiles = "if(rank = 0, sequence(row * width, (row + 1) * width - 1), array())"
    is_member = expr("rank = 0 AND tile DIV width = row")
    return assignments.selectExpr(
        "*", f"explode(array_union({query_tiles}, {member_tiles})) AS tile"
    ).select(
        "list",
        "tile",
        "id",
        "copies",
        "vector",
        col("probed")[0].alias("own_list"),
        expr("searches AND tile % width = col AS is_query"),
        *(
            when(is_member, col(name)).alias(name)
            for name in ("probed", "codes", "error")
        ),
    )


def _index_and_search(vectors: pa.Table, cosine: float) -> pa.Table:
    """Build a single-list index over a small group of vectors and return their tile links."""
    list_ids = np.zeros(len(vectors), np.int64)
    if len(vectors) < 2:
        return summarize_tile_links(vectors, list_ids[:0], list_ids[:0])
    unit_vectors = _units(vectors["vector"])
    quantiser = Quantiser.fit(unit_vectors, lists=1, cosine=cosine, recall=1)
    codes, error = quantiser.encode(unit_vectors, list_ids)
    tile = dict(zip(vectors.column_names, vectors.columns)) | {
        "list": list_ids,
        "own_list": list_ids,
        "is_query": np.ones(len(vectors), bool),
        "probed": _rows(list_ids[:, None]).to_lists(),
        "codes": _rows(codes).to_binary(),
        "error": error,
    }
    return _search(pa.table(tile), quantiser, cosine)


def _search(tile: pa.Table, quantiser: Quantiser, cosine: float) -> pa.Table:
    tile = tile.sort_by("id")
    member_idx = np.flatnonzero(tile["codes"].is_valid())
    query_idx = np.flatnonzero(tile["is_query"])
    if not len(member_idx) or not len(query_idx):
        return summarize_tile_links(tile, member_idx[:0], member_idx[:0])
    scaled = scale_rows(_to_matrix(tile["vector"]))
    norms = np.linalg.norm(scaled, axis=1)
    unit_vectors = scaled / norms[:, None]
    list_id = tile["list"][0].as_py()
    members = tile.take(member_idx)
    probed = _get_nearest_probes(members["probed"])
    codes = RaggedArray.of_bytes(members["codes"]).values.reshape(len(member_idx), -1)
    max_sq_distance = (
        sqrt(2 - 2 * cosine) + members["error"].to_numpy()[:, None]
    ) ** 2 + _TOLERANCE
    assigned_lists = tile["own_list"].to_numpy()

    links = []
    for batch_idx in np.array_split(query_idx, len(query_idx) // _QUERY_BATCH_SIZE + 1):
        is_candidate = (
            quantiser.distances(codes, unit_vectors[batch_idx], list_id)
            <= max_sq_distance
        )
        is_candidate &= member_idx[:, None] != batch_idx
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        left = member_idx[row_mask]
        right = batch_idx[col_mask]
        is_candidate = is_candidate[row_mask][:, col_mask]
        # Vectors that probe each other's lists are compared twice, so count the pair only once.
        is_mutual_probe = (probed[row_mask].T[:, :, None] == assigned_lists[right]).any(
            axis=0
        )
        should_count = ~is_mutual_probe | (left[:, None] < right)
        is_similar = (
            scaled[left] @ scaled[right].T / np.outer(norms[left], norms[right])
            >= cosine
        )
        left_pos, right_pos = np.nonzero(is_candidate & should_count & is_similar)
        links.append(summarize_tile_links(tile, left[left_pos], right[right_pos]))
    return pa.concat_tables(links)


def _get_nearest_probes(member_probes: pa.ChunkedArray) -> np.ndarray:
    """Return the `probed` lists of one list's members, excluding balls, which never compare a pair twice."""
    list_ids = RaggedArray.of_lists(member_probes).values
    return list_ids[list_ids >= 0].reshape(len(member_probes), -1)


def _count_close_pairs(queries: pa.Table, rows: DataFrame, cosine: float) -> int:
    if not len(queries):
        return 0
    query_block = (queries["id"].to_numpy(), _units(queries["vector"]))
    queries_bc = rows.sparkSession.sparkContext.broadcast(query_block)

    def count_pairs(batches: Batches) -> Batches:
        query_ids, query_vectors = queries_bc.value
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                is_similar = _units(chunk["vector"]) @ query_vectors.T >= cosine
                is_not_self = chunk["id"].to_numpy()[:, None] != query_ids
                yield pa.record_batch(
                    {"pairs": [np.count_nonzero(is_similar & is_not_self)]}
                )

    return map_batches(rows, count_pairs, "pairs bigint").agg(F.sum("pairs")).first()[0]


def _units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(_to_matrix(vectors))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return RaggedArray.of_lists(vectors).values.reshape(len(vectors), -1)


def _rows(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
