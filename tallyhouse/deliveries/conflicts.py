"""Resolution of key conflicts between files using a conflict graph.

Whether a file is accepted depends on the outcome of every earlier file it conflicts with, so daily
exports that each overlap the next form a dependency chain across all deliveries. Resolving that in
Spark would take one iteration per dependency. Instead, Spark reduces the keys to *conflicts* (sets
of files that share a key), and only the file-to-conflict edges are scanned in order on the driver.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, lit, struct, xxhash64

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.results import create_small_df
from tallyhouse.sources.workspace import materialize, materialize_for_join

# Maximum number of edges processed on the driver at once. Larger graphs are resolved in batches.
MAX_LINKS = 500_000


def find_rejected_files(file_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `place` of each file that shares a key with an earlier accepted file.

    `file_keys` has one row per key and `place`, which is the file's rank in delivery order.
    """
    spark = file_keys.sparkSession
    edges = _links(file_keys, key)
    rejected = create_small_df(spark, [], "place bigint")
    while True:
        head = edges.orderBy("place").limit(MAX_LINKS + 1).toArrow()
        batch = list(zip(head["place"].to_pylist(), head["conflict"].to_pylist()))
        if len(batch) <= MAX_LINKS:
            return rejected.union(
                _places(
                    edges, {rank for rank, _ in batch} - _select_accepted_files(batch)
                )
            )

        # Defer the last file, whose edges may be truncated. The first file has no earlier conflicts
        # left, so it is always accepted.
        complete_edges = [edge for edge in batch if edge[0] != batch[-1][0]] or batch[
            :1
        ]
        edges, accepted = materialize_for_join(edges), _places(
            edges, _select_accepted_files(complete_edges)
        )
        resolved_conflicts = join_lookup(
            edges, accepted, ["place"], "left_semi"
        ).select("conflict")
        resolved_edges = join_lookup(
            edges, materialize_for_join(resolved_conflicts), ["conflict"], "left_semi"
        )
        resolved_files = materialize(resolved_edges.select("place").distinct())
        rejected = materialize(
            rejected.union(
                join_lookup(resolved_files, accepted, ["place"], "left_anti")
            )
        )
        edges = materialize(join_lookup(edges, resolved_files, ["place"], "left_anti"))


def _links(file_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one edge per file (`place`) and `conflict`, regardless of how many keys are shared.

    Each set of files is identified by a 128-bit XOR of their hashes, so no task has to collect the
    list of files for a key. One representative key per conflict is then used as the join key.
    """
    hash_parts = (F.hex(bit_xor(xxhash64("place", lit(seed)))) for seed in (1, 2))
    conflicts = (
        file_keys.groupBy(*key)
        .agg(concat_ws("-", *hash_parts).alias("conflict"), count("*").alias("files"))
        .where("files > 1")
        .groupBy("conflict")
        .agg(F.min(struct(*key)).alias("key"))
        .select("conflict", "key.*")
    )
    return join_lookup(file_keys, conflicts, key, "inner").select("place", "conflict")


def _select_accepted_files(edges: Iterable[tuple[int, str]]) -> set[int]:
    """Greedily select the files that share no conflict with an earlier accepted file.

    `edges` must be sorted by delivery rank.
    """
    resolved_conflicts, accepted = set(), set()
    for rank, file_edges in groupby(edges, itemgetter(0)):
        conflicts = {conflict for _, conflict in file_edges}
        if resolved_conflicts.isdisjoint(conflicts):
            resolved_conflicts |= conflicts
            accepted.add(rank)
    return accepted


def _places(edges: DataFrame, ranks: Iterable[int]) -> DataFrame:
    return create_small_df(
        edges.sparkSession, ({"place": rank} for rank in ranks), "place bigint"
    )
