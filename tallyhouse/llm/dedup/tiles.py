"""Group candidate shingle sets into tiles (pairs of size-bounded blocks) for a similarity join.

Sets are blocked by their `home` shingle, so near-duplicates mostly end up together. A set is
replicated to each block whose prefixes overlap enough with its own. Candidate pairs are never
materialized as rows.

A large cluster of near-duplicates would still need a quadratic number of tiles, so each set with a
hot `home` key is first compared with one pivot. Jaccard distance obeys the triangle inequality: all
sets within half the maximum distance of the pivot are linked to each other and need no pairwise
comparison. If only connected components are needed, a link to any of a panel of representative sets
linked to the pivot is enough. Cluster members that lack the home shingle are checked against the
same panel first, so they also join its component before any tile is planned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sort_array,
    struct,
)

from tallyhouse.llm.common.batches import hash_bucket, map_groups
from tallyhouse.llm.dedup.classes import LINKS_SCHEMA
from tallyhouse.llm.dedup.groups import with_group_totals
from tallyhouse.llm.dedup.prefixes import PrefixFilter
from tallyhouse.operators.joins import join_many_to_many, join_unique, join_lookup
from tallyhouse.operators.totals import sums
from tallyhouse.sources.workspace import materialize

SETS_PER_BLOCK = 128
SHINGLES_PER_BLOCK = 200_000
MAX_PIVOT_CANDIDATES = 96

_SET_COLUMNS = ("id", "size", "shared")
_TILE_KEYS = ("first_block", "second_block")


def find_links(
    prefixes: DataFrame, prefix_filter: PrefixFilter, count_links: bool
) -> DataFrame:
    """Find links among the materialized `choose_prefixes` sets, aggregated for `assign_components`."""
    max_distance_pct = 100 - prefix_filter.percent
    radius_pct, max_candidates = (
        (max_distance_pct / 2, 1)
        if count_links
        else (max_distance_pct, MAX_PIVOT_CANDIDATES)
    )
    placed = materialize(
        _assign_blocks(materialize(_with_pivots(prefixes, radius_pct, max_candidates)))
    )
    pivot_links = placed.where(isnotnull("pivot")).selectExpr(
        "id", "pivot", "members - copies"
    )
    tiles = _visits(placed).join(prefixes.drop("home", "strays"), "id")
    # Tiles vary in size; range partitioning gives each task roughly the same number of sets.
    verified_links = map_groups(
        tiles.repartitionByRange(*_TILE_KEYS),
        _TILE_KEYS,
        prefix_filter.verify,
        LINKS_SCHEMA,
    )
    return verified_links.union(pivot_links)


def _with_pivots(
    prefixes: DataFrame, radius_pct: float, max_candidates: int
) -> DataFrame:
    """Add a panel's `pivot` to each set within `radius_pct` Jaccard distance of a panel member."""
    output_cols = ["id", "copies", "size", "matches", "prefix", "home"]
    panels = materialize(_select_pivot_candidates(prefixes, radius_pct, max_candidates))
    if panels.isEmpty():
        return prefixes.selectExpr(*output_cols, "bigint(NULL) AS pivot")

    # Map each shingle to the largest home (`patron`) whose panel has that shingle in a prefix.
    candidate_homes = panels.selectExpr(
        "explode(offered) AS home", "struct(sets, home AS patron) AS offer"
    )
    preferred_homes = materialize(
        candidate_homes.groupBy("home").agg(F.max("offer")["patron"].alias("patron"))
    )
    sets = join_lookup(prefixes, preferred_homes, ["home"])
    panel_key = explode(array_distinct(array("patron", "home")))
    probes = sets.where(isnotnull("patron")).withColumn("consulted", panel_key)
    with_panels = join_lookup(
        probes, panels.selectExpr("home AS consulted", "panel"), ["consulted"], "inner"
    )
    pivots = (
        with_panels.where(
            exists(
                "panel",
                lambda member: _is_close(member, struct(*_SET_COLUMNS), radius_pct),
            )
        )
        .groupBy("id")
        .agg(expr("max_by(panel[0].id, consulted = patron) AS pivot"))
    )
    # A whole cluster is replicated to every block holding its pivotless sets, so co-locate those.
    reassigned = sets.withColumn("home", coalesce("patron", "home")).select(
        *output_cols
    )
    return join_unique(reassigned, pivots, ["id"], "left")


def _select_pivot_candidates(
    prefixes: DataFrame, radius_pct: float, max_candidates: int
) -> DataFrame:
    """Return the number of `sets`, the `panel` and its prefix shingles for each hot `home` key.

    The home's sets are hashed into `max_candidates` buckets, and the most representative set of
    each bucket becomes a candidate. The best candidate is the pivot. The panel holds the pivot and
    the candidates close to it, capped by the per-block shingle budget.
    """
    rank_key = struct("strays", (-col("size")).alias("shortness"), "id")
    buckets = prefixes.groupBy("home", hash_bucket(max_candidates, "id")).agg(
        min_by("id", rank_key).alias("id"),
        count("*").alias("sets"),
        F.sum("size").alias("size"),
    )
    home_stats = buckets.groupBy("home").agg(
        collect_list("id").alias("ids"),
        *sums("sets"),
        _blocks(F.sum("sets"), F.sum("size")),
    )
    candidate_ids = materialize(
        home_stats.where("blocks > 1").selectExpr("explode(ids) AS id", "sets")
    )
    member = struct(
        rank_key.alias("oddness"), "prefix", struct(*_SET_COLUMNS).alias("set")
    )
    candidates_by_home = join_lookup(prefixes, candidate_ids, ["id"], "inner").groupBy(
        "home", "sets"
    )

    def is_eligible(candidate: Column, index: Column) -> Column:
        pivot = col("sent")[0]["set"]
        return (index * pivot["size"] < SHINGLES_PER_BLOCK) & _is_close(
            candidate["set"], pivot, radius_pct
        )

    return (
        candidates_by_home.agg(sort_array(collect_list(member)).alias("sent"))
        .withColumn("sent", F.filter("sent", is_eligible))
        .selectExpr(
            "home", "sets", "sent.set AS panel", "flatten(sent.prefix) AS offered"
        )
    )


def _is_close(left: Column, right: Column, radius_pct: float) -> Column:
    """Check whether two sets share an id or have a Jaccard distance of at most `radius_pct` percent."""
    overlap = array_size(array_intersect(left["shared"], right["shared"])).cast(
        "bigint"
    )
    within_radius = (200 - radius_pct) * overlap >= (100 - radius_pct) * (
        left["size"] + right["size"]
    )
    return (left["id"] == right["id"]) | within_radius


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Group sets by pivot, or by home if they have none, and split each `group` into `blocks`.

    `members` is the group's document count. Its block ids are consecutive, starting at `group`.
    """
    grouped = sets.withColumn(
        "group", expr("xxhash64(nvl(pivot, home), pivot IS NULL) >> 1")
    )
    totals = {
        "sets": (F.sum, lit(1)),
        "shingles": (F.sum, "size"),
        "members": (F.sum, "copies"),
    }
    return (
        with_group_totals(grouped, "group", "id", **totals)
        .select("*", _blocks(col("sets"), col("shingles")))
        .withColumn("block", col("group") + hash_bucket(col("blocks"), "id"))
    )


def _blocks(sets: Column, shingles: Column) -> Column:
    return ceil(greatest(sets / SETS_PER_BLOCK, shingles / SHINGLES_PER_BLOCK)).alias(
        "blocks"
    )


def _visits(placed: DataFrame) -> DataFrame:
    """Return each set's `id` and `block` once per tile in which it may have a candidate match.

    The inverted index of prefixes is aggregated by `party`: either a single block, or all `span`
    blocks of the sets that share a pivot.
    """
    postings = placed.selectExpr(
        "id",
        "matches",
        "block",
        "pivot",
        "nvl2(pivot, `group`, block) AS party",
        "nvl2(pivot, blocks, 1) AS span",
        "explode(prefix) AS shingle",
    )
    inverted_index = postings.groupBy(
        "shingle", col("party").alias("other"), "span"
    ).agg(count("*").alias("holders"), F.min("matches").alias("their_matches"))
    return (
        join_many_to_many(
            postings.drop("span"), materialize(inverted_index), ["shingle"], "inner"
        )
        .where("party != other OR holders > 1 AND pivot IS NULL")
        .groupBy("id", "block", "other", "span")
        .agg(expr("count(*) >= min(least(matches, their_matches)) AS enough"))
        .where("enough")
        .selectExpr("id", "block", "explode(sequence(other, other + span - 1)) AS host")
        .select("id", "block", least("block", "host"), greatest("block", "host"))
        .toDF("id", "block", *_TILE_KEYS)
    )
