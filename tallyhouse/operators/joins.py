"""Equi-joins that stay parallel when join keys are skewed.

A shuffle join sends all rows of a key to one task. Adaptive query execution splits skewed tasks
for some plans only: not in a full outer join, and not next to an aggregate on the same key. These
joins salt each hot key and replicate the other side's matching rows for every salt value.
All other keys join as usual, so the result is the same as a plain join.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.join_sides import (
    Keys,
    Side,
    propagate_profiles,
    profile_join_sides,
)
from tallyhouse.operators.key_filter import apply_bloom_filter
from tallyhouse.operators.skew import HotKeys, find_hot_keys, plan_join_salting
from tallyhouse.sizing import (
    is_broadcastable,
    can_build_local_hash_map,
    shuffle_partitions,
)
from tallyhouse.sources.workspace import materialize

# A Bloom prefilter pays off when a side has more than this many times the other side's rows.
MIN_PREFILTER_RATIO = 4

# Spark may join two small sides in a single task, which is fine for a result of this size.
MAX_PLAIN_JOIN_PAIRS = 2_000_000

_EXPLODE_CHUNK_SIZE = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each key column appears once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def join_unique(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` that have no hot key to a `table` with one row per key.

    Such a table partitions evenly. If it is too large to broadcast but each partition is small
    enough, a shuffle hash join is used to avoid sorting both sides.
    """
    if can_build_local_hash_map(table) and not is_broadcastable(table):
        table = table.hint("shuffle_hash")
    return rows.join(table, list(keys), how)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` with one row per key.

    `how` is inner, left, left_semi or left_anti, and null keys never match. Unless the table is
    small enough to broadcast, the keys of `rows` are scanned eagerly to detect hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if is_broadcastable(table):
        # Without the hint, Spark chooses by size and may broadcast millions of duplicate rows.
        return rows.join(broadcast(table), list(keys), how)
    if hot_keys := find_hot_keys(rows, keys):
        salted_df = rows.withColumn("_slice", hot_keys.own_slice())
        replicated_df = table.withColumn("_slice", explode(hot_keys.all_slices()))
        return join_unique(salted_df, replicated_df, [*keys, "_slice"], how).drop(
            "_slice"
        )
    return join_unique(rows, table, keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row. They are null for rows with a null key.

    This replaces a window partitioned by the key, which would process each key in a single task.
    """
    return join_lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe inner, left or full join where either side may have duplicate keys.

    The keys of both sides are scanned once, eagerly. A much larger side whose unmatched rows are
    not preserved is prefiltered by the other side's keys before the shuffle.
    """
    keys = tuple(keys)
    return _join(*profile_join_sides([(left, [keys]), (right, [keys])]), keys, how)


def join_natural(dfs: Sequence[DataFrame], how: str = "full") -> DataFrame:
    """Join tables from last to first, each time on all column names the two sides share.

    One job profiles the keys of all tables, and the profiles are propagated from join to join. An
    intermediate result is materialized and profiled again only if its join may have fanned out.
    """
    inputs = list(reversed(dfs))
    key_sets = _shared_columns(inputs)
    if not key_sets:
        return inputs[0]
    merged, *others = profile_join_sides(
        [(df, key_sets[max(i - 1, 0) :]) for i, df in enumerate(inputs)]
    )
    for index, side in enumerate(others[:-1]):
        keys = key_sets[index]
        remaining_keys = key_sets[index + 1 :]
        joined_df = _join(side, merged, keys, how)
        if (
            next_side := propagate_profiles(
                joined_df, side, merged, keys, remaining_keys
            )
        ) is None:
            (next_side,) = profile_join_sides(
                [(materialize(joined_df), remaining_keys)], typed_like=inputs
            )
        merged = next_side
    return _join(others[-1], merged, key_sets[-1], how)


def _shared_columns(dfs: Sequence[DataFrame]) -> list[Keys]:
    """Return the columns that each table after the first shares with the preceding tables."""
    key_sets, seen = [], dfs[0].columns
    for df in dfs[1:]:
        key_sets.append(tuple(name for name in df.columns if name in seen))
        if not key_sets[-1]:
            raise ValueError(f"{df.columns} and {seen} share no column to merge on")
        seen = [*seen, *(name for name in df.columns if name not in seen)]
    return key_sets


def _join(left: Side, right: Side, keys: Keys, how: str) -> DataFrame:
    """Join two sides, choosing a strategy from their row counts and the estimated output size."""
    if how not in ("inner", "left", "full"):
        raise ValueError(f"how must be inner, left or full, not {how!r}")
    columns = [
        *left.rows.columns,
        *(name for name in right.rows.columns if name not in keys),
    ]
    is_preserved = {left: how != "inner", right: how == "full"}
    hot_keys = plan_join_salting(left.profiles[keys], right.profiles[keys])

    estimated_rows = left.profiles[keys].pairs_with(right.profiles[keys])
    if (
        left.is_small
        and right.is_small
        and not any(hot_keys)
        and estimated_rows <= MAX_PLAIN_JOIN_PAIRS
    ):
        # Spark cannot broadcast in a full join, and would sort both sides without the hint.
        left_df = left.rows.hint("shuffle_hash") if how == "full" else left.rows
        return join_null_safe(left_df, right.rows, keys, how).select(*columns)
    if broadcastable := [side for side in (right, left) if side.is_few(keys)]:
        small = min(
            broadcastable,
            key=lambda side: (is_preserved[side], side.profiles[keys].total),
        )
        large = left if small is right else right
        if is_preserved[small] and not any(hot_keys) and large.is_joined:
            # One shuffle is cheaper than materializing the large side to scan its keys again.
            return join_null_safe(left.rows, right.rows, keys, how).select(*columns)
        rows = large.rereadable() if is_preserved[small] else large.rows
        joined_df = _broadcast_join(
            rows, small.rows, keys, is_preserved[large], is_preserved[small]
        )
        return joined_df.select(*columns)

    def should_prefilter(side: Side, other: Side) -> bool:
        threshold = MIN_PREFILTER_RATIO * other.profiles[keys].total
        return not is_preserved[side] and side.profiles[keys].total > threshold

    to_prefilter = [
        pair for pair in ((left, right), (right, left)) if should_prefilter(*pair)
    ]
    rows = {
        side: side.rereadable() if any(hot_keys) or to_prefilter else side.rows
        for side in is_preserved
    }
    for side, other in to_prefilter:
        other_profile = other.profiles[keys]
        rows[side] = apply_bloom_filter(
            rows[side], rows[other], other_profile.hashed, other_profile.total
        )
    return _salted_join(rows[left], rows[right], keys, how, *hot_keys).select(*columns)


def _broadcast_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    preserve_large: bool,
    preserve_small: bool,
) -> DataFrame:
    """Join without shuffling the large side, even if the small side is preserved (unlike Spark)."""
    broadcast_df = broadcast(small_df)
    joined_df = join_null_safe(
        large_df, broadcast_df, keys, "left" if preserve_large else "inner"
    )
    if not preserve_small:
        return joined_df
    matched_keys_df = (
        join_null_safe(large_df, broadcast_df, keys, "left_semi")
        .select(*keys)
        .distinct()
    )
    unmatched_df = materialize(
        join_null_safe(small_df, matched_keys_df, keys, "left_anti")
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Keys,
    how: str,
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Join non-skewed keys directly, and hot keys on every combination of left and right salts."""
    join_key = _as_struct(left.select(*keys).union(right.select(*keys)).schema)
    left, right = left.withColumn("_key", join_key), right.withColumn("_key", join_key)
    is_hot = hot_left.includes_row()
    non_skewed_df = _join_spread(
        left.where(~is_hot), right.where(~is_hot), keys, ["_key"], how
    )
    if not hot_left:
        return non_skewed_df

    left, right = (
        materialize(
            side.where(is_hot).groupBy(*side.columns).agg(count("*").alias(copies))
        )
        for side, copies in ((left, "_left_copies"), (right, "_right_copies"))
    )
    salted_left_df = _distribute_across_salts(left, "_left_copies", hot_left, "_row")
    salted_right_df = _distribute_across_salts(
        right, "_right_copies", hot_right, "_column"
    )
    matched_df = _join_spread(
        salted_left_df.withColumn("_column", explode(hot_right.all_slices())),
        salted_right_df.withColumn("_row", explode(hot_left.all_slices())),
        keys,
        ["_key", "_row", "_column"],
        "inner",
    )
    parts = [
        non_skewed_df,
        _replicate_rows(matched_df, col("_left_copies") * col("_right_copies")),
    ]
    # A single salt combination cannot show that a row is unmatched, so find those rows separately.
    for side, salted_df, other, copies, is_preserved in (
        (left, salted_left_df, right, "_left_copies", how != "inner"),
        (right, salted_right_df, left, "_right_copies", how == "full"),
    ):
        if is_preserved:
            unmatched_keys_df = materialize(
                _distinct_keys(side).subtract(_distinct_keys(other))
            )
            unmatched_df = join_lookup(
                salted_df, unmatched_keys_df, ["_key"], "left_semi"
            )
            repartitioned_df = unmatched_df.repartition(
                shuffle_partitions(salted_df), *salted_df.columns
            )
            parts.append(_replicate_rows(repartitioned_df, col(copies)))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def _distinct_keys(side: DataFrame) -> DataFrame:
    return side.select("_key").distinct()


def _as_struct(columns: StructType) -> Column:
    """Cast columns to the given types and pack them into a struct, where nulls compare equal."""
    return struct(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in columns)
    )


def _join_spread(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: list[str], how: str
) -> DataFrame:
    """Join with a fixed partition count, so Spark does not coalesce partitions by input size."""
    left, right = (
        side.drop(*keys).repartition(shuffle_partitions(side), *on)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), on, how).select("*", "_key.*")


def _distribute_across_salts(
    counts_df: DataFrame, copies: str, hot: HotKeys, name: str
) -> DataFrame:
    """Distribute each row's copies round-robin over its key's salts, starting from the row hash."""
    num_salts = hot.slice_count()
    total = col(copies)
    offset = col("_turn")
    base_salt = pmod(xxhash64(*counts_df.columns), num_salts)
    exploded_df = counts_df.withColumn(
        "_turn", explode(sequence(lit(1), least(total, num_salts)))
    )
    salt = pmod(base_salt + offset, num_salts)
    salt_copies = floor((total - offset) / num_salts) + 1
    return exploded_df.withColumns({name: salt.cast("int"), copies: salt_copies}).drop(
        "_turn"
    )


def _replicate_rows(rows: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row `copies` times, exploding in two steps to keep the arrays small."""
    remaining_counts = sequence(copies, lit(1), lit(-_EXPLODE_CHUNK_SIZE))
    chunk_size = least(col("_left_over"), lit(_EXPLODE_CHUNK_SIZE)).cast("int")
    chunks_df = rows.withColumn("_left_over", explode(remaining_counts))
    return chunks_df.withColumn("_copy", explode(array_repeat(lit(0), chunk_size)))
