"""Detection and salting of hot keys, which have too many rows for one task.

A count per key would shuffle every distinct key. Keys are hashed into a bounded number of buckets
instead, which takes one scan of the key columns and a minimal shuffle. Every key in a skewed
bucket is then treated as hot; false positives do not change results.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, sequence, spark_partition_id, when

from tallyhouse.sizing import shuffle_partitions

_log = logging.getLogger(__name__)

# Fewer rows than this are never worth salting.
MIN_ROWS_PER_SLICE = 100_000

# Each salt covers the load of 16 average buckets, or a quarter of an average task.
_BUCKETS_PER_TASK = 64
_BUCKETS_PER_SALT = 16
_MAX_BUCKETS = 2**17


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table and their salt counts; falsy if there are none.

    Attributes:
        bucket: an expression that computes a row's hash bucket from its key columns.
        slices: the number of salts for each skewed bucket.
        rows_per_slice: the load above which a bucket is skewed. At most 8,192 keys exceed it.
    """

    bucket: Column
    slices: Mapping[int, int]
    rows_per_slice: int

    def __bool__(self) -> bool:
        return bool(self.slices)

    def includes_row(self) -> Column:
        """Return a condition that is true if the row's key is hot. It is never null."""
        return self.bucket.isin(list(self.slices))

    def own_slice(self) -> Column:
        """Return the row's salt, derived from its input partition so it is stable on retry."""
        return pmod(spark_partition_id(), self.slice_count())

    def all_slices(self) -> Column:
        """Return an array of all salts for the row's key. A non-skewed key has only salt 0."""
        return sequence(lit(0), self.slice_count() - 1)

    def slice_count(self) -> Column:
        """Return the number of salts for the row's key."""
        buckets_by_count = defaultdict(list)
        for bucket, count in self.slices.items():
            buckets_by_count[count].append(bucket)
        result = lit(1)
        for count, buckets in buckets_by_count.items():
            result = when(self.bucket.isin(buckets), count).otherwise(result)
        return result


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys with too many rows, including null keys. This triggers a Spark job."""
    bucket = _bucket(df, keys)
    return _find_skewed_buckets(
        bucket, dict(df.groupBy(bucket).count().collect()), _bucket_count(df)
    )


def find_join_skew(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Find the join keys with too many input or output rows, and plan the salting of each side."""
    hash_col = key_hash(left.select(*keys).union(right.select(*keys)), keys)
    return plan_join_salting(
        *profile_keys([KeyColumn(left, hash_col), KeyColumn(right, hash_col)])
    )


class KeyColumn(NamedTuple):
    """A key to profile. If `counted`, rows are also counted per key, which shuffles every key."""

    rows: DataFrame
    hashed: Column
    counted: bool = False


@dataclass(frozen=True)
class KeyProfile:
    """The key distribution of a table. Adding two profiles gives that of the tables' union.

    Attributes:
        hashed: the key hash expression.
        rows: the row count per bucket.
        signs: the per-bucket sum of each row's hash sign (1 or -1).
        most_per_key: an upper bound on the row count of any key.
    """

    hashed: Column
    rows: np.ndarray
    signs: np.ndarray
    most_per_key: int

    @property
    def total(self) -> int:
        """The total row count."""
        return int(self.rows.sum())

    def pairs_with(self, other: "KeyProfile") -> float:
        """Estimate the row count of the two tables' inner join; see `plan_join_salting`."""
        return float(self.signs.astype(float) @ other.signs)

    def __add__(self, other: "KeyProfile") -> "KeyProfile":
        max_per_key = self.most_per_key + other.most_per_key
        return KeyProfile(
            self.hashed, self.rows + other.rows, self.signs + other.signs, max_per_key
        )


def profile_keys(columns: Sequence[KeyColumn]) -> list[KeyProfile]:
    """Profile any number of keys across any number of tables in one job."""
    num_buckets = _bucket_count(columns[0].rows)
    parts = []
    for counted in {column.counted for column in columns}:
        hash_dfs = (
            column.rows.select(lit(index), column.hashed)
            for index, column in enumerate(columns)
            if column.counted == counted
        )
        combined_df = reduce(DataFrame.union, hash_dfs).toDF("number", "hash")
        parts.append(
            combined_df.groupBy("number", "hash").count()
            if counted
            else combined_df.selectExpr("*", "1L AS count")
        )
    aggregates = map(
        expr, ("sum(count)", "sum(IF(hash < 0, -count, count))", "max(count)")
    )
    grouped = reduce(DataFrame.union, parts).groupBy(
        "number", pmod("hash", lit(num_buckets))
    )
    index, bucket, *values = (
        column.to_numpy() for column in grouped.agg(*aggregates).toArrow().columns
    )

    stats = np.zeros((len(columns), num_buckets, len(values)), np.int64)
    stats[index, bucket] = np.column_stack(values)
    return [
        KeyProfile(
            column.hashed,
            counts,
            signs,
            int((max_counts if column.counted else counts).max()),
        )
        for column, (counts, signs, max_counts) in zip(
            columns, stats.transpose(0, 2, 1)
        )
    ]


def plan_join_salting(left: KeyProfile, right: KeyProfile) -> tuple[HotKeys, HotKeys]:
    """Compute the result of `find_join_skew` from two key profiles, without rescanning the data.

    Non-skewed keys cancel out in a bucket's sum of signs, so the product of both sides' sums
    estimates the bucket's join size (Alon, Gibbons, Matias and Szegedy, 1999).
    """
    loads = np.maximum(left.rows + right.rows, left.signs.astype(float) * right.signs)
    ratios = (np.abs(left.signs) + 1) / (np.abs(right.signs) + 1)
    bucket = pmod(left.hashed, lit(len(loads)))
    hot_keys = _find_skewed_buckets(bucket, dict(enumerate(loads.tolist())), len(loads))
    # Every left salt joins every right salt, so equal rows per salt minimizes replication.
    left_salts = {
        b: min(n, ceil(sqrt(n * ratios[b]))) for b, n in hot_keys.slices.items()
    }
    right_salts = {b: ceil(n / left_salts[b]) for b, n in hot_keys.slices.items()}
    return replace(hot_keys, slices=left_salts), replace(hot_keys, slices=right_salts)


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash keys cast to their types in `df`, so an equal key of a wider type has the same hash."""
    types = dict(df.dtypes)
    return expr(
        f"xxhash64({', '.join(f'try_cast(`{key}` AS {types[key]})' for key in keys)})"
    )


def _find_skewed_buckets(
    bucket: Column, loads: Mapping[int, float], buckets: int
) -> HotKeys:
    threshold = max(
        MIN_ROWS_PER_SLICE, ceil(sum(loads.values()) / buckets * _BUCKETS_PER_SALT)
    )
    salt_counts = {
        index: ceil(load / threshold)
        for index, load in loads.items()
        if load > threshold
    }
    if salt_counts:
        _log.info(
            "cutting %d hot bucket(s) into %d slices",
            len(salt_counts),
            sum(salt_counts.values()),
        )
    return HotKeys(bucket, salt_counts, threshold)


def _bucket_count(df: DataFrame) -> int:
    return min(_BUCKETS_PER_TASK * shuffle_partitions(df), _MAX_BUCKETS)


def _bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    return pmod(key_hash(df, keys), lit(_bucket_count(df)))
