"""Join key statistics, computed once and propagated through a chain of joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.skew import KeyColumn, KeyProfile, key_hash, profile_keys
from tallyhouse.sizing import is_broadcastable
from tallyhouse.sources.workspace import materialize

# Row limits for broadcasting a side that may have duplicate keys.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_ROWS_PER_KEY = 16

Keys = tuple[str, ...]


@dataclass(frozen=True, eq=False)
class Side:
    """A join input and its statistics.

    Attributes:
        profiles: the key profile for each upcoming join, indexed by join keys.
        has_few_bytes: whether the source tables are within Spark's broadcast threshold.
        is_joined: whether the rows are a join result, which a second read would recompute.
    """

    rows: DataFrame
    profiles: Mapping[Keys, KeyProfile]
    has_few_bytes: bool
    is_joined: bool = False

    @property
    def is_small(self) -> bool:
        """Whether size and row count are both small. Duplicates compress too well to trust size."""
        row_count = max(profile.total for profile in self.profiles.values())
        return self.has_few_bytes and row_count <= MAX_BROADCAST_ROWS

    def is_few(self, keys: Keys) -> bool:
        """Return whether this side can be broadcast in a join on `keys`."""
        return (
            self.is_small
            and self.profiles[keys].most_per_key <= MAX_BROADCAST_ROWS_PER_KEY
        )

    def rereadable(self) -> DataFrame:
        """Return the rows for repeated reads, materializing them if they are a join result."""
        return materialize(self.rows) if self.is_joined else self.rows


def profile_join_sides(
    tables: Sequence[tuple[DataFrame, Sequence[Keys]]],
    typed_like: Sequence[DataFrame] = (),
) -> list[Side]:
    """Profile all tables on their join keys in one job. Each table lists its own join first.

    Missing key columns are treated as null, as they will be in the table's unmatched rows. Keys
    are hashed using their widest type across `tables` and `typed_like`.
    """
    key_names = {name for _, key_sets in tables for keys in key_sets for name in keys}
    dfs = [*(df for df, _ in tables), *typed_like]
    key_dfs = (df.select(*sorted(key_names.intersection(df.columns))) for df in dfs)
    widened_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), key_dfs
    )
    hashes = {
        keys: key_hash(widened_df, keys)
        for keys in {k for _, key_sets in tables for k in key_sets}
    }
    broadcastable = [is_broadcastable(df) for df, _ in tables]

    key_columns = []
    for (df, key_sets), has_few_bytes in zip(tables, broadcastable):
        missing = {name for keys in key_sets for name in keys}.difference(df.columns)
        padded_df = df.withColumns(dict.fromkeys(missing, lit(None))) if missing else df
        for keys in key_sets:
            # Per-key counts decide whether a table can be broadcast to a large one. They also tell
            # `propagate_profiles` whether a table missing later keys is unique on its own join key.
            count_per_key = (has_few_bytes and not all(broadcastable)) or bool(
                missing and keys == key_sets[0]
            )
            key_columns.append(KeyColumn(padded_df, hashes[keys], count_per_key))
    profiles = iter(profile_keys(key_columns))
    return [
        Side(df, {keys: next(profiles) for keys in key_sets}, has_few_bytes)
        for (df, key_sets), has_few_bytes in zip(tables, broadcastable)
    ]


def propagate_profiles(
    joined_df: DataFrame,
    left: Side,
    right: Side,
    keys: Keys,
    remaining_keys: Sequence[Keys],
) -> Side | None:
    """Return a join result as a `Side` for later joins, or None if its profiles cannot be derived.

    They can be derived if one side is unique on `keys` and the other has all remaining key columns.
    The result then has each row of the latter at most once, plus unmatched rows of the unique side.
    """
    required = {name for key_set in remaining_keys for name in key_set}.intersection(
        joined_df.columns
    )
    for unique, other in ((left, right), (right, left)):
        if unique.profiles[keys].most_per_key <= 1 and required <= set(
            other.rows.columns
        ):
            profiles = {
                k: other.profiles[k] + unique.profiles[k] for k in remaining_keys
            }
            return Side(
                joined_df, profiles, left.has_few_bytes and right.has_few_bytes, True
            )
    return None
