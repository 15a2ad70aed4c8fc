"""Incrementally updated Parquet tables that can be read at any time.

Each batch is written to its own numbered folder, which becomes visible once marked complete. An
interrupted write therefore leaves the last committed state intact, and a replayed batch starts from
the preceding state and overwrites only its own folder. A table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.errors import TallyhouseError
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sizing import shuffle_partitions
from tallyhouse.sources.folders import (
    exists,
    glob,
    qualify_path,
    remove_owned_folder,
    write_new_file,
)
from tallyhouse.sources.results import (
    read_bucketed,
    replace_bucketed,
    replace_table,
    create_small_df,
)
from tallyhouse.sources.workspace import cached, temporary_tables

# Batch ID of a table's initial load. Streaming batch IDs start at 0.
INITIAL_BATCH = -1

Transform = Callable[[DataFrame], DataFrame]


class BatchFolders:
    """A log of batches, stored as `batch=<n>` partition folders under one path."""

    _MARKER = "_SUCCESS"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._made_here: set[int] = set()

    def batches(self, before: float = inf) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob(self._spark, f"{self._folder('*')}/{self._MARKER}")
        batch_ids = (int(re.search(r"(-?\d+)/[^/]+$", marker)[1]) for marker in markers)
        return sorted(batch_id for batch_id in batch_ids if batch_id < before)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return the stored rows."""
        _reject_stale_batch(batch_id, max(self.batches(), default=None), self._path)
        if not exists(self._spark, self._folder(batch_id)):
            self._made_here.add(batch_id)
        return self._store(rows, batch_id)

    def read(self, before: float = inf) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        schema = f"{self._schema}, batch bigint"
        if not batches:
            return create_small_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*map(self._folder, batches))

    def folders(self, before: float = inf) -> list[str]:
        """Return the paths of the committed batch folders."""
        return list(map(self._folder, self.batches(before)))

    def discard_own(self, before: int) -> None:
        """Delete outdated folders created by this instance, leaving those from earlier runs."""
        for batch_id in [owned_id for owned_id in self._made_here if owned_id < before]:
            remove_owned_folder(self._spark, self._folder(batch_id))
            self._made_here.remove(batch_id)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self._path}/batch={batch_id}"

    def _store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return replace_table(rows, self._folder(batch_id))


class VersionedReport(BatchFolders):
    """A report that each batch rewrites in full as a new version."""

    # Number of earlier versions retained for in-flight readers.
    _KEPT = 10

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the report version for a batch and return the stored rows."""
        stored_df = super().write(rows, batch_id)
        self.discard_own(before=batch_id - self._KEPT)
        return stored_df

    def read(self, before: float = inf) -> DataFrame:
        """Read the latest committed version."""
        return self.read_batches(self.batches(before)[-1:]).drop("batch")

    def outdated_folders(self) -> list[str]:
        """Return the folders of all earlier versions, which the report's owner may delete."""
        return self.folders()[:-1]


class _Snapshots(BatchFolders):
    """Full, hash-bucketed table snapshots. Each marker file's name records the bucket count."""

    _MARKER = "_BUCKETS_*"

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, qualify_path(spark, path), schema)
        self._key = key

    def buckets(self, batch_id: int) -> int:
        (marker,) = glob(self._spark, f"{self._folder(batch_id)}/{self._MARKER}")
        return int(marker.rpartition("_")[2])

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        if not batches:
            return super().read_batches(batches)
        (batch_id,) = batches
        layout = self._schema, self._key, self.buckets(batch_id)
        rows = read_bucketed(self._spark, self._folder(batch_id), *layout)
        return rows.selectExpr("*", f"{batch_id}L AS batch")

    def _store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        folder = self._folder(batch_id)
        buckets = shuffle_partitions(rows)
        replace_bucketed(rows, folder, self._key, buckets)
        write_new_file(
            self._spark, f"{folder}/{self._MARKER.replace('*', str(buckets))}", b""
        )
        return self.read_batches([batch_id]).select(*rows.columns)


class KeyedTable:
    """A merge-on-read table in which each batch writes only the keys it upserts.

    It is stored as a snapshot plus a change log, compacted into a new snapshot every
    `compact_every` batches. The snapshot is bucketed by key, so small batches benefit from bucket
    pruning and large batches join without shuffling the snapshot. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self._snapshots = _Snapshots(spark, f"{path}/snapshots", schema, key)
        self._changes = BatchFolders(spark, f"{path}/changes", schema)
        self._path = path
        self._key = list(key)
        self._compact_every = compact_every

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing is stored."""
        snapshot_ids, change_ids = self._pieces()
        return max(snapshot_ids + change_ids, default=None)

    def outdated_folders(self) -> list[str]:
        """Return folders superseded by the latest snapshot, which the table's owner may delete."""
        latest = max(self._snapshots.batches(), default=-inf)
        return self._snapshots.folders(before=latest) + self._changes.folders(
            before=latest + 1
        )

    def initialize(self, rows: DataFrame) -> None:
        """Store the rows that the table starts with, unless it exists already."""
        if self.last_batch() is None:
            self.upsert(rows, INITIAL_BATCH)

    def read(self, before: float = inf) -> DataFrame:
        """Read the current table state, or the state before a recent batch."""
        snapshot_ids, change_ids = self._pieces(before)
        df = self._snapshots.read_batches(snapshot_ids)
        if change_ids:
            changes, latest = self._last_changes(self._changes.read_batches(change_ids))
            df = join_lookup(
                df, latest.drop("batch"), self._key, "left_anti"
            ).unionByName(changes)
        return df.drop("batch")

    def read_keys(self, lookup_df: DataFrame, before: float = inf) -> DataFrame:
        """Like `read`, for the keys in `lookup_df`. Cache it first, as it is evaluated eagerly."""
        snapshot_ids, change_ids = self._pieces(before)
        scan_filter = self._scan_filter(
            lookup_df, sum(map(self._snapshots.buckets, snapshot_ids))
        )
        keys = lookup_df.select(*self._key).distinct()

        def read_matching(
            store: BatchFolders, batches: list[int], keys_df: DataFrame
        ) -> DataFrame:
            candidates = store.read_batches(batches).where(scan_filter)
            return join_lookup(candidates, keys_df, self._key, "left_semi")

        if not change_ids:
            return read_matching(self._snapshots, snapshot_ids, keys).drop("batch")
        changes, latest = self._last_changes(
            read_matching(self._changes, change_ids, keys)
        )
        unchanged = read_matching(
            self._snapshots, snapshot_ids, keys.join(latest, self._key, "left_anti")
        )
        return unchanged.unionByName(changes).drop("batch")

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the rows by key and return them as stored."""
        _reject_stale_batch(batch_id, self.last_batch(), self._path)
        snapshot_ids, change_ids = self._pieces(before=batch_id)
        if not snapshot_ids:
            return self._snapshots.write(rows, batch_id)
        if len(change_ids) >= self._compact_every:
            self._compact(snapshot_ids, change_ids)
        return self._changes.write(rows.sortWithinPartitions(*self._key), batch_id)

    def merge(self, rows: DataFrame, batch_id: int, combine: Transform) -> None:
        """Apply `combine` to a batch and the stored rows for its keys, and upsert the result.

        `combine` must preserve the columns. It may also run on the batch alone and its own output.
        """
        with self.merging(rows, batch_id, combine):
            return

    @contextmanager
    def merging(
        self, rows: DataFrame, batch_id: int, combine: Transform
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Merge a batch and yield the affected rows before and after, for updating a report."""
        if not self._snapshots.batches(before=batch_id):
            after = self.upsert(combine(rows), batch_id)
            yield after.limit(0), after
            return
        with (
            temporary_tables(rows.sparkSession),
            cached(combine(rows)) as incoming,
            cached(self.read_keys(incoming, before=batch_id)) as before,
        ):
            yield before, self.upsert(combine(before.unionByName(incoming)), batch_id)

    def _pieces(self, before: float = inf) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID (a list of at most one) and the later change batch IDs."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            n
            for n in self._changes.batches(before)
            if snapshot_ids and n > snapshot_ids[0]
        ]

    def _scan_filter(self, lookup_df: DataFrame, buckets: int) -> Column:
        """Build an IN filter to prune buckets, or a range filter to skip files and row groups."""
        leading_key = col(self._key[0])
        row_count, *bounds = lookup_df.agg(
            count("*"), F.min(leading_key), F.max(leading_key)
        ).first()
        if row_count > buckets:
            return leading_key.between(*bounds)
        return leading_key.isin(
            [value for (value,) in lookup_df.select(leading_key).collect()]
        )

    def _last_changes(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows from each key's latest batch, and the latest `batch` per key."""
        latest = changes.groupBy(*self._key).agg(F.max("batch").alias("batch"))
        return join_lookup(changes, latest, [*self._key, "batch"], "left_semi"), latest

    def _compact(self, snapshot_ids: list[int], change_ids: list[int]) -> None:
        self._snapshots.write(self.read(before=change_ids[-1] + 1), change_ids[-1])
        # Retain the compacted folders until the next compaction, for in-flight readers.
        self._snapshots.discard_own(before=snapshot_ids[0])
        self._changes.discard_own(before=change_ids[0])


def _reject_stale_batch(batch_id: int, last_batch_id: int | None, path: str) -> None:
    """Reject a stream that lost its checkpoint, as stored batches would shadow its new ones."""
    if last_batch_id is not None and batch_id < last_batch_id:
        raise TallyhouseError(
            f"{path} holds batch {last_batch_id} but was given batch {batch_id}; "
            "restore the stream's checkpoint or use a new output folder"
        )
