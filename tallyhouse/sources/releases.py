"""Publish several tables atomically, so that readers never see a mix of old and new versions.

Each release is an ordinary data folder, `release=<n>`, which is immutable once published. It is
committed by creating an empty marker file in it. A reader resolves the current release once and
then reads all tables from that folder, so concurrent reloads do not affect it.
Only one writer at a time is supported.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from tallyhouse.errors import TallyhouseError
from tallyhouse.operators.constraints import require_constraints
from tallyhouse.parallel import run_for_each
from tallyhouse.sources.folders import glob, write_new_file
from tallyhouse.sources.results import replace_table
from tallyhouse.sources.tables import Table

_log = logging.getLogger(__name__)

_MARKER = "_PUBLISHED_"


@dataclass(frozen=True, order=True)
class Release:
    """A published data `folder`. Releases that contain the same rows have the same `digest`."""

    number: int
    folder: str
    digest: str


@dataclass(frozen=True)
class ReleaseStore:
    """Manages the releases under a base path."""

    spark: SparkSession
    path: str

    def published(self) -> list[Release]:
        """Return all published releases, oldest first."""
        markers = glob(self.spark, f"{self.folder('*')}/{_MARKER}*")
        parsed_markers = (
            re.search(rf"(\d+)/{_MARKER}(\w+)$", marker).groups() for marker in markers
        )
        return sorted(
            Release(int(number), self.folder(number), digest)
            for number, digest in parsed_markers
        )

    def current(self) -> Release | None:
        """Return the latest published release, or None if there is none yet."""
        return max(self.published(), default=None)

    def find(self, table_dfs: Mapping[Table, DataFrame]) -> Release | None:
        """Return the latest release that contains exactly these rows, or None."""
        if not (published := self.published()):
            return None

        def compute_checksum(table: Table) -> dict:
            return table_dfs[table].agg(*_checksum_aggregates(table)).first().asDict()

        digest = _compute_digest(run_for_each(self.spark, compute_checksum, table_dfs))
        return max(
            (release for release in published if release.digest == digest), default=None
        )

    def publish(self, table_dfs: Mapping[Table, DataFrame]) -> Release:
        """Write, validate and publish the tables as the current release; see `DraftRelease`."""
        draft = DraftRelease(self, list(table_dfs))
        draft.store(table_dfs)
        return draft.publish()

    def outdated_folders(self) -> list[str]:
        """Return the folders of superseded releases, which can be deleted once no longer read."""
        return [release.folder for release in self.published()[:-1]]

    def folder(self, number: int | str) -> str:
        """Return the folder path for a release number."""
        return f"{self.path}/release={number}"


class DraftRelease:
    """A release that is being staged. If it is never published, the next draft overwrites it."""

    def __init__(self, release_store: ReleaseStore, tables: Sequence[Table]):
        self._releases = release_store
        self._tables = tables
        self._follows = release_store.current()
        self._number = self._follows.number + 1 if self._follows else 0
        self._folder = release_store.folder(self._number)
        self._contents: dict[Table, dict] = {}

    def store(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Write some of the tables and read them back, so that others can be derived from them."""
        self._require_unpublished()

        def write_table(table: Table) -> DataFrame:
            self._contents.pop(table, None)
            observation = Observation()
            observed_df = (
                table_dfs[table]
                .select(*table.columns)
                .observe(observation, *_checksum_aggregates(table))
            )
            stored_df = replace_table(observed_df, table.path(self._folder))
            self._contents[table] = observation.get
            return stored_df

        return run_for_each(self._releases.spark, write_table, table_dfs)

    def publish(self) -> Release:
        """Publish the draft, or return the current release if it already contains the same rows.

        Raises:
            ConstraintError: a stored table violates its primary key or a not-null constraint.
        """
        spark = self._releases.spark
        if missing_tables := [
            table.name for table in self._tables if table not in self._contents
        ]:
            raise TallyhouseError(
                f"{self._folder} still lacks {', '.join(missing_tables)}"
            )
        digest = _compute_digest(self._contents)
        if self._follows and self._follows.digest == digest:
            return self._follows

        def validate_table(table: Table) -> None:
            stored_df = table.read(spark, self._folder)
            require_constraints(stored_df, table.name, table.key, table.not_null)

        run_for_each(
            spark, validate_table, [table for table in self._tables if table.key]
        )
        self._require_unpublished()
        write_new_file(spark, f"{self._folder}/{_MARKER}{digest}", b"")
        _log.info("published %s", self._folder)
        return Release(self._number, self._folder, digest)

    def _require_unpublished(self) -> None:
        if self._releases.current() != self._follows:
            raise TallyhouseError(
                f"{self._folder} has been published since this draft was begun"
            )


def current_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the current release's folder, or `data_dir` itself if it has no published releases."""
    release = ReleaseStore(spark, data_dir).current()
    return release.folder if release else data_dir


def _checksum_aggregates(table: Table) -> list[Column]:
    """Return aggregates for the row count and an order-independent checksum of the rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*table.columns, *map(isnull, table.columns))
    return [
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"),
    ]


def _compute_digest(table_stats: Mapping[Table, dict]) -> str:
    lines = sorted(
        f"{table.name} {stats['rows']} {stats['checksum']}"
        for table, stats in table_stats.items()
    )
    return sha256("\n".join(lines).encode()).hexdigest()[:32]
