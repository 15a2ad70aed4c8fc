"""Streaming and merge results are independent of batch boundaries and failure points."""

import itertools
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import catalog
from tallyhouse.errors import TallyhouseError
from tallyhouse.marketplace.changes import split_by_arrival_time
from tallyhouse.marketplace.queries import jobs_upsert, monthly_activity_refresh
from tallyhouse.operators.totals import sums
from tallyhouse.sources import tables, versioned
from tallyhouse.sources.tables import JOB_UPDATES, JOBS
from tallyhouse.sources.versioned import KeyedTable
from tallyhouse.streaming.bids import stream_top_bids
from tallyhouse.streaming.scoring import stream_score_holdout
from tallyhouse.streaming.stores import LiveTables
from tests.awkward import FILES_PER_TABLE
from tests.support import (
    NO_BROADCASTS,
    assert_rows,
    append_parquet_file,
    create_df,
    get_physical_plan,
    with_settings,
)

# Job name -> (tables that arrive incrementally, static tables available from the start).
INPUTS = {
    "stream_bid_ingest": ([tables.CSV_LINES], []),
    "stream_bid_stats": ([tables.BIDS], []),
    "stream_top_bids": ([tables.BIDS], []),
    "stream_new_vs_repeat": ([JOBS], [tables.CATEGORIES]),
    "stream_cohort_conversion": ([JOB_UPDATES], [JOBS]),
    "stream_daily_job_changes": ([JOB_UPDATES], []),
    "stream_experiment_monitor": ([tables.SALES, tables.AD_SPEND], [tables.ASSIGNMENT]),
    "jobs_upsert": ([JOB_UPDATES], [JOBS]),
}


def copy_part_files(
    source: str, target: Path, inputs, part_indices=range(FILES_PER_TABLE)
) -> None:
    for table in inputs:
        files = sorted(Path(table.path(source)).iterdir())
        for index in part_indices:
            append_parquet_file(target, table, pq.read_table(files[index]))


def inject_write_failure(monkeypatch, fail_on_write: int, after_commit: bool) -> None:
    """Fail a job on its nth batch directory write, just before or after the _SUCCESS marker."""
    replace_table = versioned.replace_table
    write_counter = itertools.count(1)

    def write_and_fail(df, path):
        written_df = replace_table(df, path)
        if next(write_counter) < fail_on_write:
            return written_df
        if not after_commit:
            Path(path, "_SUCCESS").unlink()
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(versioned, "replace_table", write_and_fail)


def test_running_stream_ingests_new_files_and_output_is_readable(spark, tmp_path):
    live = LiveTables(spark, str(tmp_path / "out"))
    append_parquet_file(tmp_path, tables.BIDS, [("j", "outbid", 100)])

    def wait_for_top_bids(batch_id: int) -> list:
        deadline = time.monotonic() + 120
        while live.top_bids().last_batch() != batch_id:
            assert not job.done() and time.monotonic() < deadline
            time.sleep(0.1)
        return live.top_bids().read().collect()

    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            stream_top_bids, spark, str(tmp_path), live.output_dir, "1 second"
        )
        try:
            assert wait_for_top_bids(0) == [("j", "outbid", 100, 1)]
            append_parquet_file(tmp_path, tables.BIDS, [("j", "leader", 200)])
            assert wait_for_top_bids(1) == [("j", "leader", 200, 1)]
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()


def test_restarted_scorer_reuses_model_and_scores_exactly_once(
    spark, awkward_dir, tmp_path
):
    dirs = str(tmp_path / "in"), str(tmp_path / "out")
    copy_part_files(awkward_dir, tmp_path / "in", [tables.TRAINING])
    for index in range(FILES_PER_TABLE):
        copy_part_files(awkward_dir, tmp_path / "in", [tables.HOLDOUT], [index])
        scores = stream_score_holdout(spark, *dirs).collect()
        new_row = {
            "passenger_id": 10_000 + index,
            "survived": 0,
            "sex": "female",
            "embarked": "S",
        }
        append_parquet_file(tmp_path / "in", tables.TRAINING, [new_row])
    assert_rows(stream_score_holdout(spark, awkward_dir), scores)


def test_late_arriving_stale_update_does_not_overwrite_latest(spark, tmp_path):
    day = datetime(2015, 7, 1)
    booked = date(2015, 7, 2)
    append_parquet_file(tmp_path, JOBS, [("u", "j", None, booked, "extract")])
    append_parquet_file(
        tmp_path,
        JOB_UPDATES,
        [
            (
                1,
                "u",
                "j",
                None,
                booked,
                "tied",
                day.replace(day=3),
                day.replace(day=20),
            ),
            (
                2,
                "u",
                "j",
                None,
                None,
                "cancelled",
                day.replace(day=3),
                day.replace(day=3),
            ),
            (
                3,
                "u",
                "j",
                None,
                booked,
                "older",
                day.replace(day=2),
                day.replace(day=12),
            ),
        ],
    )
    current_df = jobs_upsert(spark, str(tmp_path))
    assert_rows(current_df, [("j", "u", None, None, "cancelled", 2, "updated")])


def test_replaying_change_log_writes_no_new_files(spark, awkward_dir, tmp_path):
    jobs_upsert(spark, awkward_dir, str(tmp_path))
    written_paths = set(tmp_path.rglob("*"))
    jobs_upsert(spark, awkward_dir, str(tmp_path), batches=2)
    assert set(tmp_path.rglob("*")) == written_paths


def test_arrival_time_filter_is_pushed_down(spark, awkward_dir):
    updates_df = JOB_UPDATES.read(spark, awkward_dir)
    batches = split_by_arrival_time(updates_df, 3)
    assert sum(batch_df.count() for batch_df in batches) == updates_df.count()
    (filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(batches[1], "formatted")
    )
    assert (
        "GreaterThanOrEqual(arrived_at" in filters and "LessThan(arrived_at" in filters
    )


class TestMonthlyRefresh:
    MAY, JUNE, JULY = (date(2015, month, 1) for month in (5, 6, 7))

    def move(self, data_dir: Path, update_id: int, posted_date: date) -> None:
        timestamp = datetime(2015, 8, update_id)
        update = update_id, "u", "moved", posted_date, None, None, timestamp, timestamp
        append_parquet_file(data_dir, JOB_UPDATES, [update])

    @pytest.fixture
    def refresh(self, spark, tmp_path):
        append_parquet_file(
            tmp_path, JOBS, [("u", "kept", self.MAY), ("u", "moved", self.JUNE)]
        )
        self.move(tmp_path, 1, self.JULY)
        dirs = str(tmp_path), str(tmp_path / "out")
        return lambda: monthly_activity_refresh(spark, *dirs).collect()

    def test_rewrites_only_changed_partitions(self, refresh, tmp_path):
        def list_files() -> set[Path]:
            return set((tmp_path / "out").rglob("*.parquet"))

        initial_rows = refresh()
        initial_files = list_files()
        assert (sorted(refresh()), list_files()) == (
            sorted(initial_rows),
            initial_files,
        )

        self.move(tmp_path, 2, self.JUNE)
        assert_rows(
            refresh(), [(self.MAY, 1, 1, 0, 0, False), (self.JUNE, 1, 1, 0, 0, False)]
        )
        assert {path.parent.name for path in list_files() & initial_files} == {
            f"month_start={self.MAY}"
        }

    def test_restores_partition_lost_in_failed_run(self, refresh, tmp_path):
        initial_rows = refresh()
        for path in (tmp_path / "out").glob(f"*/month_start={self.JUNE}/*.parquet"):
            path.unlink()
        assert_rows(refresh(), initial_rows)


class TestKeyedTable:
    SCHEMA = "key int, total bigint"

    def counters(self, spark, table_dir: Path) -> KeyedTable:
        return KeyedTable(spark, str(table_dir), self.SCHEMA, ["key"], compact_every=2)

    @staticmethod
    def add_up(df):
        return df.groupBy("key").agg(*sums("total"))

    def test_merge_writes_only_keys_in_batch(self, spark, tmp_path):
        table = self.counters(spark, tmp_path)
        table.initialize(
            create_df(spark, self.SCHEMA, [(key, 1) for key in range(100)])
        )
        table.merge(create_df(spark, self.SCHEMA, [(7, 2), (7, 3)]), 0, self.add_up)
        changes = pq.read_table(tmp_path / "changes" / "batch=0")
        assert changes.to_pylist() == [{"key": 7, "total": 6}]
        assert_rows(table.read(), [(key, 6 if key == 7 else 1) for key in range(100)])

    def test_small_batch_prunes_unrelated_buckets(self, spark, tmp_path):
        table = self.counters(spark, tmp_path)
        table.initialize(
            create_df(spark, self.SCHEMA, [(key, 1) for key in range(1_000)])
        )
        files = tmp_path.glob("snapshots/*/*.parquet")
        other_buckets = [
            path for path in files if 7 not in pq.read_table(path)["key"].to_pylist()
        ]
        assert len(other_buckets) == 7
        # Corrupt the other buckets so that reading any of them fails the test.
        for path in other_buckets:
            path.write_bytes(b"not Parquet")
        table.merge(create_df(spark, self.SCHEMA, [(7, 2)]), 0, self.add_up)
        assert_rows(table.read_keys(create_df(spark, self.SCHEMA, [(7, 0)])), [(7, 3)])

    def test_large_batch_does_not_shuffle_stored_rows(self, spark, tmp_path):
        table = self.counters(spark, tmp_path)
        table.initialize(
            create_df(spark, self.SCHEMA, [(key, 1) for key in range(1_000)])
        )
        with with_settings(spark, NO_BROADCASTS):
            df = table.read_keys(spark.range(900, 2_000).selectExpr("int(id) AS key"))
            assert get_physical_plan(df).count(
                "Exchange"
            ) == 1 and "Bucketed: true" in get_physical_plan(df)
            assert_rows(df, [(key, 1) for key in range(900, 1_000)])
        assert not spark.catalog.listTables(pattern="tallyhouse*")

    def test_rejects_batch_id_reset(self, spark, tmp_path):
        table = self.counters(spark, tmp_path)
        df = create_df(spark, self.SCHEMA, [(1, 1)])
        for batch_id in (0, 1):
            table.merge(df, batch_id, self.add_up)
        with pytest.raises(TallyhouseError, match="checkpoint"):
            table.merge(df, 0, self.add_up)
        assert_rows(table.read(), [(1, 2)])

    @pytest.mark.usefixtures("as_if_large")
    def test_compaction_preserves_rows_and_directories_from_previous_runs(
        self, spark, tmp_path
    ):
        self.counters(spark, tmp_path).initialize(
            create_df(spark, self.SCHEMA, [(-1, 1)])
        )
        table = self.counters(spark, tmp_path)
        for batch_id in (0, 1, 2, 2, 3, 4, 4):
            table.merge(
                create_df(spark, self.SCHEMA, [(batch_id % 2, 1)]),
                batch_id,
                self.add_up,
            )
        assert_rows(table.read(), [(-1, 1), (0, 3), (1, 2)])
        assert (tmp_path / "snapshots" / "batch=-1").exists()
        assert not (tmp_path / "changes" / "batch=0").exists()

        outdated_dirs = {
            "/".join(Path(path).parts[-2:]) for path in table.outdated_folders()
        }
        batch_dirs = {
            str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/batch=*")
        }
        assert batch_dirs - outdated_dirs == {"snapshots/batch=3", "changes/batch=4"}
