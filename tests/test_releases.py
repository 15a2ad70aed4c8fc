"""Tests for atomic multi-table releases and row-level change tracking."""

from datetime import date, datetime
from math import nan

import pytest
from pyspark.sql.functions import isnull, raise_error

from tallyhouse import cli
from tallyhouse.errors import ConstraintError, TallyhouseError
from tallyhouse.marketplace import reload
from tallyhouse.operators.differences import diff_rows
from tallyhouse.plans.marketplace import marketplace_reload_run
from tallyhouse.sources.releases import DraftRelease, ReleaseStore
from tallyhouse.sources.tables import BIDS, CATEGORIES, JOB_UPDATES, JOBS
from tests.support import assert_rows, append_parquet_file, create_df

DAY = date(2015, 7, 1)
EARLY = datetime(2015, 7, 1)
LATE = datetime(2015, 7, 2)

OLD_TABLES = {
    JOBS: [("u1", "kept", DAY, None, "a"), ("u1", "moved", DAY, DAY, "a")],
    BIDS: [
        (job_id, "p", 5, None, "fixed")
        for job_id in ("kept", "kept", "new", "gone", "gone", None)
    ],
    CATEGORIES: [("u1", "search"), ("idle", None)],
}
UPDATES = [
    (3, "u1", "moved", DAY, DAY, "outdated", EARLY, LATE),
    (1, "u1", "moved", DAY, DAY, "outnumbered", LATE, LATE),
    (2, "u2", "moved", DAY, None, "b", LATE, LATE),
    (4, "u2", "new", None, None, None, EARLY, EARLY),
    (4, "u2", "new", None, None, None, EARLY, EARLY),
    (5, *OLD_TABLES[JOBS][0], EARLY, EARLY),
]
NEW_TABLES = {
    JOBS: [
        OLD_TABLES[JOBS][0],
        ("u2", "moved", DAY, None, "b"),
        ("u2", "new", None, None, None),
    ],
    BIDS: OLD_TABLES[BIDS][:3],
    CATEGORIES: [*OLD_TABLES[CATEGORIES], ("u2", None)],
}


def make_dataframes(spark, tables: dict) -> dict:
    return {table: create_df(spark, table, rows) for table, rows in tables.items()}


def assert_release_matches(spark, release, expected_tables: dict) -> None:
    for table, rows in expected_tables.items():
        assert_rows(table.read(spark, release.folder), rows)


@pytest.fixture
def releases(spark, tmp_path) -> ReleaseStore:
    return ReleaseStore(spark, str(tmp_path / "releases"))


def test_reload_is_atomic_and_idempotent(spark, tmp_path, releases, monkeypatch):
    for table, rows in (OLD_TABLES | {JOB_UPDATES: UPDATES}).items():
        append_parquet_file(tmp_path / "in", table, rows)

    def run_reload():
        return marketplace_reload_run(spark, str(tmp_path / "in"), str(tmp_path))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        failing_filter = isnull(raise_error("disk full"))
        patch.setattr(reload, "bids_on", lambda jobs, bids: bids.where(failing_filter))
        run_reload()
    initial_release = releases.current()
    assert_release_matches(spark, initial_release, OLD_TABLES)

    for _ in range(2):
        assert_rows(
            run_reload(),
            [("jobs", 2, 3, 2, 1), ("bids", 6, 3, 0, 3), ("categories", 2, 3, 1, 0)],
        )
        assert [release.number for release in releases.published()] == [0, 1]
    assert_release_matches(spark, releases.current(), NEW_TABLES)
    assert_release_matches(spark, initial_release, OLD_TABLES)
    assert releases.outdated_folders() == [initial_release.folder]
    changes_df = spark.read.parquet(str(tmp_path / "changes" / "bids"))[
        "job_id", "copies", "change"
    ]
    assert_rows(changes_df, [("gone", 2, "removed"), (None, 1, "removed")])


def test_release_with_constraint_violation_is_not_published(spark, releases):
    initial_release = releases.publish(make_dataframes(spark, OLD_TABLES))
    for invalid_tables in (
        {CATEGORIES: [("u1", "a"), ("u1", "b")]},
        {JOBS: [(None, "j")]},
    ):
        with pytest.raises(ConstraintError):
            releases.publish(make_dataframes(spark, NEW_TABLES | invalid_tables))
    assert releases.published() == [initial_release]


def test_draft_requires_all_tables_and_is_immutable_once_published(spark, releases):
    draft = DraftRelease(releases, [JOBS, CATEGORIES])
    draft.store(make_dataframes(spark, {JOBS: []}))
    with pytest.raises(TallyhouseError, match="still lacks categories"):
        draft.publish()
    assert releases.current() is None
    draft.store(make_dataframes(spark, {CATEGORIES: []}))
    draft.publish()
    with pytest.raises(TallyhouseError, match="has been published"):
        draft.store(make_dataframes(spark, {JOBS: OLD_TABLES[JOBS]}))


def test_moving_value_to_null_column_creates_new_release(spark, releases, capsys):
    for dates in ((DAY, None), (None, DAY)):
        latest = releases.publish(
            make_dataframes(spark, {JOBS: [("u", "j", *dates, None)]})
        )
    assert latest.number == 1
    cli.main(["sql", releases.path, "SELECT booked_date FROM jobs"])
    assert "2015-07-01" in capsys.readouterr().out


def test_diff_rows_counts_duplicates_and_is_null_and_nan_safe(spark):
    before_df = create_df(
        spark, "a string, b double", [(None, nan), ("x", None), *[("y", 1.0)] * 3]
    )
    after_df = create_df(
        spark, "b double, a string", [(nan, None), (None, "X"), (1.0, "y")]
    )
    assert_rows(
        diff_rows(before_df, after_df),
        [("x", None, 1, "removed"), ("X", None, 1, "added"), ("y", 1.0, 2, "removed")],
    )
