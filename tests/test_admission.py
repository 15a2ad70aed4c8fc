"""Test validation of files with overlapping keys against a sequential reference loader."""

import random

import pytest

from tallyhouse.deliveries import conflicts
from tallyhouse.deliveries.admission import validate_files
from tallyhouse.sources.tables import CATEGORIES, CSV_LINES
from tests.support import assert_rows, count_jobs, append_csv_lines, create_df


def load_sequentially(files: list[list[str]]) -> tuple[list[tuple], set[str]]:
    results, loaded = [], set()
    for file_index, users in enumerate(files):
        invalid_mask = (
            not user or user in loaded or user in users[:n]
            for n, user in enumerate(users)
        )
        bad_lines = [
            line_no for line_no, is_invalid in enumerate(invalid_mask, 2) if is_invalid
        ]
        loaded.update(() if bad_lines else users)
        stats = (
            len(users),
            len(bad_lines),
            min(bad_lines, default=None),
            0 if bad_lines else len(users),
        )
        results.append(("categories", str(file_index), *stats))
    return results, loaded


def assert_matches_sequential_load(spark, data_dir, files: list[list[str]]) -> None:
    lines = (["uID,uCat", *(f"{user}," for user in users)] for users in files)
    append_csv_lines(
        data_dir, {("categories", str(n)): texts for n, texts in enumerate(lines)}
    )
    results_df, loaded_df = validate_files(
        CSV_LINES.read(spark, str(data_dir)), CATEGORIES
    )
    expected_results, expected_users = load_sequentially(files)
    assert_rows(results_df, expected_results)
    assert_rows(loaded_df, [(user, None) for user in expected_users])


def test_job_count_does_not_scale_with_conflict_chain_length(spark, tmp_path):
    def count_jobs_for_chain(length: int) -> int:
        chain = [[f"u{n}", f"u{n + 1}"] for n in range(length)]
        data_dir = tmp_path / str(length)
        return count_jobs(
            spark, lambda: assert_matches_sequential_load(spark, data_dir, chain)
        )

    assert count_jobs_for_chain(200) <= count_jobs_for_chain(4) + 3


@pytest.mark.usefixtures("as_if_large")
def test_conflicting_and_invalid_files_with_hot_key_match_sequential_load(
    spark, tmp_path
):
    rng = random.Random(3)
    users = ["", *(f"u{n}" for n in range(150))]
    files = [
        rng.choices(users, k=rng.randrange(6)) + ["hot"] * (n % 3 == 1)
        for n in range(90)
    ]
    assert_matches_sequential_load(spark, tmp_path, files)


@pytest.mark.parametrize("at_a_time", [2, 5])
def test_resolves_conflict_graph_exceeding_max_links(spark, monkeypatch, at_a_time):
    monkeypatch.setattr(conflicts, "MAX_LINKS", at_a_time)
    files = ["abc", "ad", "b", "de", "cf", "ef", "f"]
    file_keys = [
        (key, file_index) for file_index, keys in enumerate(files) for key in keys
    ]
    rejected_df = conflicts.find_rejected_files(
        create_df(spark, "key string, place bigint", file_keys), ["key"]
    )
    assert_rows(rejected_df, [(1,), (2,), (4,), (5,)])


def test_keys_shared_by_same_files_deduplicate_to_one_conflict(spark):
    file_keys_df = spark.range(9_000).selectExpr("id DIV 3 AS key", "id % 3 AS place")
    assert conflicts._links(file_keys_df, ["key"]).count() == 3
