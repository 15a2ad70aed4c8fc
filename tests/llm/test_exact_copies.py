"""Tests for exact deduplication."""

from hashlib import sha256

from tallyhouse.catalog import get_equivalent_sql
from tallyhouse.llm import queries
from tallyhouse.llm.dedup.exact import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_matches_sql, assert_rows

ROWS = [
    *make_edge_case_rows(),
    (200, "École", "fr"),
    (201, "école", "fr"),
    (202, "A TEXT without a key", None),
    *((key, "Hot" if key % 2 else "hOT", "en") for key in range(300, 400)),
]


def by_hand(rows: list[tuple]) -> list[tuple]:
    normalized = [(key, (text or "").encode().lower()) for key, text, _ in rows]
    marked = []
    for key, text in normalized:
        group_keys = [
            other_key for other_key, other_text in normalized if other_text == text
        ]
        keep_id = max(
            (other_key for other_key in group_keys if other_key is not None),
            default=None,
        )
        marked.append(
            (key, keep_id, len(group_keys), key == keep_id, sha256(text).hexdigest())
        )
    return marked


def test_marks_duplicates_in_edge_case_rows_and_skewed_group(spark):
    assert_rows(mark_exact_duplicates(documents(spark, ROWS)), by_hand(ROWS))


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {row for row, marked_row in zip(ROWS, by_hand(ROWS)) if marked_row[3]}
    assert_rows([row[:3] for row in deduped_df.collect()], expected)


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_sql(spark, data_dir):
    job = queries.exact_copies
    assert_matches_sql(job(spark, data_dir), get_equivalent_sql(job), data_dir)
