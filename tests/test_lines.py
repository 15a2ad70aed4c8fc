"""Delivered files are read as numbered lines, regardless of Spark's input splits."""

import os

import pytest

from tallyhouse.deliveries.lines import read_numbered_lines
from tallyhouse.deliveries.queries import marketplace_load
from tallyhouse.sources.tables import CSV_LINES
from tests.support import assert_rows

# Files in delivery order. All lines, including the malformed ones, are synthetic test data.
FILES = {
    "jobs/z first.csv": ["header\r", "u1,j1,,,Décor\r"],
    "bids/large.csv": [
        "header",
        *(f"j{n},p,{n},1.5,fixed" for n in range(3_000)),
        "",
        "a\rb",
    ],
    "jobs/a+second%.csv": ["header", "u2,j2,,,", "u2,j1,,,"],
    "categories/empty.csv": [],
}


@pytest.fixture
def delivery_dir(spark, tmp_path):
    for mtime, (name, lines) in enumerate(FILES.items(), start=1_000):
        path = tmp_path / "deliveries" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
        os.utime(path, (mtime, mtime))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_preserves_line_text_numbers_and_delivery_order(spark, delivery_dir):
    lines_df = read_numbered_lines(spark, f"{delivery_dir}/deliveries")
    assert dict(lines_df.dtypes) == CSV_LINES.columns
    actual = sorted(lines_df.collect())
    assert len({row.line_id for row in actual}) == len(actual)
    assert [row[1:] for row in actual] == [
        (name.partition("/")[0], name, line_number, text)
        for name, lines in FILES.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def test_loader_falls_back_to_raw_files_without_lines_table(spark, delivery_dir):
    assert_rows(
        marketplace_load(spark, delivery_dir),
        [
            ("jobs", "jobs/z first.csv", 1, 0, None, 1),
            ("bids", "bids/large.csv", 3_002, 2, 3_002, 0),
            ("jobs", "jobs/a+second%.csv", 2, 1, 3, 0),
        ],
    )
