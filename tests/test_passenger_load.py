"""Tests for loading delivered passenger files. The malformed records are synthetic."""

import os

import pytest

from tallyhouse.deliveries.queries import passenger_load
from tallyhouse.sources.tables import HOLDOUT, TRAINING
from tests.support import assert_rows, append_csv_lines

FILES = {
    "a.csv": [
        "PassengerId,Survived,Name,Age\r",
        '1,1," Doe, ""J""",2.5e1\r',
        "2,0\r",
        "3,2147483648,NA,1e999\r",
        "\r",
        '4,1,"open,3\r',
        "5,1,a,3,surplus\r",
        "x,1,a,NaN\r",
    ],
    "b.csv": ["Age,PassengerId", "40,+1", "41,4"],
    "c.csv": ['"PassengerId', "6"],
}


@pytest.mark.parametrize("as_files", [False, True])
def test_each_record_is_loaded_or_flagged(spark, tmp_path, as_files):
    if as_files:
        (tmp_path / "deliveries" / "passengers").mkdir(parents=True)
        for name, lines in FILES.items():
            path = tmp_path / "deliveries" / "passengers" / name
            path.write_text("\n".join(lines) + "\n", newline="")
            os.utime(path, (0, 0))
    else:
        append_csv_lines(
            tmp_path, {("passengers", name): lines for name, lines in FILES.items()}
        )
    out_dir = tmp_path / "out"
    for _ in range(1 if as_files else 2):
        result_df = passenger_load(spark, str(tmp_path), str(out_dir))

    columns = [
        "status",
        "passenger_id",
        "survived",
        "name",
        "age",
        "absent_fields",
        "unreadable",
    ]
    malformed_row = ("malformed", None, None, None, None, 0, 0)
    assert list(map(tuple, result_df.orderBy("line_id")[columns].collect())) == [
        ("loaded", 1, 1, ' Doe, "J"', 25.0, 0, 0),
        ("loaded", 2, 0, None, None, 2, 0),
        ("loaded", 3, None, None, None, 0, 2),
        ("missing_id", None, None, None, None, 3, 0),
        malformed_row,
        malformed_row,
        ("missing_id", None, 1, "a", None, 0, 1),
        ("repeated_key", 1, None, None, 40.0, 0, 0),
        ("loaded", 4, None, None, 41.0, 0, 0),
        malformed_row,
    ]
    for table, expected_ids in ((TRAINING, [1, 2, 3]), (HOLDOUT, [4])):
        stored_df = table.read_as_stored(spark, str(out_dir))
        assert stored_df.dtypes == list(table.columns.items())
        assert sorted(row.passenger_id for row in stored_df.collect()) == expected_ids
    flagged_df = spark.read.parquet(str(out_dir / "doubtful_passengers"))[
        "line_no", "line_text"
    ]
    assert_rows(flagged_df, [*enumerate(FILES["a.csv"][2:], 3), (2, "40,+1"), (2, "6")])
