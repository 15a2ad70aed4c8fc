"""Tests for field-by-field CSV parsing. The malformed files used here are synthetic."""

import csv
import gzip
import itertools
import random
import re
from datetime import date, datetime

import pytest

from tallyhouse.errors import InputError
from tallyhouse.parallel import run_for_each
from tallyhouse.sources import csv_blocks
from tallyhouse.sources.csv_files import (
    read_csv_inferred,
    read_csv_text,
    read_csv_typed,
    write_csv,
)
from tallyhouse.sources.tables import HOLDOUT, SALES
from tests.support import (
    assert_rows,
    count_jobs,
    largest_partition_share,
    get_physical_plan,
    with_settings,
)

DAY = date(2014, 3, 2)
NOTES_COLUMNS = {"id": "int", "note": "string", "more": "string"}


@pytest.fixture
def tiny_blocks(spark, monkeypatch):
    """Treat every file as large so that it is split into small blocks."""
    monkeypatch.setattr(csv_blocks, "MAX_UNSPLIT_BYTES", 0)
    settings = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.openCostInBytes": "1",
    }
    with with_settings(spark, settings):
        yield


def write_notes(path, rows, line_ending="\n", **dialect) -> None:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_ending, **dialect)
        writer.writerows([("id", "two\nlines", "more"), *rows])


def test_invalid_date_nulls_only_that_field(spark, tmp_path):
    dates = [
        "2014-03-02",
        "2014-3-2",
        "2014-03",
        "03/02/2014",
        "2014-03-02 10:00:00",
        "NA",
    ]
    records = (f"{i},{text},1.5\n" for i, text in enumerate(dates))
    (tmp_path / "gma_sales.csv").write_text(
        '"gma","date","sales"\n\n' + "".join(records)
    )
    expected = [(i, DAY if i < 2 else None, 1.5) for i in range(len(dates))]
    assert_rows(SALES.read(spark, str(tmp_path)), expected)


def test_preserves_leading_zeros_and_nulls_fractional_pclass(spark, tmp_path):
    header = "Ticket,Pclass,PassengerId,Name,Sex,Age,SibSp,Parch,Fare,Cabin,Embarked\n"
    records = "00123,2.7,1,,,,,,,,\n45,3.0,2,,,,,,,,"
    (tmp_path / "passengers_holdout.csv").write_text(header + records)
    result_df = HOLDOUT.read(spark, str(tmp_path)).select(
        "passenger_id", "ticket", "pclass"
    )
    assert_rows(result_df, [(1, "00123", None), (2, "45", 3)])


def test_table_read_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "gma_sales.csv").mkdir()
    (tmp_path / "gma_sales.csv" / "a.csv").write_text(
        "gma,date,sales\n1,2014-03-02,7\n"
    )
    (tmp_path / "gma_sales.csv" / "b.csv").write_text(
        "sales,date,gma\n7,2014-03-02,1\n"
    )
    with pytest.raises(Exception, match="gma_sales.csv"):
        SALES.read(spark, str(tmp_path)).collect()


def test_schema_inference_is_lossless(spark, tmp_path):
    records = "0,1,2014-3-2,2014-03,007,\nNA,.5,2014-03-02,1,8,NA"
    (tmp_path / "feed.csv").write_text(f"Ad.Clicks,cost,day,odd,code,none\n{records}")
    result_df = read_csv_inferred(spark, str(tmp_path / "feed.csv"))
    assert result_df.dtypes[:3] == [
        ("ad_clicks", "bigint"),
        ("cost", "double"),
        ("day", "date"),
    ]
    assert_rows(
        result_df,
        [(0, 1.0, DAY, "2014-03", "007", None), (None, 0.5, DAY, "1", "8", None)],
    )


def test_invalid_value_raises_even_in_unselected_column(spark, tmp_path):
    columns = {"id": "int", "at": "timestamp_ntz"}
    (tmp_path / "a.csv").write_text("id,at\n1,2014-03-02 10:00:00\n")
    assert_rows(
        read_csv_typed(spark, str(tmp_path), columns), [(1, datetime(2014, 3, 2, 10))]
    )
    (tmp_path / "b.csv").write_text("id,at\n2,2014\n")
    with pytest.raises(Exception, match="b.csv .* no timestamp_ntz: 2014"):
        read_csv_typed(spark, str(tmp_path), columns).select("id").collect()


def test_multiline_quote_validation_follows_rfc_4180(spark, tmp_path):
    texts = [
        "".join(parts) for parts in itertools.product(['"', "a\nb", '"\n"'], repeat=3)
    ]

    def is_accepted(text: str) -> bool:
        path = tmp_path / f"{texts.index(text)}.csv"
        path.write_text(f"header\n{text}\n")
        try:
            read_csv_typed(spark, str(path), {"only": "string"})
        except InputError:
            return False
        return True

    valid_csv_pattern = re.compile(r'(("([^"]|"")*"|[^"\n]*)\n)*')
    expected = {text: bool(valid_csv_pattern.fullmatch(f"{text}\n")) for text in texts}
    assert run_for_each(spark, is_accepted, texts) == expected


@pytest.mark.parametrize("rows", [0, 1_000])
def test_sorted_export_counts_each_record_once(spark, tmp_path, rows):
    sorted_df = spark.range(1_000).where(f"id < {rows}").orderBy("id", ascending=False)
    assert write_csv(sorted_df, str(tmp_path)) == rows


@pytest.mark.usefixtures("tiny_blocks")
class TestRecordsAcrossBlocks:
    @pytest.mark.parametrize("broadcast_lines", [0, 10_000])
    def test_records_round_trip(self, spark, tmp_path, monkeypatch, broadcast_lines):
        monkeypatch.setattr(csv_blocks, "MAX_BROADCAST_LINES", broadcast_lines)
        rng = random.Random(broadcast_lines)
        fragments = [
            "\n",
            "\n",
            "\r\n",
            "\r",
            '"',
            ",",
            "é",
            " ",
            "\\",
            "\n7,like,a record\n",
        ]

        def generate_text() -> str | None:
            return "".join(rng.choices(fragments, k=rng.randrange(5))) or None

        rows = [(i, generate_text(), generate_text()) for i in range(150)]
        # These fields span entire blocks, which have no quote character to infer quote state from.
        rows[70] = (70, "1,no,quotes\n" * 90, "\n" * 700)
        write_notes(tmp_path / "a.csv", rows[:100])
        write_notes(tmp_path / "b.csv", rows[100:], "\r\n")
        (tmp_path / "plain.csv").write_text("id,note,more\n-1,a,b")
        assert_rows(
            read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS), [*rows, (-1, "a", "b")]
        )

    def test_multiline_record_keeps_other_records_distributed(self, spark, tmp_path):
        write_notes(tmp_path / "a.csv", [(i, "plain", "text") for i in range(200)])
        write_notes(tmp_path / "b.csv", [(0, "two\nlines", "")])
        result_df = read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS)
        assert largest_partition_share(result_df) < 0.2
        assert not re.search(
            "Window|SortMergeJoin|Python", get_physical_plan(result_df)
        )

    @pytest.mark.parametrize(
        "first, last",
        [('0,"open,', "1,,"), ("0,,", '1,5"10,'), ('0,"open,', 'closed"late,')],
    )
    def test_rejects_mismatched_quotes(self, spark, tmp_path, first, last):
        (tmp_path / "a.csv").write_text(
            "\n".join(["id,note,more", first, *["2,a,b"] * 150, last])
        )
        with pytest.raises(InputError, match="a.csv"):
            read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS)

    def test_rejects_stray_quotes_around_quoted_record(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text('id,note,more\n0,"open\n1,"sound",a\n2,10",b\n')
        with pytest.raises(Exception, match="a.csv has a malformed record"):
            read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS).count()


class TestSmallFilesWithLineBreaks:
    def test_records_round_trip_without_shuffle(self, spark, tmp_path):
        fragments = [
            "\n",
            "\n\n",
            "\ra",
            '"a',
            "a,",
            "é",
            " a ",
            "\\",
            "\0",
            "\n#7,like,a record\n",
        ]
        texts = ["".join(parts) for parts in itertools.product(fragments, repeat=3)]
        rows = [(i, f"a{text}", f"a{text}a") for i, text in enumerate(texts)]
        write_notes(tmp_path / "a.csv", rows)
        result_df = read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS)
        assert_rows(result_df, rows)
        assert "Exchange" not in get_physical_plan(result_df)

    @pytest.mark.usefixtures("tiny_blocks")
    def test_large_file_in_same_directory_is_still_split(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(csv_blocks, "MAX_UNSPLIT_BYTES", 300)
        plain_rows = [(i, "a", "b") for i in range(400)]
        multiline_rows = [(-1, "two\nlines", None)]
        (tmp_path / "a.csv").write_text(
            "".join(f"{n},a,b\r\n" for n in ["id", *range(400)])
        )
        write_notes(tmp_path / "b.csv", multiline_rows)
        result_df = read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS)
        assert_rows(result_df, plain_rows + multiline_rows)
        assert largest_partition_share(
            result_df
        ) < 0.2 and "Exchange" not in get_physical_plan(result_df)

    def test_line_endings_may_differ_between_files(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("id,note,more\r\n1,a,b\r\n")
        write_notes(tmp_path / "b.csv", [(2, "two\nlines", "b")])
        expected = [(1, "a", "b"), (2, "two\nlines", "b")]
        assert_rows(read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS), expected)

    @pytest.mark.parametrize(
        "between", ['1,"sound",a', '1," sound",a', '1,a,",b"', '1,a," ,b"']
    )
    def test_rejects_stray_quotes_around_quoted_record(self, spark, tmp_path, between):
        (tmp_path / "a.csv").write_text(f'id,note,more\n0,"open\n{between}\n2,10",b\n')
        with pytest.raises(Exception, match="a.csv"):
            read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS).count()


@pytest.mark.parametrize("note", ["plain", "two\nlines"])
@pytest.mark.parametrize("record", ["2,b", "2,b,c,d"])
def test_wrong_field_count_raises_when_selecting_one_column(
    spark, tmp_path, note, record
):
    (tmp_path / "a.csv").write_text(f'id,note,more\n1,"{note}",a\n{record}\n')
    with pytest.raises(Exception, match="a.csv"):
        read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS).select("id").collect()


@pytest.mark.parametrize("note", ["plain", "two\nlines"])
class TestHeadedFiles:
    def test_fills_missing_fields_with_nulls(self, spark, tmp_path, note):
        (tmp_path / "a.csv").write_text(
            f'id,note,fare\r\n1,"{note}",2.5\r\n\r\n2,b\r\n3\r\n'
        )
        result_df = read_csv_inferred(spark, str(tmp_path))
        assert result_df.dtypes == [
            ("id", "bigint"),
            ("note", "string"),
            ("fare", "double"),
        ]
        assert_rows(result_df, [(1, note, 2.5), (2, "b", None), (3, None, None)])

    def test_rejects_record_with_extra_fields(self, spark, tmp_path, note):
        (tmp_path / "a.csv").write_text(f'id,note\n1,"{note}"\n2,b,\n')
        with pytest.raises(Exception, match="a.csv has a .*record"):
            read_csv_text(spark, str(tmp_path)).count()

    def test_rejects_mismatched_headers(self, spark, tmp_path, note):
        (tmp_path / "a.csv").write_text(f'id,note\n1,"{note}"\n')
        (tmp_path / "b.csv").write_text("note,id\nb,2\n")
        with pytest.raises(Exception, match="[ab].csv"):
            read_csv_text(spark, str(tmp_path)).collect()


def test_schema_inference_triggers_no_extra_spark_jobs(spark, tmp_path):
    for name, value in (("a", "1"), ("b", "2.5")):
        (tmp_path / f"{name}.csv").write_text(f"amount\n{value}\n")
    path = str(tmp_path)
    assert read_csv_inferred(spark, path).dtypes == [("amount", "double")]
    inference_job_count = count_jobs(spark, lambda: read_csv_inferred(spark, path))
    assert inference_job_count == count_jobs(spark, lambda: read_csv_text(spark, path))


def test_schema_inference_includes_values_matching_the_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,fare\n1,2\nid,3\n")
    assert_rows(read_csv_inferred(spark, str(tmp_path)), [("1", 2), ("id", 3)])


class TestBareCarriageReturns:
    @pytest.mark.parametrize(
        "name, pack", [("a.csv", bytes), ("a.csv.gz", gzip.compress)]
    )
    def test_reads_single_line_records_without_shuffle(
        self, spark, tmp_path, name, pack
    ):
        (tmp_path / "0.csv").touch()
        (tmp_path / name).write_bytes(pack(b"id,note,more\r1,a,b\r2,,c\r"))
        expected = [(1, "a", "b"), (2, None, "c")]
        result_df = read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS)
        assert_rows(result_df, expected)
        assert "Exchange" not in get_physical_plan(result_df)
        assert_rows(read_csv_inferred(spark, str(tmp_path / name)), expected)

    @pytest.mark.usefixtures("tiny_blocks")
    def test_preserves_all_quoted_line_breaks_across_partitions(self, spark, tmp_path):
        notes = [
            "a\rb",
            "a\nb",
            "a\r\nb",
            "a\n\rb",
            "\r",
            "\n",
            'say "\r"',
            "plain",
        ] * 25
        rows = [(i, note, notes[i // 8]) for i, note in enumerate(notes)]
        write_notes(tmp_path / "a.csv", rows, "\r", quoting=csv.QUOTE_NONNUMERIC)
        result_df = read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS)
        assert_rows(result_df, rows)
        assert largest_partition_share(result_df) < 0.3

    def test_reads_multiline_record_with_inferred_schema(self, spark, tmp_path):
        (tmp_path / "a.csv").write_bytes(b'id,note\r1,"a\rb\nc"\r\r2\r')
        assert_rows(
            read_csv_inferred(spark, str(tmp_path)), [(1, "a\rb\nc"), (2, None)]
        )

    @pytest.mark.parametrize("first, second", ["\r\n", "\n\r"])
    def test_rejects_mixed_cr_and_lf_line_endings(self, spark, tmp_path, first, second):
        (tmp_path / "a.csv").write_text(
            f"id,note,more{first}1,a,b{second}2,a,b", newline=""
        )
        with pytest.raises(InputError, match="line ending"):
            read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS)


@pytest.mark.parametrize("contents", ["", "id,note,more\n"])
def test_file_without_records_returns_empty_dataframe(spark, tmp_path, contents):
    (tmp_path / "a.csv").write_text(contents)
    assert read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS).isEmpty()
    assert read_csv_inferred(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("note", ["plain", "two\nlines"])
def test_quoted_empty_field_is_null_for_any_type(spark, tmp_path, note):
    (tmp_path / "a.csv").write_text(f'id,note,more\n"","{note}",""\n')
    assert_rows(
        read_csv_typed(spark, str(tmp_path), NOTES_COLUMNS), [(None, note, None)]
    )
