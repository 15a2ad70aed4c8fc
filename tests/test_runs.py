"""Tests for the outputs and error handling of loaders and end-to-end runs."""

import csv
import itertools
import random
import struct
from datetime import date, timedelta
from math import isfinite
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse import catalog, cli
from tallyhouse.deliveries import queries as deliveries
from tallyhouse.errors import (
    ConstraintError,
    InputError,
    SingularFitError,
    TallyhouseError,
)
from tallyhouse.experiment import DEFAULT_CUTOFF
from tallyhouse.experiment.panel import PANEL_COLUMNS
from tallyhouse.experiment.queries import (
    calendar_features,
    experiment_panel,
    roas_estimate,
)
from tallyhouse.marketplace.queries import job_facts
from tallyhouse.operators.missing import blank_to_null
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.experiment import roas_study_run
from tallyhouse.plans.marketplace import marketplace_report_run
from tallyhouse.plans.outcome import outcome_study_run
from tallyhouse.sources import tables
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.results import replace_table
from tallyhouse.sources.workspace import materialize, shared_dir, temporary_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_parquet_file,
    append_csv_lines,
    exported,
)

# CSV headers used by each table's upstream source.
HEADERS = {
    tables.JOBS: "uID,jID,pDate,bDate,jArea",
    tables.BIDS: "jID,pID,revCents,timeHours,bType",
    tables.CATEGORIES: "uID,uCat",
    tables.AD_SPEND: "gma,date,ad.clicks,cost.clicks",
    tables.ASSIGNMENT: "gma,gma.group",
    tables.SALES: "gma,date,sales",
    tables.TRAINING: (
        "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    ),
    tables.HOLDOUT: "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
}


@pytest.fixture(scope="module")
def csv_dir(data_dir, tmp_path_factory) -> str:
    """Write the sample tables as CSV with CRLF. Experiment tables use NA and unpadded dates."""
    out_dir = tmp_path_factory.mktemp("csv")
    days = (date(2014, 1, 1) + timedelta(offset) for offset in range(0, 90, 2))
    experiment_overrides = {"None": "NA"} | {
        repr(day): f"2014-{day.month}-{day.day}" for day in days
    }
    for table, header in HEADERS.items():
        overrides = {"nan": "NaN"} | (experiment_overrides if "gma" in header else {})
        with open(
            table.path(out_dir, "csv"), "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file)
            writer.writerow(header.split(","))
            for row in pq.read_table(
                table.path(data_dir), columns=list(table.columns)
            ).to_pylist():
                writer.writerow(
                    overrides.get(repr(value), value) for value in row.values()
                )
    return str(out_dir)


def assert_output_matches_sql(spark, path: Path, job_name: str, data_dir: str) -> None:
    sql = catalog.get_equivalent_sql(catalog.jobs()[job_name])
    assert_matches_sql(spark.read.parquet(str(path)), sql, data_dir)


class TestReportRun:
    def test_rerun_from_csv_overwrites_with_identical_reports(
        self, spark, data_dir, csv_dir, tmp_path
    ):
        def read_reports() -> dict:
            return {
                path.name: sorted(exported(path)[1])
                for path in tmp_path.glob("reports/*")
            }

        # Empty CSV fields are read as null, so convert empty strings in the Parquet input to match.
        for table in (tables.JOBS, tables.BIDS, tables.CATEGORIES):
            replace_table(
                blank_to_null(table.read(spark, data_dir)), table.path(tmp_path / "in")
            )
        counts = dict(
            marketplace_report_run(spark, str(tmp_path / "in"), str(tmp_path)).collect()
        )
        expected_reports = read_reports()
        assert counts == {
            name: len(records) for name, records in expected_reports.items()
        }
        marketplace_report_run(spark, csv_dir, str(tmp_path), input_format="csv")
        assert read_reports() == expected_reports

    def test_duplicate_key_fails_before_writing_output(self, spark, tmp_path):
        append_parquet_file(tmp_path, tables.JOBS, [("u1", "j1")])
        append_parquet_file(tmp_path, tables.BIDS, [])
        append_parquet_file(
            tmp_path, tables.CATEGORIES, [("u1", "search"), ("u1", "social")]
        )
        with pytest.raises(ConstraintError, match="categories has 1 repeated"):
            marketplace_report_run(spark, str(tmp_path), str(tmp_path / "out"))
        assert not (tmp_path / "out").exists()

    # The malformed records are synthetic.
    @pytest.mark.parametrize(
        "damaged, record",
        [
            (tables.BIDS, "j,p,$9,,"),
            (tables.BIDS, "j,p,9,"),
            (tables.JOBS, "u,k,2015,,"),
            (tables.JOBS, "u,k,2015-03,,"),
            (tables.JOBS, "u,k,,2015-03-02 garbage,"),
            (tables.JOBS, 'u,k,,,"a"b'),
            (tables.CATEGORIES, "v,social,surplus"),
            (tables.CATEGORIES, ""),
        ],
    )
    def test_malformed_csv_record_fails_before_writing_output(
        self, spark, tmp_path, damaged, record
    ):
        valid_lines = {
            tables.JOBS: "u,j,,,",
            tables.BIDS: "j,p,9,,",
            tables.CATEGORIES: "u,search",
        }
        for table, valid_line in valid_lines.items():
            lines = [HEADERS[table], valid_line] + [record] * (table is damaged)
            Path(table.path(tmp_path, "csv")).write_text("\n".join(lines) + "\n")
        with pytest.raises(Exception, match=f"{damaged.name}.csv"):
            marketplace_report_run(
                spark, str(tmp_path), str(tmp_path / "out"), input_format="csv"
            )
        assert not (tmp_path / "out").exists()


def test_roas_study_from_parquet_and_csv(spark, data_dir, csv_dir, tmp_path):
    summary = roas_study_run(spark, data_dir, str(tmp_path)).collect()
    assert_rows(
        roas_study_run(spark, csv_dir, str(tmp_path), input_format="csv"), summary
    )
    panel_df = spark.read.parquet(str(tmp_path / "panel")).select(*PANEL_COLUMNS)
    assert_matches_sql(panel_df, catalog.get_equivalent_sql(experiment_panel), data_dir)
    assert_output_matches_sql(
        spark, tmp_path / "missing_cells", "panel_missing_cells", data_dir
    )
    for chart in ("spend_sales_grid", "spend_sales_correlation", "negative_sales"):
        assert_output_matches_sql(spark, tmp_path / chart, chart, data_dir)
    counts = {path.name: pq.read_table(path).num_rows for path in tmp_path.iterdir()}
    assert counts["negative_sales"] == summary[0].negative_rows
    assert counts["city_means"] >= summary[0].cities
    assert (
        counts["monthly_trend"],
        counts["weekday_effect"],
        counts["coefficients"],
    ) == (6, 7, 3)


def test_outcome_study_from_parquet_and_csv(spark, data_dir, csv_dir, tmp_path):
    summary = outcome_study_run(spark, data_dir, str(tmp_path)).collect()
    assert_rows(
        outcome_study_run(spark, csv_dir, str(tmp_path), input_format="csv"), summary
    )
    assert_output_matches_sql(
        spark, tmp_path / "numeric_summary", "describe_numeric", data_dir
    )
    assert_output_matches_sql(
        spark, tmp_path / "outcome_breakdown", "outcome_breakdown", data_dir
    )
    term_counts = {
        path.name: pq.read_table(path).num_rows for path in tmp_path.glob("*_model_*")
    }
    assert term_counts == {
        "full_model_l2": 17,
        "full_model_logit": 16,
        "reduced_model_l2": 4,
        "reduced_model_logit": 3,
    }
    scored = pq.read_table(tmp_path / "scored_holdout")
    assert scored.num_rows == summary[0].scored_rows
    assert {*tables.HOLDOUT.columns, "l2_class", "logit_class"} <= set(
        scored.column_names
    )


def test_singular_fit_fails_study_and_preserves_existing_table(spark, tmp_path):
    combinations = itertools.product(("male", "female"), "CS", (0, 1))
    passengers = [
        {
            "passenger_id": passenger_id,
            "sex": sex,
            "embarked": port,
            "survived": survived,
        }
        for passenger_id, (sex, port, survived) in enumerate(combinations)
    ]
    append_parquet_file(tmp_path, tables.TRAINING, passengers)
    append_parquet_file(tmp_path, tables.HOLDOUT, passengers)
    replace_table(spark.range(16), str(tmp_path / "out" / "full_model_logit"))
    with pytest.raises(SingularFitError, match="'pclass'"):
        outcome_study_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert pq.read_table(tmp_path / "out" / "full_model_logit").num_rows == 16
    assert pq.read_table(tmp_path / "out" / "scored_holdout").num_rows == 8
    assert not (tmp_path / "out" / "summary").exists()


def test_roas_study_with_shifted_dates(spark, data_dir, tmp_path):
    # Shifted by 43 weeks, the test period starts on 28 December and runs through January.
    shift = timedelta(weeks=43)
    for table in (tables.AD_SPEND, tables.SALES):
        shifted_df = table.read(spark, data_dir).withColumn(
            "obs_date", col("obs_date") + shift.days
        )
        replace_table(shifted_df, table.path(tmp_path))
    replace_table(
        tables.ASSIGNMENT.read(spark, data_dir), tables.ASSIGNMENT.path(tmp_path)
    )
    out_dir = tmp_path / "out"
    cutoff = DEFAULT_CUTOFF + shift
    summary_df = roas_study_run(
        spark, str(tmp_path), str(out_dir), cutoff=cutoff, month=1
    )
    assert_rows(
        summary_df.select("roas"),
        roas_estimate(spark, data_dir).select("roas").collect(),
    )
    terms = pq.read_table(out_dir / "monthly_trend")["term"].to_pylist()
    assert set(terms) == {"intercept", "december", "january"}


class TestLoaders:
    # The malformed records are synthetic.
    FILES = {
        ("jobs", "refused.csv"): [
            "header",
            "u1,j1,,,a",
            "u1,j2,2015-02-29,,b",
            "u1,j3,,",
        ],
        ("jobs", "repeats.csv"): ["header", "u2,j1,,,c"],
        ("jobs", "sound.csv"): ["header\r", 'u3,j2,,,"d, ""e"""\r'],
        ("bids", "no records.csv"): ["header"],
    }

    def test_loads_only_valid_files(self, spark, tmp_path):
        append_csv_lines(tmp_path, self.FILES)
        for _ in range(2):
            result_df = deliveries.marketplace_load(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        assert_rows(
            result_df,
            [
                ("jobs", "refused.csv", 3, 2, 3, 0),
                ("jobs", "repeats.csv", 1, 0, None, 1),
                ("jobs", "sound.csv", 1, 0, None, 1),
                ("bids", "no records.csv", 0, 0, None, 0),
            ],
        )
        expected = [("u2", "j1", None, None, "c"), ("u3", "j2", None, None, 'd, "e"')]
        assert_rows(tables.JOBS.read(spark, tmp_path / "out"), expected)
        assert tables.CATEGORIES.read_as_stored(spark, tmp_path / "out").count() == 0

    @pytest.mark.usefixtures("as_if_large")
    def test_duplicate_key_check_ignores_earlier_rejected_files(self, spark, tmp_path):
        users = ["ab", "bc", "cd", "de", "ef", "gg", "g", "ahd", "h"]
        files = {
            ("categories", str(n)): ["", *(f"{u}," for u in ids)]
            for n, ids in enumerate(users)
        }
        append_csv_lines(tmp_path, files)
        result_df = deliveries.marketplace_load(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        rejected_df = result_df.where("loaded_rows = 0")[
            "file_name", "bad_records", "first_bad_line"
        ]
        assert_rows(rejected_df, [("1", 1, 2), ("3", 1, 2), ("5", 1, 3), ("7", 2, 2)])
        assert_rows(
            tables.CATEGORIES.read(spark, tmp_path / "out").drop("channel"), "abcdefgh"
        )

    def test_delivery_check_reports_each_invalid_value(self, spark, tmp_path):
        jobs = [
            "header",
            ",j1,2015,2015-03-02 x,a",
            'u,j1,,,"a"b',
            "u,j1,,,",
            "u,j1,,,",
        ]
        bids = ["header", ',,2147483648,"2,5",', ",,-1,NaN,"]
        append_csv_lines(tmp_path, {("jobs", "j.csv"): jobs, ("bids", "b.csv"): bids})
        assert_rows(
            deliveries.marketplace_delivery_check(spark, str(tmp_path)).drop(
                "line_id", "feed"
            ),
            [
                ("user_id", "j.csv", 2, "missing_id", None),
                ("posted_date", "j.csv", 2, "bad_date", "2015"),
                ("booked_date", "j.csv", 2, "bad_date", "2015-03-02 x"),
                ("record", "j.csv", 3, "bad_shape", None),
                ("rev_cents", "b.csv", 2, "bad_number", "2147483648"),
                ("time_hours", "b.csv", 2, "bad_number", "2,5"),
            ],
        )

    def test_invalid_record_does_not_affect_other_records(self, spark, tmp_path):
        sales = [
            "sales,date,gma",
            "5,2014-3-2,1",
            "1e999,2014-03,2",
            "NA,2014-03-02",
            "1,,3,4",
        ]
        spend = ['"gma,date', "1,2014-03-02"]
        append_csv_lines(
            tmp_path, {("gma_sales", "s.csv"): sales, ("ad_spend", "a.csv"): spend}
        )
        out_dir, day = tmp_path / "out", date(2014, 3, 2)
        result_df = deliveries.experiment_load(spark, str(tmp_path), str(out_dir))
        assert_rows(
            result_df.drop("feed", "ad_clicks", "cost_clicks"),
            [
                (1, 1, day, 5.0, 0, False),
                (2, 2, None, None, 2, False),
                (3, None, day, None, 0, False),
                (4, None, None, None, 0, True),
                (6, None, None, None, 0, True),
            ],
        )
        assert_rows(tables.SALES.read(spark, out_dir), [(1, day, 5.0), (2, None, None)])
        assert_rows(
            spark.read.parquet(str(out_dir / "doubtful_records")).drop("feed"),
            [
                ("s.csv", 3, sales[2], "unreadable_value"),
                ("s.csv", 4, sales[3], "missing_city"),
                ("s.csv", 5, sales[4], "malformed"),
                ("a.csv", 2, spend[1], "malformed"),
            ],
        )

    def test_quarantine_records_source_location_and_reason(self, spark, tmp_path):
        append_csv_lines(tmp_path, self.FILES)
        for _ in range(2):
            deliveries.jobs_csv_quarantine(spark, str(tmp_path), str(tmp_path / "out"))
        assert_rows(
            tables.JOBS.read(spark, tmp_path / "out").select("area"),
            [("a",), ('d, "e"',)],
        )
        assert_rows(
            spark.read.parquet(str(tmp_path / "out" / "jobs_quarantine")),
            [
                ("refused.csv", 3, "u1,j2,2015-02-29,,b", "bad_date"),
                ("refused.csv", 4, "u1,j3,,", "bad_shape"),
                ("repeats.csv", 2, "u2,j1,,,c", "repeated_key"),
            ],
        )

    def test_single_incompatible_value_widens_inferred_type(self, spark, tmp_path):
        lines = [
            '"Ad.Id",n,n,',
            "1,2,3,NA",
            "2,9223372036854775808,x,",
            "NaN,NA,,NaN",
            "too,short",
        ]
        append_csv_lines(tmp_path, {("ad_spend", "a.csv"): lines})
        deliveries.csv_infer_schema(spark, str(tmp_path), str(tmp_path / "out"))
        stored_df = spark.read.parquet(str(tmp_path / "out" / "inferred" / "ad_spend"))
        expected_types = {
            "ad_id": "bigint",
            "n": "double",
            "n_3": "string",
            "_4": "string",
        }
        assert dict(stored_df.dtypes) == expected_types
        assert_rows(
            stored_df, [(1, 2.0, "3", None), (2, 2.0**63, "x", None), (None,) * 4]
        )


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    rng = random.Random(2)
    doubles = filter(
        isfinite, (struct.unpack("d", rng.randbytes(8))[0] for _ in range(3_000))
    )
    rows = [
        {"passenger_id": passenger_id, "fare": fare}
        | {
            column: "".join(rng.choices('a", \\\n\r\t#\0é﻿', k=rng.randint(1, 6)))
            for column in ("name", "embarked")
        }
        for passenger_id, fare in enumerate(doubles)
    ]
    append_parquet_file(tmp_path, tables.HOLDOUT, rows)
    result_df = deliveries.csv_round_trip(spark, str(tmp_path)).select(*rows[0])
    assert [row.asDict() for row in sorted(result_df.collect())] == rows


def test_partitioned_tables_have_one_directory_per_value(spark, awkward_dir, tmp_path):
    calendar_features(spark, awkward_dir, str(tmp_path))
    job_facts(spark, awkward_dir, str(tmp_path))
    partition_dirs = {path.name for path in tmp_path.glob("*/*=*")}
    assert {"arm=control", "arm=test", "posted_month=2015-01-01"} <= partition_dirs
    assert "posted_month=__HIVE_DEFAULT_PARTITION__" in partition_dirs


@pytest.mark.parametrize("write", [replace_table, write_csv])
def test_non_spark_files_are_not_overwritten(spark, tmp_path, write):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(TallyhouseError, match="not Spark output"):
            write(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_output_cannot_overwrite_input(spark, awkward_dir, tmp_path):
    row_count = deliveries.csv_round_trip(spark, awkward_dir, str(tmp_path)).count()
    with pytest.raises(TallyhouseError, match="holds the input"):
        deliveries.csv_round_trip(spark, str(tmp_path), f"file:{tmp_path}/")
    assert tables.HOLDOUT.read(spark, str(tmp_path)).count() == row_count
    with pytest.raises(TallyhouseError, match="holds the input"):
        marketplace_report_run(spark, f"{tmp_path}/working_tables/", str(tmp_path))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {}
    session = SimpleNamespace(conf=conf, sparkContext=spark_context)
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        shared_dir(session)
    conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert shared_dir(session) == "hdfs:///shared"


class TestInputs:
    @pytest.mark.parametrize(
        "name", ["bid_histogram", "pre_post_means", "outcome_breakdown"]
    )
    def test_job_autodetects_csv_input(self, spark, data_dir, csv_dir, name):
        job = catalog.jobs()[name]
        assert_matches_sql(
            job(spark, csv_dir), catalog.get_equivalent_sql(job), data_dir
        )

    @pytest.mark.parametrize("channel", ['a ""b"",', "a\nb"])
    def test_large_csv_is_partitioned_even_with_multiline_records(
        self, spark, tmp_path, channel
    ):
        records = (f'{user_id:0200},"{channel}"\r\n' for user_id in range(50_000))
        (tmp_path / "categories.csv").write_text(
            "uID,uCat\r\n" + "".join(records), newline=""
        )
        df = tables.CATEGORIES.read(spark, str(tmp_path))
        assert_rows(
            df.groupBy("channel").count(), [(channel.replace('""', '"'), 50_000)]
        )
        assert df.groupBy(spark_partition_id()).agg(F.max("user_id")).count() > 1

    def test_error_names_missing_table(self, spark, tmp_path):
        with pytest.raises(InputError, match="neither bids.parquet nor bids.csv"):
            tables.BIDS.read(spark, str(tmp_path))
        with pytest.raises(InputError, match="no bids.parquet"):
            tables.BIDS.stream(spark, str(tmp_path))

    def test_error_names_missing_column(self, spark, tmp_path):
        (tmp_path / "gma_sales.csv").write_text("gma,date\n1,2014-01-01\n")
        with pytest.raises(InputError, match="no column for sales"):
            tables.SALES.read(spark, str(tmp_path))


def test_temporary_table_cleanup_is_scoped_to_block_and_its_threads(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_table_dir(materialize(spark.range(1)))
    with temporary_tables(spark):
        (inner_dir,) = run_concurrently(
            spark, lambda: get_table_dir(materialize(spark.range(1)))
        )
        assert inner_dir.exists()
    assert outer_dir.exists()
    assert not inner_dir.exists()


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_options_are_passed_to_job(self, data_dir, tmp_path, capsys):
        out_dir = str(tmp_path / "means")
        cli.main(
            ["pre_post_means", data_dir, "--cutoff", "2030-01-01", "--save-as", out_dir]
        )
        assert "sales_pre" in capsys.readouterr().out
        assert set(pq.read_table(out_dir)["test_rows"].to_pylist()) == {0}

    def test_save_as_rejects_existing_path(self, data_dir, tmp_path):
        with pytest.raises(SystemExit, match="exists already"):
            cli.main(["pre_post_means", data_dir, "--save-as", str(tmp_path)])

    def test_sql_command_resolves_tables_by_name(self, awkward_dir, capsys):
        query = "WITH listed AS (SELECT * FROM jobs) SELECT count(*) AS n FROM listed"
        cli.main(["sql", awkward_dir, query])
        assert "|300|" in capsys.readouterr().out

    def test_help_lists_every_job(self, capsys):
        with pytest.raises(SystemExit):
            cli.main(["--help"])
        assert set(catalog.jobs()) <= set(capsys.readouterr().out.split())

    def test_job_error_exits_with_one_line_message(self, empty_dir):
        with pytest.raises(SystemExit, match="roas_coefficients: singular fit"):
            cli.main(["roas_coefficients", empty_dir])
