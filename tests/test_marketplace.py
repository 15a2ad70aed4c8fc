"""Tests for the recurring report exports (against hand-computed output) and propensity model."""

from datetime import date

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.marketplace import propensity, queries
from tallyhouse.sources.tables import BIDS, CATEGORIES, JOBS, read_all
from tests.brute_force import log_loss, roc_auc, table
from tests.support import assert_rows, append_parquet_file, exported, create_df

JOB_ROWS = [
    ("ann", "j1", date(2014, 12, 1), date(2014, 12, 6), "Moving"),
    ("ann", "j2", date(2015, 1, 1), date(2015, 1, 7), "Moving"),
    ("ann", "j3", date(2015, 2, 1), None, "Moving"),
    ("bo", "j4", date(2013, 12, 9), date(2013, 12, 8), 'Signs, 24"\nand up'),
    ("bo", "j5", None, date(2013, 12, 8), None),
    ("cy", "j6", date(2014, 12, 3), None, "Total"),
]
BID_ROWS = [
    {"job_id": job, "provider_id": provider, "rev_cents": cents}
    for job, provider, cents in [
        ("j1", "p1", 100),
        ("j1", None, 101),
        ("j2", "p1", 2_000_000_000),
        ("j2", "p1", 2_000_000_000),
        ("j3", "p2", None),
        ("j9", "p2", -50),
        (None, "p3", 500),
    ]
]
TOTAL_LABEL = " " * 19 + "Total"

EXPECTED_EXPORTS = {
    "monthly_activity": [
        ["Month", "Jobs Posted", "Jobs Booked"],
        ["January", "1", "1"],
        ["December", "3", "3"],
        ["Total", "4", "4"],
    ],
    "new_vs_repeat": [
        ["Month", "New customers", "Repeat customers"],
        ["January", "1", ""],
        ["December", "1", "1"],
    ],
    "cohort_conversion": [
        ["Month", "Posted", "Booked", "% Booked", "Booked (5-day)", "% Booked (5-day)"],
        [" December", "   3", "   2", " 66.67 %", "       2", "     66.67 %"],
    ],
    "booking_rate_by_area": [
        ["Job Area", "Posted Jobs", "Booked Jobs", "Booking Rate"],
        ['Signs, 24"\nand up', "      1", "      1", "  100.00 %"],
        ["Moving", "      3", "      2", "   66.67 %"],
        ["Total", "      1", "       ", "          "],
        ["", "      1", "       ", "          "],
        [TOTAL_LABEL, "      6", "      3", "   50.00 %"],
    ],
    "booking_rate_by_channel": [
        ["User Category", "Posted Jobs", "Booked Jobs", "Booking Rate"],
        ["search", "      3", "      2", "   66.67 %"],
        ["", "      2", "       ", "          "],
        [TOTAL_LABEL, "      5", "      2", "   40.00 %"],
    ],
    "single_booking_users": [["Users booking only 1 job"], ["            2"]],
    "bid_stats": [
        ["Job ID", "Num bids", "Avg. Payment"],
        ["j3", "1", "          "],
        ["j2", "2", "$20000000.00"],
        ["", "0", "     $5.00"],
        ["j1", "2", "     $1.01"],
        ["j9", "1", "    $-0.50"],
    ],
    "top_bids": [
        ["Job ID", "Max Bid", "Provider ID"],
        ["j1", "     $1.01", ""],
        ["j2", "$20000000.00", "p1"],
        ["j2", "$20000000.00", "p1"],
        ["j9", "    $-0.50", "p2"],
    ],
    "bid_histogram": [
        ["Bid bin number", "Num. Jobs"],
        ["  0 bid(s)", "    0"],
        ["  1 bid(s)", "    2"],
        ["  2 bid(s)", "    2"],
    ],
}


@pytest.mark.parametrize("name", EXPECTED_EXPORTS)
def test_export_matches_expected_text(spark, tmp_path, name):
    append_parquet_file(tmp_path, JOBS, JOB_ROWS)
    append_parquet_file(tmp_path, BIDS, BID_ROWS)
    append_parquet_file(
        tmp_path, CATEGORIES, [("ann", "search"), ("bo", None), ("dee", "social")]
    )
    getattr(queries, name)(spark, str(tmp_path), str(tmp_path / "out"))
    header, records = exported(tmp_path / "out" / name)
    assert [header, *records] == EXPECTED_EXPORTS[name]


@pytest.mark.usefixtures("as_if_large")
def test_multi_file_export_preserves_global_order_on_rerun(spark, data_dir, tmp_path):
    queries.bid_report_export(spark, data_dir, str(tmp_path))
    rows = (
        queries.bid_report_export(spark, data_dir, str(tmp_path))
        .orderBy("row_no")
        .collect()
    )
    (export_dir,) = tmp_path.iterdir()
    assert len(list(export_dir.glob("part-*.csv"))) > 1
    assert exported(export_dir)[1] == [
        [job or "", str(bids), mean] for job, bids, mean, _ in rows
    ]


@pytest.mark.usefixtures("as_if_large")
def test_multi_file_top_bids_export_is_sorted_by_job_id(spark, awkward_dir, tmp_path):
    rows = queries.top_bids(spark, awkward_dir, str(tmp_path)).collect()
    assert len(list(tmp_path.glob("top_bids/part-*.csv"))) > 1
    _, records = exported(tmp_path / "top_bids")
    assert [job for job, *_ in records] == sorted(row.job_id for row in rows)


def test_booking_rate_by_age_excludes_right_censored_jobs(spark, tmp_path):
    old = date(2015, 1, 1)
    recent = date(2015, 1, 10)
    booked = date(2015, 1, 11)
    append_parquet_file(
        tmp_path,
        JOBS,
        [("u", "j1", old, booked), ("u", "j2", old), ("u", "j3", recent)],
    )
    assert_rows(
        queries.booking_chance_by_age(spark, str(tmp_path)), [(None, 10, 2, 1, 0.5)]
    )


def test_approx_customer_counts_are_within_tolerance_at_every_grain(spark, any_dir):
    exact = table(
        any_dir,
        """SELECT ['month_channel', 'month', 'channel', 'total'][grouping(month, channel) + 1],
                  month, channel, count(*), count(DISTINCT user_id)
           FROM (SELECT *, date_trunc('month', posted_date)::DATE AS month FROM jobs)
           JOIN categories USING (user_id)
           WHERE posted_date IS NOT NULL GROUP BY CUBE (month, channel)""",
    )
    estimates = queries.approx_active_customers(spark, any_dir).collect()
    actual = {row[:4]: row.customers for row in estimates}
    assert actual == {
        tuple(row[:4]): pytest.approx(row[4], rel=0.03, abs=1) for row in exact.values
    }


class TestPropensity:
    def test_outperforms_base_rate_and_bid_count_baselines_on_holdout(
        self, spark, data_dir
    ):
        scored = queries.booking_propensity(spark, data_dir).toPandas()
        facts = table(data_dir, "FROM {{job_facts}} WHERE posted_date IS NOT NULL")
        is_holdout = facts.posted_date >= propensity.SCORING_START
        holdout = facts[is_holdout].astype({"is_booked": int})[
            ["job_id", "num_bids", "is_booked"]
        ]
        assert_rows(scored.drop(columns="probability").values, holdout.values)
        base_rate = facts.is_booked[~is_holdout].mean()
        assert log_loss(scored.booked, scored.probability) < log_loss(
            scored.booked, base_rate
        )
        assert roc_auc(scored.booked, scored.probability) > roc_auc(
            scored.booked, scored.num_bids
        )

    @pytest.mark.usefixtures("as_if_large")
    def test_no_label_leakage_from_scored_jobs(self, spark, awkward_dir):
        jobs_df, *other_dfs = read_all(spark, awkward_dir, JOBS, BIDS, CATEGORIES)
        is_training = col("posted_date") < propensity.SCORING_START
        masked_df = jobs_df.withColumn(
            "booked_date", when(is_training, col("booked_date"))
        )
        original_scores, masked_scores = (
            propensity.booking_propensity(df, *other_dfs)
            .select("job_id", "probability")
            .collect()
            for df in (jobs_df, masked_df)
        )
        assert_rows(original_scores, masked_scores)
        assert all(0 < row.probability < 1 for row in original_scores)

    def test_probability_is_one_half_without_training_data(self, spark):
        jobs_df = create_df(spark, JOBS, [("ann", "j1", date(2015, 6, 1), None, None)])
        bids_df = create_df(spark, BIDS, [])
        categories_df = create_df(spark, CATEGORIES, [])
        actual_df = propensity.booking_propensity(jobs_df, bids_df, categories_df)
        assert_rows(actual_df, [("j1", 0, 0, 0.5)])
