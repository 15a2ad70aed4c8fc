"""Test that physical plans limit scans and shuffles, prune columns and avoid quadratic work."""

import re
from collections.abc import Iterator

import pytest

from tallyhouse import catalog
from tallyhouse.experiment import DEFAULT_CUTOFF, panel, roas
from tallyhouse.marketplace import activity, bids, customers
from tallyhouse.operators import joins, quantiles, skew
from tallyhouse.outcome import features
from tallyhouse.sources.tables import (
    AD_SPEND,
    ASSIGNMENT,
    BIDS,
    JOBS,
    SALES,
    TRAINING,
    read_all,
)
from tests.support import get_physical_plan, with_settings

SHUFFLE_PATTERN = re.compile(r"\bExchange (?:hash|range)partitioning")


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan \w+ \[(.*?)]", plan)
    ]


@pytest.fixture
def plans(spark, monkeypatch) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or collected during the test."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield captured_plans


@pytest.mark.parametrize(
    "compute, table, columns, shuffles",
    [
        (activity.conversion_by_month_of_year, JOBS, {"posted_date", "booked_date"}, 1),
        (
            customers.new_and_repeat_by_month_of_year,
            JOBS,
            {"user_id", "booked_date"},
            2,
        ),
        (customers.count_single_day_bookings, JOBS, {"user_id", "booked_date"}, 1),
        (
            lambda df: bids.payments_by_job(bids.job_totals(df)),
            BIDS,
            {"job_id", "rev_cents"},
            2,
        ),
        (lambda df: bids.histogram(bids.job_totals(df)), BIDS, {"job_id"}, 3),
        (
            features.reduced_design,
            TRAINING,
            {"passenger_id", "survived", "sex", "embarked"},
            0,
        ),
    ],
)
def test_single_pruned_scan_and_shuffle_count(
    spark, data_dir, compute, table, columns, shuffles
):
    plan = get_physical_plan(compute(table.read(spark, data_dir)))
    assert get_scanned_columns(plan) == [columns]
    assert len(SHUFFLE_PATTERN.findall(plan)) == shuffles


@pytest.mark.parametrize(
    "job, condition",
    [
        ("city_trend_fits", "LessThan(obs_date,2014-03-02)"),
        ("negative_sales", "LessThan(sales,0.0)"),
        ("parse_sales_dates", "EqualTo(feed,gma_sales)"),
    ],
)
def test_predicates_are_pushed_down(spark, data_dir, plans, job, condition):
    catalog.jobs()[job](spark, data_dir).collect()
    assert condition in plans[0]


def test_city_means_do_not_join_spend_and_sales(spark, data_dir):
    daily_df = panel.city_days(*read_all(spark, data_dir, AD_SPEND, SALES))
    assert "Join" not in get_physical_plan(
        roas.city_means(panel.dated_pairs(daily_df), DEFAULT_CUTOFF)
    )


def test_highest_bids_applies_window_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(bids.highest_bids(BIDS.read(spark, data_dir)))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_job_history_uses_single_window_without_skew(spark, data_dir):
    plan = get_physical_plan(catalog.jobs()["job_history"](spark, data_dir))
    assert re.findall(r"Window |Join|ExistingRDD", plan) == ["Window "]


@pytest.mark.parametrize(
    "job, scans",
    [
        ("roas_study_run", {"panel": 5}),
        # Bids are scanned once each for aggregation, hot job key detection and ranking.
        ("marketplace_report_run", {"working_tables/bids.parquet": 3, "reports": 0}),
    ],
)
def test_run_limits_scans_of_its_own_output(
    spark, data_dir, tmp_path, plans, job, scans
):
    catalog.jobs()[job](spark, data_dir, str(tmp_path))
    assert {name: "".join(plans).count(f"{tmp_path}/{name}") for name in scans} == scans


class TestLargeInputs:
    @pytest.fixture(autouse=True)
    def only_summaries_are_small(self, spark):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
        yield
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    def test_full_join_to_small_table_avoids_shuffle(self, spark, data_dir):
        joined_df = joins.join_natural(read_all(spark, data_dir, ASSIGNMENT, SALES))
        assert not SHUFFLE_PATTERN.search(get_physical_plan(joined_df))

    def test_exact_quantiles_sort_only_candidate_rows(self, spark, data_dir):
        sales_df = SALES.read(spark, data_dir)
        plan = get_physical_plan(
            quantiles.exact_quantiles(sales_df, [], "sales", quantiles.QUARTILES)
        )
        assert (
            plan.index("Window")
            < plan.index("BroadcastHashJoin")
            < plan.index("FileScan")
        )

    @pytest.mark.parametrize(
        "table_rows, strategy",
        [
            (100, "BroadcastHashJoin"),
            (4_000, "ShuffledHashJoin"),
            (10**6, "SortMergeJoin"),
        ],
    )
    def test_lookup_join_strategy_depends_on_table_size(
        self, spark, monkeypatch, table_rows, strategy
    ):
        monkeypatch.setattr(skew, "MIN_ROWS_PER_SLICE", 5)
        skewed_df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS id")
        joined_df = joins.join_lookup(
            skewed_df, spark.range(table_rows), ["id"], "left_anti"
        )
        assert strategy in get_physical_plan(joined_df)
        assert joined_df.count() == sum(
            key % 3 > 0 for key in range(table_rows, 30_000)
        )
