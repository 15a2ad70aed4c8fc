"""Chained joins profile their keys once, and unmatched rows are filtered before the shuffle."""

import random
from datetime import date
from functools import reduce

import pytest
from pyspark.sql.functions import expr, xxhash64

from tallyhouse.experiment.audit import negative_rows
from tallyhouse.operators import join_sides, joins, key_filter, skew
from tallyhouse.sources.tables import ASSIGNMENT
from tests.support import (
    NO_BROADCASTS,
    assert_rows,
    create_df,
    largest_partition_share,
    with_settings,
)


@pytest.fixture
def looks(monkeypatch) -> list:
    """Spy on profile_keys, recording one entry per key profiling job."""
    calls = []

    def spy_profile_keys(columns):
        calls.append(columns)
        return skew.profile_keys(columns)

    monkeypatch.setattr(join_sides, "profile_keys", spy_profile_keys)
    return calls


def feed(spark, value_col: str, seed: int):
    rng = random.Random(seed)
    cities = [0, 0, 0, 1, 2, 3, 4 + seed, None]
    days = [1, 1, 2, 3, None]
    rows = [(rng.choice(cities), rng.choice(days), rng.randrange(3)) for _ in range(60)]
    return create_df(spark, f"city bigint, day int, {value_col} int", rows)


def merge_sequentially(dfs):
    def join_pair(right, left):
        join_keys = [name for name in left.columns if name in right.columns]
        return joins.join_null_safe(left, right, join_keys, "full")

    return reduce(join_pair, reversed(dfs)).collect()


class TestChains:
    @pytest.mark.parametrize("is_large", [False, True])
    @pytest.mark.parametrize("arms_of_city_0, expected_looks", [(1, 1), (3, 2)])
    def test_reprofiles_keys_only_after_join_fan_out(
        self, request, spark, looks, is_large, arms_of_city_0, expected_looks
    ):
        if is_large:
            request.getfixturevalue("as_if_large")
        arms = [(0, arm) for arm in range(arms_of_city_0)] + [(1, 1), (9, 0), (None, 1)]
        assignment_df = create_df(spark, "city int, arm int", arms)
        dfs = [feed(spark, "cost", 1), assignment_df, feed(spark, "sales", 2)]
        assert_rows(joins.join_natural(dfs), merge_sequentially(dfs))
        assert len(looks) == expected_looks

    def test_second_join_balances_skew_introduced_by_first_join(self, spark):
        def make_df(num_rows: int, *columns: str):
            return spark.range(0, num_rows, 1, 1).selectExpr(
                "int(id < 0) AS city", *columns
            )

        day = "int(id < 0) AS day"
        dfs = [
            make_df(100, day, "id AS a"),
            make_df(100, "id AS b"),
            make_df(100, day, "id AS c"),
        ]
        assert largest_partition_share(joins.join_natural(dfs)) < 0.5

    def test_profile_counts_rows_and_bounds_max_key_frequency(self, spark):
        df = spark.range(5_000).selectExpr("IF(id < 40, 0, id) AS key")
        columns = [
            skew.KeyColumn(df, xxhash64("key"), is_exact) for is_exact in (True, False)
        ]
        exact, approximate = skew.profile_keys(columns)
        assert exact.total == approximate.total == 5_000
        assert 40 == exact.most_per_key <= approximate.most_per_key < 80
        assert (exact.signs == approximate.signs).all()


class TestKeyFilter:
    @pytest.mark.parametrize(
        "words, most_strangers", [(2**22, 0.02), (64, 0.3), (8, 1)]
    )
    def test_no_false_negatives_at_any_saturation(
        self, spark, monkeypatch, words, most_strangers
    ):
        monkeypatch.setattr(key_filter, "MAX_WORDS", words)
        df = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
        has_match = "coalesce(key, 0) % 50 = 0"
        filtered_df = key_filter.apply_bloom_filter(
            df, df.where(has_match), xxhash64("key"), 1_000
        )
        counts = dict(filtered_df.groupBy(expr(has_match)).count().collect())
        assert counts[True] == 1_000
        assert counts[False] <= most_strangers * 49_000

    def test_negative_sales_audit_filters_most_spend_before_shuffle(
        self, spark, monkeypatch
    ):
        daily_df = spark.range(30_000).selectExpr(
            "id",
            "id DIV 3 AS gma",
            "DATE '2014-03-01' + nullif(int(id % 3), 0) AS obs_date",
        )
        spend_df = (
            daily_df.withColumn("cost_clicks", expr("double(id)"))
            .where("id > 0")
            .drop("id")
        )
        sales_df = daily_df.withColumn("sales", expr("IF(id % 100 = 0, -1D, 1D)")).drop(
            "id"
        )
        shuffled_row_counts = []
        original_join = joins._join_spread

        def count_and_join(left, right, *args):
            shuffled_row_counts.append(right.count())
            return original_join(left, right, *args)

        monkeypatch.setattr(joins, "_join_spread", count_and_join)
        with with_settings(spark, NO_BROADCASTS):
            actual = negative_rows(
                spend_df, create_df(spark, ASSIGNMENT, []), sales_df
            ).collect()
        dates = [None, date(2014, 3, 2), date(2014, 3, 3)]
        negative_sale_ids = range(0, 30_000, 100)
        assert_rows(
            actual,
            [
                (n // 3, dates[n % 3], None, float(n) or None, -1.0)
                for n in negative_sale_ids
            ],
        )
        assert shuffled_row_counts[0] < 0.03 * 30_000
