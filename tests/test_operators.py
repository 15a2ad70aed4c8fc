"""Skew-safe operators return the same results as the native joins and windows they replace."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lead,
    percentile,
    size,
    struct,
)

from tallyhouse.errors import ConstraintError
from tallyhouse.operators import (
    constraints,
    frequent,
    joins,
    quantiles,
    ranking,
    siblings,
    skew,
)
from tallyhouse.sources.workspace import materialize
from tests.support import assert_rows, create_df, largest_partition_share

pytestmark = pytest.mark.usefixtures("as_if_large")

# Enough single-row keys that any hot key shares its hash bucket with some of them.
SINGLETON_KEY_COUNTS = {f"k{i}": 1 for i in range(4_000)}


def make_keyed_df(spark, value_col: str, key_counts: dict):
    """Build a randomly ordered DataFrame with the given row count per key and many duplicates."""
    rows = [(key, i % 3) for key, count in key_counts.items() for i in range(count)]
    random.Random(0).shuffle(rows)
    return create_df(spark, f"key string, {value_col} int", rows)


@pytest.fixture
def one_key(spark):
    """Return a DataFrame with 32 partitions in which every row has the same key."""
    return spark.range(0, 6_400, 1, 32).selectExpr("int(id < 0) AS key", "id AS value")


@pytest.fixture
def scores(spark):
    rng = random.Random(1)
    key_counts = {"hot": 400, "tied": 60, "cold": 4, "single": 1, None: 30}
    rows = [
        (key, 7 if key == "tied" else rng.choice([None, *range(-40, 40)]))
        for key, count in key_counts.items()
        for _ in range(count)
    ]
    return create_df(spark, "key string, value int", rows)


class TestHotKeys:
    def test_salts_only_hot_keys_and_salt_count_grows_with_frequency(self, spark):
        df = make_keyed_df(
            spark, "x", {"hot": 3_000, None: 1_000, **SINGLETON_KEY_COUNTS}
        )
        hot_keys = skew.find_hot_keys(df, ["key"])
        salt_counts = dict(df.select("key", size(hot_keys.all_slices())).collect())
        assert salt_counts["hot"] > salt_counts[None] > 1
        assert (
            sum(count > 1 for count in salt_counts.values())
            < len(SINGLETON_KEY_COUNTS) / 100
        )

    def test_salts_both_sides_for_infrequent_key_with_high_fan_out(self, spark):
        left = make_keyed_df(spark, "x", {"repeated": 30, **SINGLETON_KEY_COUNTS})
        right = make_keyed_df(spark, "y", {"repeated": 60, **SINGLETON_KEY_COUNTS})
        assert not skew.find_hot_keys(right, ["key"])
        salt_counts = (
            side.slice_count() for side in skew.find_join_skew(left, right, ["key"])
        )
        left_salts, right_salts = (
            right.where("key = 'repeated'").select(*salt_counts).first()
        )
        assert 1 < left_salts <= right_salts


class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_matches_native_join(self, spark, how):
        df = make_keyed_df(spark, "x", {"hot": 90, None: 40, "unlisted": 30, "cold": 2})
        lookup_df = make_keyed_df(
            spark, "y", {"hot": 1, None: 1, "cold": 1, "unused": 1}
        )
        assert_rows(
            joins.join_lookup(df, lookup_df, ["key"], how),
            df.join(lookup_df, "key", how).collect(),
        )

    def test_lookup_with_int_and_bigint_join_keys(self, spark, one_key):
        lookup_df = create_df(
            spark, "key bigint, label string", [(0, "hot"), (2**40, "wide")]
        )
        assert joins.join_lookup(one_key, lookup_df, ["key"], "inner").count() == 6_400

    @pytest.mark.parametrize("how", ["inner", "left", "full"])
    @pytest.mark.parametrize("bystanders", [0, 3_000])
    def test_join_with_duplicate_keys(self, spark, how, bystanders):
        scale = 1 + bystanders // 300
        singletons = list(SINGLETON_KEY_COUNTS.items())[:bystanders]
        left = {
            "a": 60 * scale,
            "b": 2,
            None: 9,
            "left only": 30 * scale,
            "c": 1,
            "d": 1,
        }
        right = {
            "a": 2,
            "b": 50 * scale,
            None: 9,
            "right only": 30 * scale,
            "c": 1,
            "e": 1,
        }
        self.assert_joins_plainly(
            make_keyed_df(spark, "x", left | dict(singletons[::2])),
            make_keyed_df(spark, "y", right | dict(singletons[::3])),
            how,
        )

    @pytest.mark.parametrize("how", ["inner", "left", "full"])
    def test_join_with_one_side_below_broadcast_threshold(self, spark, how):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
        large_df = make_keyed_df(spark, "x", {"a": 300, None: 9, "large only": 2})
        small_df = make_keyed_df(spark, "y", {"a": 2, None: 2, "small only": 2})
        self.assert_joins_plainly(large_df, small_df, how)
        self.assert_joins_plainly(small_df, large_df, how)

    @staticmethod
    def assert_joins_plainly(left, right, how):
        joined_df = left.join(right, left.key.eqNullSafe(right.key), how)
        expected = joined_df.select(
            coalesce(left.key, right.key), left[1], right[1]
        ).collect()
        assert_rows(joins.join_many_to_many(left, right, ["key"], how), expected)

    def test_fan_out_from_single_input_file_is_balanced_across_partitions(self, spark):
        df = materialize(spark.range(0, 200, 1, 1).selectExpr("id < 0 AS key", "id"))
        joined_df = joins.join_many_to_many(
            df, df.toDF("key", "other"), ["key"], "inner"
        )
        assert largest_partition_share(joined_df) < 0.35

    def test_hot_key_is_balanced_across_partitions(self, spark, one_key):
        lookup_df = create_df(spark, "key int, label string", [(0, "hot")])
        assert largest_partition_share(one_key.join(lookup_df, "key")) == 1
        assert (
            largest_partition_share(joins.join_lookup(one_key, lookup_df, ["key"]))
            < 0.35
        )
        assert (
            largest_partition_share(
                joins.join_many_to_many(lookup_df, one_key, ["key"], "full")
            )
            < 0.35
        )

    def test_natural_join_raises_without_common_columns(self, spark):
        with pytest.raises(ValueError, match="share no column"):
            joins.join_natural([spark.range(1).toDF("a"), spark.range(1).toDF("b")])


class TestRanking:
    def test_rows_are_numbered_across_partitions(self, one_key):
        numbered_df = ranking.number_rows(one_key, [desc("value")])
        assert [(row.row_no, row.value) for row in numbered_df.collect()] == [
            (row_no, 6_400 - row_no) for row_no in range(1, 6_401)
        ]
        assert largest_partition_share(numbered_df) < 0.35

    def test_salted_sort_balances_ties_across_partitions(self, one_key):
        assert (
            largest_partition_share(
                ranking.sort_with_salt(one_key, ["key"]).checkpoint()
            )
            < 0.35
        )

    def test_rank_in_group_matches_window_rank(self, scores):
        window = Window.partitionBy("key")
        expected_df = scores.dropna().select(
            "*",
            F.rank().over(window.orderBy(desc("value"))),
            F.count("*").over(window),
            F.max("value").over(window),
        )
        assert_rows(
            ranking.rank_in_group(scores, ["key"], "value"), expected_df.collect()
        )

    def test_rank_in_group_balances_large_group_across_partitions(self, one_key):
        assert (
            largest_partition_share(ranking.rank_in_group(one_key, ["key"], "value"))
            < 0.5
        )

    def test_top_per_group_matches_window_rank(self, scores):
        rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
        expected_df = (
            scores.dropna().withColumn("rank", rank).where("rank = 1").drop("rank")
        )
        assert_rows(
            ranking.top_per_group(scores, ["key"], "value"), expected_df.collect()
        )

    def test_top_per_group_balances_ties_across_partitions(self, one_key):
        tied_df = one_key.withColumn("value", col("value") < 0)
        assert (
            largest_partition_share(ranking.top_per_group(tied_df, ["key"], "value"))
            < 0.35
        )

    @pytest.mark.parametrize("offset", [1, -1])
    def test_with_neighbor_matches_lead_and_lag(self, spark, offset):
        df = spark.range(600).selectExpr("IF(id % 3 = 0, 0, id % 100) AS key", "id")
        neighbor = lead(struct("key", "id"), offset)
        expected_df = df.select(
            "*", neighbor.over(Window.partitionBy("key").orderBy("id"))
        )
        assert_rows(
            siblings.with_neighbor(df, "key", ["id"], offset), expected_df.collect()
        )


class TestQuantiles:
    SHARES = {"low": 0, "tenth": 0.1, "median": 0.5, "odd": 0.777, "high": 1}

    def test_matches_native_percentile_per_group(self, scores):
        percentiles = (
            percentile("value", probability) for probability in self.SHARES.values()
        )
        expected_df = (
            scores.dropna(subset="value").groupBy("key").agg(F.count("*"), *percentiles)
        )
        actual_df = quantiles.exact_quantiles(scores, ["key"], "value", self.SHARES)
        assert_rows(actual_df, expected_df.collect())

    def test_quartiles_are_interpolated(self, spark):
        actual_df = quantiles.exact_quantiles(
            spark.range(1, 5), [], "id", quantiles.QUARTILES
        )
        assert actual_df.collect() == [(4, 1.75, 2.5, 3.25)]

    def test_exact_for_floating_point_binning_edge_cases(self, spark):
        steps = np.arange(1_001)
        samples = {
            "adjacent doubles": 1 + steps * 2.0**-52,
            "ever closer to one": 1 + 2.0 ** -(steps % 53) + steps * 2.0**-52,
            "all magnitudes": (-1.0) ** steps * 10.0 ** (steps * 0.6 - 320),
            "around zero": np.resize([-5e-324, -0.0, 0.0, 5e-324], len(steps)),
            "infinite ends": np.array([-np.inf, *steps[1:-1], np.inf]),
        }
        rows = [
            (name, value)
            for name, values in samples.items()
            for value in values.tolist()
        ]
        actual_df = quantiles.exact_quantiles(
            create_df(spark, "key string, value double", rows),
            ["key"],
            "value",
            quantiles.QUARTILES,
        )
        assert {row.key: list(row[2:]) for row in actual_df.collect()} == {
            name: np.sort(values)[[250, 500, 750]].tolist()
            for name, values in samples.items()
        }


def test_sibling_operators_match_equivalent_self_joins(spark):
    values = {
        "hot": [1, 2, None] * 20,
        "alike": [5, 5, None],
        "blank": [None],
        None: [1, 2],
    }
    df = create_df(
        spark, "key string, x int", [(key, x) for key in values for x in values[key]]
    )

    def self_join(condition: str, how: str) -> list:
        on = expr(f"key = other AND {condition}")
        return df.join(df.toDF("other", "y"), on, how).collect()

    later_df, first_df = siblings.split_by_earlier_period(df, "key", "x")
    assert_rows(later_df, self_join("x > y", "left_semi"))
    assert_rows(first_df, self_join("x > y", "left_anti"))
    assert_rows(
        siblings.drop_conflicting_rows(df, "key", "x"), self_join("x != y", "left_anti")
    )


def test_finds_frequent_values_followed_by_long_tail(spark):
    values = (
        ["at the limit"] * 100 + ["just below"] * 99 + [str(n) for n in range(1_801)]
    )
    df = create_df(spark, "value string", [(value,) for value in [*values, None]])
    assert_rows(
        frequent.find_frequent_values(df, "value", 0.05), [("at the limit", 100, 2_000)]
    )


class TestConstraints:
    def test_null_and_nan_are_distinct(self, spark):
        nan = float("nan")
        rows = [
            (1, nan),
            (1, nan),
            (2, nan),
            (2, None),
            (3, 0.0),
            (None, 1.0),
            (None, 2.0),
        ]
        actual_df = constraints.check_constraints(
            create_df(spark, "id int, x double", rows), ["id"]
        )
        assert actual_df.collect() == [(7, 2, 2, 2, 1, False)]

    @pytest.mark.parametrize("rows", [[(1, 1), (1, 1)], [(None, 1)], [(1, None)]])
    def test_constraint_violation_raises(self, spark, rows):
        orders_df = create_df(spark, "id int, x int", rows)
        with pytest.raises(ConstraintError, match="orders"):
            constraints.require_constraints(orders_df, "orders", ["id"], ["x"])
