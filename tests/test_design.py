"""Tests for the random assignment of cities to experiment arms."""

from datetime import timedelta
from math import nan, sqrt

import pytest

from tallyhouse.experiment import DEFAULT_CUTOFF, design
from tallyhouse.plans.experiment import experiment_design_run
from tallyhouse.sources.tables import ASSIGNMENT, SALES
from tests.brute_force import table
from tests.support import assert_rows, append_parquet_file


def test_pairs_cities_by_lower_median_and_assigns_opposite_arms(spark, tmp_path):
    sales_by_city = {
        1: [9.0, -1.0, 4.0, 6.0],
        2: [4.0, 4.0, 0.0, nan, None],
        3: [5.0],
        4: [nan],
    }
    pre_date = DEFAULT_CUTOFF - timedelta(1)
    rows = [
        (city, pre_date, amount)
        for city in sales_by_city
        for amount in sales_by_city[city]
    ]
    append_parquet_file(
        tmp_path, SALES, [*rows, (3, DEFAULT_CUTOFF, 0.0), (5, None, 1.0)]
    )
    result_df = experiment_design_run(spark, str(tmp_path), str(tmp_path))
    assert_rows(result_df.drop("gma_group"), [(3, 5.0, 1), (1, 4.0, 1), (2, 4.0, 2)])
    arm_by_city = dict(ASSIGNMENT.read(spark, str(tmp_path)).collect())
    assert {arm_by_city[3], arm_by_city[1]} == {0, 1} >= {arm_by_city[2]}
    assert_rows(
        spark.read.parquet(str(tmp_path / "arm_sizes")).select("cities"), [(1,), (2,)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_city_medians_match_reference_on_skewed_data(spark, awkward_dir):
    expected = table(
        awkward_dir,
        """SELECT gma, quantile_disc(sales, 0.5) FROM gma_sales
           WHERE obs_date < '2014-03-02' AND NOT isnan(sales) GROUP BY gma""",
    )
    result_df = design.compute_city_medians(
        SALES.read(spark, awkward_dir), DEFAULT_CUTOFF
    )
    assert_rows(result_df, expected.itertuples(index=False))


def test_assignment_is_unbiased_and_depends_only_on_seed(spark):
    def get_treated_cities(seed: int, partitions: int) -> set[int]:
        cities_df = spark.range(0, 4_000, 1, partitions).selectExpr(
            "id AS gma", "1D AS median_sales"
        )
        return {
            row.gma
            for row in design.assign_matched_pairs(cities_df, seed).collect()
            if row.gma_group
        }

    treated = get_treated_cities(seed=1, partitions=1)
    assert len(treated) == 2_000
    assert abs(sum(city % 2 for city in treated) - 1_000) < 2 * sqrt(2_000)
    assert (
        treated
        == get_treated_cities(seed=1, partitions=7)
        != get_treated_cities(seed=2, partitions=1)
    )
