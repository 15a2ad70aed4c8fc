"""Tests that even highly compressible hot keys span partitions under default Spark settings."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.experiment.queries import experiment_panel, negative_sales
from tallyhouse.marketplace.queries import bid_standing, top_bids
from tallyhouse.operators.joins import join_many_to_many
from tallyhouse.sources.tables import AD_SPEND, ASSIGNMENT, BIDS, SALES
from tests.support import (
    NO_BROADCASTS,
    append_parquet_file,
    largest_partition_share,
    with_settings,
)


@pytest.mark.parametrize("job", [top_bids, bid_standing])
def test_identical_bids_from_small_files_do_not_skew_partitions(spark, tmp_path, job):
    bids_df = spark.range(0, 2_000_000, 1, 4).selectExpr(
        "'j'", "'p'", "100", "1D", "'fixed'"
    )
    bids_df.toDF(*BIDS.columns).write.parquet(BIDS.path(tmp_path))
    # Give each file its own task, regardless of the number of cores.
    with with_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        result_df = job(spark, str(tmp_path))
        assert result_df.count() == 2_000_000
        assert largest_partition_share(result_df) < 0.35


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["broadcasts", "no broadcasts"]
)
@pytest.mark.parametrize("amount", ["-1D", "-1D - id"], ids=["copies", "distinct"])
def test_join_on_hot_city_day_does_not_skew_partitions(
    spark, tmp_path, settings, amount
):
    keys_df = spark.range(0, 1_500, 1, 1).selectExpr(
        "*", "7L AS gma", "DATE '2014-03-02' AS obs_date"
    )
    df = keys_df.selectExpr(
        "*", "1L AS ad_clicks", f"{amount} AS cost_clicks", f"{amount} AS sales"
    )
    for table in (AD_SPEND, SALES):
        df.select(*table.columns).write.parquet(table.path(tmp_path))
    append_parquet_file(tmp_path, ASSIGNMENT, [(7, 1)])

    with with_settings(spark, settings):
        experiment_panel(spark, str(tmp_path), str(tmp_path / "out"))
        assert largest_partition_share(negative_sales(spark, str(tmp_path))) < 0.35
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("out/panel/*.parquet")
    ]
    assert sum(row_counts) == 1_500**2
    assert max(row_counts) < 0.35 * sum(row_counts)


def test_join_output_partitioning_is_independent_of_input_partitioning(spark):
    def count_pairs_by_partition(partitions: int) -> set:
        left_df = spark.range(0, 600, 1, partitions).selectExpr(
            "id < 0 AS key", "id % 9 AS x"
        )
        joined_df = join_many_to_many(
            left_df, left_df.toDF("key", "y"), ["key"], "inner"
        )
        return set(joined_df.groupBy("x", "y", spark_partition_id()).count().collect())

    assert count_pairs_by_partition(1) == count_pairs_by_partition(5)
