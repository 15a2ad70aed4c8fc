"""Matched-pair randomization of cities into experiment arms.

Simple randomization can put the few largest cities in the same arm. Pairing cities by pre-period
sales and randomizing within each pair keeps the assignment random and the arms balanced.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, pmod, shiftright, xxhash64

from tallyhouse.operators.ranking import number_rows, rank_in_group


def compute_city_medians(sales: DataFrame, cutoff: date) -> DataFrame:
    """Compute each city's pre-period `median_sales`, using the lower median for even counts."""
    pre_sales = sales.where(col("obs_date") < cutoff).select("gma", "sales")
    upper_half = rank_in_group(pre_sales, ["gma"], "sales").where(
        "rank <= group_rows DIV 2 + 1"
    )
    return upper_half.groupBy("gma").agg(F.min("sales").alias("median_sales"))


def assign_matched_pairs(cities: DataFrame, seed: int) -> DataFrame:
    """Add `pair_no` by descending median sales and randomize `gma_group` within each pair.

    Assignment hashes the seed and pair number, so it is stable across retries and input order.
    """
    row_no = col("row_no")
    pair_no = shiftright(row_no + 1, 1)
    random_bit = pmod(xxhash64(lit(seed).cast("bigint"), pair_no), lit(2))
    return number_rows(cities, [desc("median_sales"), "gma"]).select(
        *cities.columns,
        pair_no.alias("pair_no"),
        ((row_no + random_bit) % 2).cast("int").alias("gma_group")
    )


def arm_sizes(assignment: DataFrame) -> DataFrame:
    """Return each arm's city count and mean of city medians, which should be nearly equal."""
    return assignment.groupBy("gma_group").agg(
        count("*").alias("cities"), avg("median_sales").alias("mean_median_sales")
    )
