"""Bid counts, average prices and highest bids per job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    lit,
    nvl2,
    try_divide,
)

from tallyhouse.functions.numbers import cents_to_amount, mean_amount
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.ranking import (
    number_rows,
    rank_in_group,
    sort_with_salt,
    top_per_group,
)


def price_totals() -> list[Column]:
    """Return the additive bid aggregates `num_bids`, `priced_bids` and `total_cents`."""
    return [
        count("*").alias("num_bids"),
        count("rev_cents").alias("priced_bids"),
        F.sum("rev_cents").alias("total_cents"),
    ]


def avg_payment() -> Column:
    """Compute the mean price from the `price_totals` columns, in currency units."""
    return mean_amount("total_cents", "priced_bids").alias("avg_payment")


def job_totals(bids: DataFrame) -> DataFrame:
    """Compute `price_totals` per job. Bids with a null `job_id` form a group with `num_bids` 0."""
    totals = bids.groupBy("job_id").agg(*price_totals())
    return totals.withColumn("num_bids", nvl2("job_id", "num_bids", lit(0)))


def payments_by_job(totals: DataFrame) -> DataFrame:
    """Return `num_bids` and `avg_payment` from `job_totals`, by descending price, nulls first."""
    return (
        _average_payments(totals).orderBy(*_mean_price_desc_order()).drop("mean_cents")
    )


def payments_with_row_number(totals: DataFrame) -> DataFrame:
    """Return the rows of `payments_by_job` with their `row_no`."""
    return number_rows(_average_payments(totals), _mean_price_desc_order()).drop(
        "mean_cents"
    )


def highest_bids(bids: DataFrame) -> DataFrame:
    """Return each job's highest bids, including ties and duplicates, sorted by job."""
    top_bids = top_per_group(bids, ["job_id"], "rev_cents")
    amounts = top_bids.select(
        "job_id", cents_to_amount("rev_cents").alias("max_bid"), "provider_id"
    )
    return sort_with_salt(amounts, ["job_id"])


def histogram(totals: DataFrame) -> DataFrame:
    """Count jobs per `num_bids` in `job_totals`, ascending. Null job IDs yield a row of zeros."""
    return (
        totals.groupBy("num_bids")
        .agg(count("job_id").alias("num_jobs"))
        .orderBy("num_bids")
    )


def rank_bids_within_job(bids: DataFrame) -> DataFrame:
    """Return each priced bid with its rank within its job and its gap to the highest bid."""
    bid_prices = bids.select("job_id", "provider_id", "rev_cents")
    return rank_in_group(bid_prices, ["job_id"], "rev_cents").select(
        *bid_prices.columns,
        col("group_rows").alias("job_bids"),
        col("rank").alias("price_rank"),
        (col("group_max").cast("bigint") - col("rev_cents")).alias("below_max_cents"),
    )


def with_bid_count(jobs: DataFrame, bids: DataFrame) -> DataFrame:
    """Add `num_bids` to each job, using 0 for jobs without bids."""
    counts = (
        drop_missing(bids, "job_id").groupBy("job_id").agg(count("*").alias("num_bids"))
    )
    return jobs.join(counts, "job_id", "left").fillna(0, "num_bids")


def _average_payments(totals: DataFrame) -> DataFrame:
    mean_cents = try_divide("total_cents", "priced_bids").alias("mean_cents")
    return totals.select("job_id", "num_bids", avg_payment(), mean_cents)


def _mean_price_desc_order() -> list[Column]:
    return [desc_nulls_first("mean_cents"), asc_nulls_last("job_id")]
