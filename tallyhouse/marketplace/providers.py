"""Provider metrics: bid volume, pricing and activity by area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
)

from tallyhouse.marketplace.bids import avg_payment, price_totals
from tallyhouse.marketplace.prices import with_area
from tallyhouse.operators.joins import join_unique, join_lookup
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.ranking import rank_by_count
from tallyhouse.operators.totals import sums
from tallyhouse.sources.workspace import materialize, materialize_for_join


def scorecard(bids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Summarize each provider's bid count, mean price and job counts.

    Counts the jobs they bid on, how many were booked, and on how many their bid was the highest.
    """
    max_prices = (
        drop_missing(bids, "job_id")
        .groupBy("job_id")
        .agg(F.max("rev_cents").alias("job_max"))
    )
    booked_jobs = drop_missing(jobs, "booked_date").select("job_id", "booked_date")
    job_lookup = materialize_for_join(
        join_unique(max_prices, booked_jobs, ["job_id"], "left")
    )
    provider_job_stats = (
        join_lookup(drop_missing(bids, "provider_id"), job_lookup, ["job_id"])
        .groupBy("provider_id", "job_id")
        .agg(
            *price_totals(),
            bool_or(isnotnull("booked_date")).alias("is_booked"),
            bool_or(col("rev_cents") == col("job_max")).alias("is_top"),
        )
    )
    return (
        provider_job_stats.groupBy("provider_id")
        .agg(
            *sums("num_bids", "priced_bids", "total_cents"),
            count("job_id").alias("jobs_bid"),
            count_if("is_booked").alias("jobs_booked"),
            count_if("is_top").alias("jobs_top"),
        )
        .select(
            "provider_id",
            "num_bids",
            "jobs_bid",
            "jobs_booked",
            "jobs_top",
            avg_payment(),
        )
    )


def most_active_by_area(bids: DataFrame, jobs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each area's `top_n` providers by number of distinct jobs bid on, including ties."""
    valid_bids = drop_missing(bids, "job_id", "provider_id").select(
        "job_id", "provider_id"
    )
    job_counts = (
        with_area(valid_bids, drop_missing(jobs, "area"))
        .groupBy("area", "provider_id")
        .agg(count_distinct("job_id").alias("jobs_bid"))
    )
    return rank_by_count(materialize(job_counts), ["area"], "jobs_bid", top_n).select(
        "area",
        "provider_id",
        "jobs_bid",
        col("rank").cast("int").alias("provider_rank"),
    )


def market_concentration(bids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute each area's provider count, top provider's share of bids and Herfindahl index."""
    area_bids = with_area(
        drop_missing(bids, "provider_id").select("job_id", "provider_id"), jobs
    )
    bid_counts = area_bids.groupBy("area", "provider_id").agg(count("*").alias("bids"))
    return bid_counts.groupBy("area").agg(
        count("*").alias("providers"),
        F.sum("bids").alias("num_bids"),
        (F.max("bids") / F.sum("bids")).alias("top_share"),
        (F.sum(F.pow("bids", 2)) / F.pow(F.sum("bids"), 2)).alias("herfindahl_index"),
    )
