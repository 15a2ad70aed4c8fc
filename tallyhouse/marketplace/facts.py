"""A denormalized fact table with one row per job, so that reports need no further joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.dates import days_between
from tallyhouse.marketplace.bids import price_totals
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.missing import drop_missing


def with_channel(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the customer's `channel` to each job, or null if the customer is not in `categories`."""
    return join_lookup(jobs, categories, ["user_id"])


def job_facts(jobs: DataFrame, bids: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each job with its channel, time to booking and bid summary."""
    enriched = with_channel(jobs, categories).select(
        "job_id",
        "user_id",
        "area",
        "channel",
        "posted_date",
        isnotnull("booked_date").alias("is_booked"),
        days_between("posted_date", "booked_date").alias("days_to_book"),
    )
    return enriched.join(_bid_summary(bids), "job_id", "left").fillna(
        0, ["num_bids", "providers"]
    )


def _bid_summary(bids: DataFrame) -> DataFrame:
    """Aggregate bids per provider and then per job, which also counts the distinct providers."""
    provider_totals = (
        drop_missing(bids, "job_id")
        .groupBy("job_id", "provider_id")
        .agg(
            *price_totals(),
            F.min("rev_cents").alias("low"),
            F.max("rev_cents").alias("high")
        )
    )
    # Sort the highest bid first, breaking ties by smallest provider ID with nulls last.
    sort_key = struct(-col("high").cast("bigint"), isnull("provider_id"), "provider_id")
    return provider_totals.groupBy("job_id").agg(
        F.sum("num_bids").alias("num_bids"),
        count("provider_id").alias("providers"),
        F.min("low").alias("min_cents"),
        F.max("high").alias("max_cents"),
        try_divide(F.sum("total_cents"), F.sum("priced_bids")).alias("avg_cents"),
        F.min(when(isnotnull("high"), sort_key))["provider_id"].alias(
            "top_provider_id"
        ),
    )
