"""Customers, bookings and booking value per acquisition channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import cents_to_amount
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.totals import cube_grain, sums

# 2^14 registers make a sketch of at most 16 KB with a standard error of 0.8%.
SKETCH_PRECISION = 14


def channel_value(categories: DataFrame, jobs: DataFrame, bids: DataFrame) -> DataFrame:
    """Compute each channel's sign-up to repeat-booking funnel, valuing jobs at their mean bid."""
    job_values = bids.groupBy("job_id").agg(
        cents_to_amount(avg("rev_cents")).alias("value")
    )
    customer_totals = (
        jobs.join(job_values, "job_id", "left")
        .groupBy("user_id")
        .agg(
            count("booked_date").alias("bookings"),
            F.sum(when(isnotnull("booked_date"), col("value"))).alias("value"),
        )
    )
    channel_totals = (
        categories.join(customer_totals, "user_id", "left")
        .groupBy("channel")
        .agg(
            count("*").alias("users"),
            count("bookings").alias("posting_users"),
            count_if(col("bookings") > 0).alias("booking_users"),
            count_if(col("bookings") > 1).alias("repeat_users"),
            zeroifnull(F.sum("bookings")).alias("booked_jobs"),
            zeroifnull(F.sum("value")).alias("booked_value"),
        )
    )
    return channel_totals.withColumn(
        "value_per_user", col("booked_value") / col("users")
    )


def customer_sketches(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    """Return jobs `posted` and a HyperLogLog customer `sketch` per posting month and channel."""
    posts = join_lookup(
        drop_missing(jobs, "posted_date"), categories, ["user_id"], "inner"
    )
    return posts.groupBy(
        month_start("posted_date").alias("month_start"), "channel"
    ).agg(
        count("*").alias("posted"),
        # Hash the IDs first, because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION).alias("sketch"),
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month, channel, both and overall by merging the sketches."""
    cube = sketches.cube("month_start", "channel").agg(
        cube_grain("month", "channel").alias("grain"),
        *sums("posted"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
    return cube.select("grain", "month_start", "channel", "posted", "customers")
