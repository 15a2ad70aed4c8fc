"""Booking rates by job area, acquisition channel and number of bids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    nullifzero,
    sqrt,
    when,
)

from tallyhouse.functions.numbers import percent
from tallyhouse.marketplace.bids import with_bid_count
from tallyhouse.marketplace.facts import with_channel
from tallyhouse.models.distributions import normal_critical
from tallyhouse.operators.joins import join_unique
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.totals import cube_grain, sums, with_total_row

_COUNTS = ("posted", "booked")


def booking_counts(jobs: DataFrame, *group_cols: str) -> DataFrame:
    """Count jobs `posted` and `booked` per group."""
    return jobs.groupBy(*group_cols).agg(
        count("*").alias("posted"), count("booked_date").alias("booked")
    )


def rate_by_area(jobs: DataFrame, corrected: bool = False) -> DataFrame:
    """Compute the booking rate per area, plus a total row. The result is unordered.

    The standard report sets `booked` to null where it is 0 and for the null area, so the total
    excludes null-area bookings. With `corrected`, zeros are kept and all bookings are counted.
    """
    return _with_total(booking_counts(jobs, "area"), "area", corrected)


def rate_by_channel(
    jobs: DataFrame, categories: DataFrame, corrected: bool = False
) -> DataFrame:
    """Compute rates per channel as in `rate_by_area`, excluding customers not in `categories`."""
    return _with_total(_channel_counts(jobs, categories), "channel", corrected)


def ranking_order(group_col: str) -> list[Column]:
    """Return the sort keys for ranking areas or channels: rate descending, total row last."""
    tiebreakers = map(asc_nulls_last, (*_COUNTS, group_col))
    return [asc("is_total"), desc_nulls_last("booking_pct"), *tiebreakers]


def ranked_by_area(jobs: DataFrame, corrected: bool = False) -> DataFrame:
    """Return `rate_by_area` in ranking order, with a `row_no` column."""
    return number_rows(rate_by_area(jobs, corrected), ranking_order("area"))


def ranked_by_channel(
    jobs: DataFrame, categories: DataFrame, corrected: bool = False
) -> DataFrame:
    """Return `rate_by_channel` in ranking order, with a `row_no` column."""
    return number_rows(
        rate_by_channel(jobs, categories, corrected), ranking_order("channel")
    )


def channel_intervals(
    jobs: DataFrame, categories: DataFrame, confidence_level: float
) -> DataFrame:
    """Compute channel booking rates with Wilson score intervals, reliable for small samples."""
    z = normal_critical(confidence_level)
    posted = col("posted")
    rate = col("booked") / posted
    centre = (col("booked") + z**2 / 2) / (posted + z**2)
    margin = z * sqrt(posted * rate * (1 - rate) + z**2 / 4) / (posted + z**2)
    return _channel_counts(jobs, categories).withColumns(
        {"booking_rate": rate, "ci_low": centre - margin, "ci_high": centre + margin}
    )


def rate_cube(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute booking rates by area, channel, both and overall, counting all jobs and bookings."""
    # Pre-aggregate, because a cube replicates its input once per grouping set.
    counts = booking_counts(with_channel(jobs, categories), "area", "channel")
    cube = counts.cube("area", "channel").agg(
        cube_grain("area", "channel").alias("grain"), *sums(*_COUNTS)
    )
    return _with_rate(cube.select("grain", "area", "channel", *_COUNTS))


def rate_by_bid_count(jobs: DataFrame, bids: DataFrame) -> DataFrame:
    """Compute the booking rate by number of bids, including jobs with no bids."""
    counts = booking_counts(with_bid_count(jobs, bids), "num_bids")
    return _with_rate(counts).withColumnRenamed("posted", "num_jobs")


def _channel_counts(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    customer_counts = join_unique(
        booking_counts(jobs, "user_id"), categories, ["user_id"]
    )
    return customer_counts.groupBy("channel").agg(*sums(*_COUNTS))


def _with_total(
    counts: DataFrame, group_col: str, corrected: bool = False
) -> DataFrame:
    if corrected:
        counts_with_total = with_total_row(counts, _COUNTS).fillna(0)
    else:
        reported_bookings = when(isnotnull(group_col), nullifzero("booked"))
        counts_with_total = with_total_row(
            counts.withColumn("booked", reported_bookings), _COUNTS
        )
    return _with_rate(counts_with_total.select("is_total", group_col, *_COUNTS))


def _with_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("booking_pct", percent("booked", "posted"))
