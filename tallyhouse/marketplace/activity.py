"""Posts and bookings over time, and time from posting to booking.

The standard monthly reports group by month of year and omit months in which one of their counts is
zero. Each has a calendar-month counterpart that distinguishes years and does not filter months.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    month,
    nvl2,
    product,
    row_number,
)

from tallyhouse.functions.dates import days_between, month_start, name_of_month
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.totals import with_total_row
from tallyhouse.operators.windows import sum_preceding, unbounded_frame

FAST_BOOKING_DAYS = 5

# Maps the name of a date column to the period that the date falls in.
Period = Callable[[str], Column]


def activity_counts(jobs: DataFrame, period: Period = month_start) -> DataFrame:
    """Count jobs `posted` and `booked` per active `month`, each by its own event date."""
    months = jobs.select(period("posted_date"), period("booked_date")).toDF(
        "post", "booking"
    )
    events = drop_missing(
        months.unpivot([], ["post", "booking"], "event", "month"), "month"
    )
    return events.groupBy("month").agg(
        count_if(col("event") == "post").alias("posted"),
        count_if(col("event") == "booking").alias("booked"),
    )


def activity_by_month_of_year(jobs: DataFrame) -> DataFrame:
    """Return counts for months with both posts and bookings, followed by their total row."""
    counts = activity_counts(jobs, month).where("posted > 0 AND booked > 0")
    return order_by_month_of_year(
        with_total_row(counts, ["posted", "booked"]).drop("is_total")
    )


def activity_by_calendar_month(jobs: DataFrame) -> DataFrame:
    """Return counts for every active month, plus a total row with a null `month_start`."""
    counts = with_total_row(activity_counts(jobs), ["posted", "booked"]).fillna(0)
    return counts.select(col("month").alias("month_start"), "posted", "booked")


def conversion_counts(
    jobs: DataFrame,
    period: Period = month_start,
    days: int = FAST_BOOKING_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count jobs `posted`, ever `booked` and `booked_fast` per posting `month` and `by` columns.

    A booking is fast if it is at most `days` after the post, including one dated before the post.
    """
    lag_days = days_between("posted_date", "booked_date")
    return (
        drop_missing(jobs, "posted_date")
        .groupBy(*by, period("posted_date").alias("month"))
        .agg(
            count("*").alias("posted"),
            count("booked_date").alias("booked"),
            count_if(lag_days <= days).alias("booked_fast"),
        )
    )


def conversion_by_month_of_year(
    jobs: DataFrame, days: int = FAST_BOOKING_DAYS
) -> DataFrame:
    """Return overall and fast booking rates for posting months that have a fast booking."""
    counts = conversion_counts(jobs, month, days).where("booked_fast > 0")
    return order_by_month_of_year(_with_rates(counts))


def conversion_by_calendar_month(
    jobs: DataFrame, days: int = FAST_BOOKING_DAYS
) -> DataFrame:
    """Return overall and fast booking rates for every posting month."""
    return _with_rates(conversion_counts(jobs, days=days)).withColumnRenamed(
        "month", "month_start"
    )


def booking_lag_curve(jobs: DataFrame) -> DataFrame:
    """Return bookings and the cumulative booking rate per posting month and lag in days."""
    lag_counts = (
        drop_missing(jobs, "posted_date")
        .groupBy(
            month_start("posted_date").alias("month_start"),
            days_between("posted_date", "booked_date").alias("lag_days"),
        )
        .agg(count("*").alias("jobs"), count("booked_date").alias("bookings"))
    )
    # The windows run over pre-aggregated rows: one per lag, not per job.
    month_window = Window.partitionBy("month_start")
    curve = lag_counts.select(
        "month_start",
        "lag_days",
        "bookings",
        F.sum("bookings").over(month_window.orderBy("lag_days")).alias("booked_within"),
        F.sum("jobs").over(month_window).alias("posted"),
    )
    cumulative_pct = percent("booked_within", "posted")
    return drop_missing(curve, "lag_days").withColumn(
        "booked_within_pct", cumulative_pct
    )


def booking_probability_by_age(jobs: DataFrame) -> DataFrame:
    """Estimate the cumulative booking probability per area and days since posting (Kaplan-Meier).

    A naive rate counts a recent job as unbooked although it may still be booked. Here unbooked jobs
    are right-censored at the table's last date and count towards `open_jobs` only while observed.
    """
    (max_date,) = jobs.agg(F.max(greatest("posted_date", "booked_date"))).first()
    observation_end = coalesce("booked_date", lit(max_date))
    days_open = greatest(days_between("posted_date", observation_end), lit(0))
    age_counts = (
        drop_missing(jobs, "posted_date")
        .groupBy("area", days_open.alias("days_open"))
        .agg(count("*").alias("jobs"), count("booked_date").alias("bookings"))
    )
    # The windows run over pre-aggregated rows: one per age, not per job.
    age_window = Window.partitionBy("area").orderBy("days_open")
    at_risk = F.sum("jobs").over(unbounded_frame(age_window)) - sum_preceding(
        "jobs", age_window
    )
    survival_probability = product(1 - col("bookings") / col("open_jobs")).over(
        age_window
    )
    return (
        age_counts.select("area", "days_open", at_risk.alias("open_jobs"), "bookings")
        .where("bookings > 0")
        .withColumn("chance_booked", 1 - survival_probability)
    )


def fast_bookings(jobs: DataFrame, days: int = FAST_BOOKING_DAYS) -> DataFrame:
    """Return the jobs counted in `booked_fast`, with their `days_to_book`."""
    lag_days = days_between("posted_date", "booked_date").alias("days_to_book")
    jobs_with_lag = jobs.select(
        "job_id", "user_id", "posted_date", "booked_date", lag_days
    )
    return jobs_with_lag.where(col("days_to_book") <= days)


def backlog(jobs: DataFrame) -> DataFrame:
    """Count jobs `opened`, `closed` by a booking, and still open at the end of each active day.

    A job that is booked before its posting date opens and closes on the posting date.
    """
    close_date = nvl2("booked_date", greatest("posted_date", "booked_date"), lit(None))
    intervals = drop_missing(jobs, "posted_date").withColumn("booked_date", close_date)
    daily_counts = activity_counts(intervals, period=col).toDF(
        "day", "opened", "closed"
    )
    net_change = col("opened") - col("closed")
    return daily_counts.withColumn(
        "open_jobs", F.sum(net_change).over(Window.orderBy("day"))
    )


def order_by_month_of_year(report: DataFrame) -> DataFrame:
    """Name, number and sort up to twelve rows by `month`, with a null month last as the total."""
    return report.select(
        coalesce(name_of_month("month"), lit("Total")).alias("month_name"),
        *report.drop("month").columns,
        row_number().over(Window.orderBy(asc_nulls_last("month"))).alias("row_no"),
    ).orderBy("row_no")


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.select(
        "month",
        "posted",
        "booked",
        percent("booked", "posted").alias("booked_pct"),
        "booked_fast",
        percent("booked_fast", "posted").alias("booked_fast_pct"),
    )
