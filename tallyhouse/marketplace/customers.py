"""New, repeat and one-time customers.

Each customer's jobs are aggregated map-side before the shuffle, so that a high-volume customer
does not cause data skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    months_between,
    nullifzero,
    zeroifnull,
)

from tallyhouse.functions.dates import days_between, month_start
from tallyhouse.functions.numbers import percent
from tallyhouse.marketplace.activity import Period, order_by_month_of_year
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.siblings import split_by_earlier_period


def booking_months(jobs: DataFrame, period: Period = month_start) -> DataFrame:
    """Collect each booking customer's distinct `months`. The date range bounds the set's size."""
    months = collect_set(period("booked_date")).alias("months")
    return drop_missing(jobs, "booked_date").groupBy("user_id").agg(months)


def count_new_and_repeat(customers: DataFrame, *by: str) -> DataFrame:
    """Count new and repeat customers per `month` from the output of `booking_months`."""
    is_new = col("month") == col("first_month")
    return (
        _explode_booking_months(customers)
        .groupBy(*by, "month")
        .agg(
            count_if(is_new).alias("new_customers"),
            count_if(~is_new).alias("repeat_customers"),
        )
    )


def new_and_repeat_by_month_of_year(jobs: DataFrame) -> DataFrame:
    """Return counts for months with new customers. January precedes any December; 0 is null."""
    counts = count_new_and_repeat(booking_months(jobs, F.month)).where(
        "new_customers > 0"
    )
    return order_by_month_of_year(
        counts.withColumn("repeat_customers", nullifzero("repeat_customers"))
    )


def new_and_repeat_by_calendar_month(jobs: DataFrame) -> DataFrame:
    """Count new and repeat customers for every month with a booking."""
    return count_new_and_repeat(booking_months(jobs)).withColumnRenamed(
        "month", "month_start"
    )


def retention(jobs: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first booking."""
    cohort_counts = (
        _explode_booking_months(booking_months(jobs))
        .groupBy(
            col("first_month").alias("cohort_month"),
            months_between("month", "first_month").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("customers"))
    )
    # Every member books in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    cohorts = cohort_counts.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn("retention_pct", percent("customers", "cohort_size"))


def monthly_customers(jobs: DataFrame) -> DataFrame:
    """Count jobs, distinct customers and customers with a booked job per posting month."""
    per_customer = (
        drop_missing(jobs, "posted_date")
        .groupBy("user_id", month_start("posted_date").alias("month_start"))
        .agg(count("*").alias("posted"), count("booked_date").alias("booked"))
    )
    return per_customer.groupBy("month_start").agg(
        F.sum("posted").alias("posted"),
        count("*").alias("customers"),
        count_if(col("booked") > 0).alias("booking_customers"),
    )


def rebooking_gaps(jobs: DataFrame) -> DataFrame:
    """Count rebookings by days since the customer's previous booking date, with cumulative share."""
    # The first window runs over a customer's distinct dates, the second over one row per gap.
    dates = bookings(jobs).drop("job_id").distinct()
    prev_date = lag("booked_date").over(
        Window.partitionBy("user_id").orderBy("booked_date")
    )
    gaps = drop_missing(
        dates.select(days_between(prev_date, "booked_date").alias("gap_days")),
        "gap_days",
    )
    counts = gaps.groupBy("gap_days").agg(count("*").alias("rebookings"))
    total = F.sum("rebookings")
    cumulative_pct = percent(
        total.over(Window.orderBy("gap_days")), total.over(Window.partitionBy())
    )
    return counts.withColumn("within_pct", cumulative_pct)


def bookings(jobs: DataFrame) -> DataFrame:
    """Return the `job_id`, `user_id` and `booked_date` of each booked job."""
    return drop_missing(jobs, "booked_date").select("job_id", "user_id", "booked_date")


def split_repeat_and_first_bookings(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bookings into those after the customer's first calendar month and those within it."""
    monthly = bookings(jobs).withColumn("month", month_start("booked_date"))
    repeat, first = split_by_earlier_period(monthly, "user_id", "month")
    return repeat.drop("month"), first.drop("month")


def count_one_time_bookers(jobs: DataFrame) -> DataFrame:
    """Return a single row with the number of `users` who booked exactly one job."""
    customers = _bookings_per_customer(bookings(jobs))
    return customers.agg(count_if(col("bookings") == 1).alias("users"))


def count_single_day_bookings(jobs: DataFrame) -> DataFrame:
    """Return a single row counting bookings (as `users`) by customers with one booking date."""
    customers = _bookings_per_customer(bookings(jobs)).where("on_one_day")
    return customers.agg(zeroifnull(F.sum("bookings")).alias("users"))


def customers_by_bookings(jobs: DataFrame) -> DataFrame:
    """Count customers, and those with one booking date, per number of `bookings` (including 0)."""
    return (
        _bookings_per_customer(jobs)
        .groupBy("bookings")
        .agg(
            count("*").alias("users"), count_if("on_one_day").alias("single_day_users")
        )
    )


def flag_first_period(jobs: DataFrame) -> DataFrame:
    """Flag bookings in the customer's first month, and those whose customer has other dates.

    Both flags derive from the customer's first and last booking dates, which avoids a self-join.
    """
    with_date_range = with_group_aggregates(
        bookings(jobs),
        ["user_id"],
        F.min("booked_date").alias("first_date"),
        F.max("booked_date").alias("last_date"),
    )
    month = month_start("booked_date")
    first_month = month_start("first_date")
    return with_date_range.select(
        "job_id",
        "user_id",
        month.alias("booked_month"),
        first_month.alias("first_month"),
        (month == first_month).alias("is_new"),
        (col("first_date") != col("last_date")).alias("has_other_date"),
    )


def _explode_booking_months(customers: DataFrame) -> DataFrame:
    with_first_month = customers.withColumn("first_month", array_min("months"))
    return with_first_month.withColumn("month", explode("months"))


def _bookings_per_customer(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("user_id").agg(
        count("booked_date").alias("bookings"),
        (F.min("booked_date") == F.max("booked_date")).alias("on_one_day"),
    )
