"""Entry points for the marketplace Spark jobs, which read their tables from a data directory.

Jobs that persist results write them under `output_dir`, overwriting any previous run's output.
If `output_dir` is omitted, they use a new directory inside the session's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.marketplace import (
    activity,
    audit,
    bids,
    changes,
    channels,
    customers,
    facts,
    history,
    prices,
    propensity,
    providers,
    rates,
    reports,
)
from tallyhouse.operators.frequent import find_frequent_values
from tallyhouse.operators.siblings import drop_conflicting_rows
from tallyhouse.sources.results import replace_table
from tallyhouse.sources.tables import BIDS, CATEGORIES, JOB_UPDATES, JOBS, read_all
from tallyhouse.sources.workspace import checkpoint, output_folder


def monthly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export jobs posted and jobs booked per month of the year, with a total."""
    return _export_report(
        reports.MONTHLY_ACTIVITY, JOBS.read(spark, data_dir), output_dir
    )


def new_vs_repeat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export first-time and returning booking customers per month of the year."""
    return _export_report(reports.NEW_VS_REPEAT, JOBS.read(spark, data_dir), output_dir)


def cohort_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export overall and five-day booking conversion for each posting month."""
    return _export_report(
        reports.COHORT_CONVERSION, JOBS.read(spark, data_dir), output_dir
    )


def booking_rate_by_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export job areas ranked by booking rate."""
    ranking = rates.ranked_by_area(JOBS.read(spark, data_dir))
    reports.BOOKING_RATE_BY_AREA.export(ranking, output_folder(spark, output_dir))
    return ranking


def booking_rate_by_channel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export acquisition channels ranked by booking rate."""
    ranking = rates.ranked_by_channel(*read_all(spark, data_dir, JOBS, CATEGORIES))
    reports.BOOKING_RATE_BY_CHANNEL.export(ranking, output_folder(spark, output_dir))
    return ranking


def single_booking_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the one-time-booker metric: bookings by customers with only one booking date."""
    return _export_report(
        reports.SINGLE_BOOKING_USERS, JOBS.read(spark, data_dir), output_dir
    )


def bid_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the number of bids and the mean price of every job that has bids."""
    return _export_report(
        reports.BID_STATS, bids.job_totals(BIDS.read(spark, data_dir)), output_dir
    )


def top_bids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each job's highest bid price and every provider who bid that price."""
    return _export_report(reports.TOP_BIDS, BIDS.read(spark, data_dir), output_dir)


def bid_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a histogram of bids per job, for jobs with at least one bid."""
    return _export_report(
        reports.BID_HISTOGRAM, bids.job_totals(BIDS.read(spark, data_dir)), output_dir
    )


def area_report_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking rates by area as padded strings, matching the exported format."""
    report = reports.BOOKING_RATE_BY_AREA
    text_cols = (fmt.text() for fmt in report.layout.values())
    formatted = rates.rate_by_area(JOBS.read(spark, data_dir)).select(
        "is_total", *text_cols
    )
    return formatted.toDF(
        "is_total", "job_area", "posted_jobs", "booked_jobs", "booking_rate"
    )


def bid_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export payments per job, globally sorted across files, and return them with row numbers."""
    payments = bids.payments_with_row_number(
        bids.job_totals(BIDS.read(spark, data_dir))
    )
    reports.BID_STATS.export(payments, output_folder(spark, output_dir))
    return payments.withColumn("avg_payment", reports.PAYMENT_FORMAT.text())


def monthly_activity_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and bookings for every calendar month with activity, keeping years separate."""
    return activity.activity_by_calendar_month(JOBS.read(spark, data_dir))


def new_vs_repeat_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time and returning customers per calendar month, handling year boundaries."""
    return customers.new_and_repeat_by_calendar_month(JOBS.read(spark, data_dir))


def cohort_conversion_corrected(
    spark: SparkSession, data_dir: str, days: int = activity.FAST_BOOKING_DAYS
) -> DataFrame:
    """Compute overall and fast booking rates for the jobs posted in each calendar month."""
    return activity.conversion_by_calendar_month(JOBS.read(spark, data_dir), days)


def booking_rate_by_area_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by booking rate, showing zero counts and including null-area bookings."""
    return rates.ranked_by_area(JOBS.read(spark, data_dir), corrected=True)


def booking_rate_by_channel_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by booking rate, showing zero counts and including null-channel bookings."""
    return rates.ranked_by_channel(
        *read_all(spark, data_dir, JOBS, CATEGORIES), corrected=True
    )


def single_booking_users_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who booked exactly one job."""
    return customers.count_one_time_bookers(JOBS.read(spark, data_dir))


def fast_bookings(
    spark: SparkSession, data_dir: str, days: int = activity.FAST_BOOKING_DAYS
) -> DataFrame:
    """List the jobs that count as fast bookings."""
    return activity.fast_bookings(JOBS.read(spark, data_dir), days)


def first_month_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bookings by new customers, who have no booking in an earlier month."""
    _, first = customers.split_repeat_and_first_bookings(JOBS.read(spark, data_dir))
    return first


def repeat_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bookings by repeat customers, who also booked in an earlier month."""
    repeat, _ = customers.split_repeat_and_first_bookings(JOBS.read(spark, data_dir))
    return repeat


def single_day_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bookings counted in the one-time-booker metric, for a win-back campaign."""
    bookings = customers.bookings(JOBS.read(spark, data_dir))
    return drop_conflicting_rows(bookings, "user_id", "booked_date")


def channel_rate_intervals(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for channel booking rates to show small-sample uncertainty."""
    return rates.channel_intervals(*read_all(spark, data_dir, JOBS, CATEGORIES), level)


def booking_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking rates by area, channel, both and overall, counting all jobs and bookings."""
    return rates.rate_cube(*read_all(spark, data_dir, JOBS, CATEGORIES))


def booking_rate_by_bid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking rate by number of bids, including jobs with no bids."""
    return rates.rate_by_bid_count(*read_all(spark, data_dir, JOBS, BIDS))


def booking_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's conversion curve by days since posting."""
    return activity.booking_lag_curve(JOBS.read(spark, data_dir))


def booking_chance_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative booking probability by area and job age, allowing for right-censoring."""
    return activity.booking_probability_by_age(JOBS.read(spark, data_dir))


def open_jobs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of jobs that are posted but not yet booked."""
    return activity.backlog(JOBS.read(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly distinct counts of customers who posted and customers who booked."""
    return customers.monthly_customers(JOBS.read(spark, data_dir))


def rebooking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of days between a customer's consecutive bookings."""
    return customers.rebooking_gaps(JOBS.read(spark, data_dir))


def bookings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of bookings, which gives the true one-time-booker count."""
    return customers.customers_by_bookings(JOBS.read(spark, data_dir))


def flag_first_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bookings in the customer's first month, and those on their only booking date."""
    return customers.flag_first_period(JOBS.read(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first booking month."""
    return customers.retention(JOBS.read(spark, data_dir))


def channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's funnel from sign-up to repeat booking, and its booking value."""
    return channels.channel_value(*read_all(spark, data_dir, CATEGORIES, JOBS, BIDS))


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per month and channel, and estimate distinct customers from them."""
    sketches = channels.customer_sketches(*read_all(spark, data_dir, JOBS, CATEGORIES))
    path = f"{output_folder(spark, output_dir)}/customer_sketches"
    return channels.active_customers(replace_table(sketches, path))


def bid_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each priced bid within its job and compute its gap to the highest bid."""
    return bids.rank_bids_within_job(BIDS.read(spark, data_dir))


def bid_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles per area and bid type, as a price guide robust to outliers."""
    return prices.price_quartiles(*read_all(spark, data_dir, BIDS, JOBS))


def bid_outliers(spark: SparkSession, data_dir: str, reach: float = 3.0) -> DataFrame:
    """List the price outliers in each area and bid type, which distort means and top bids."""
    return prices.price_outliers(*read_all(spark, data_dir, BIDS, JOBS), reach)


def bid_price_fit_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's base fee and hourly rate from its bids."""
    return prices.fit_fee_and_rate(*read_all(spark, data_dir, BIDS, JOBS))


def bid_price_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a bid price index per posting day, controlling for hours, bid type and area.

    A single log-price regression has a term for every type, area and day except the baseline (most
    frequent) level of each. All terms are returned; any collinear with earlier ones has no estimate.
    """
    terms = prices.price_terms(*read_all(spark, data_dir, BIDS, JOBS))
    path = f"{output_folder(spark, output_dir)}/daily_price_index"
    replace_table(prices.daily_price_index(terms).coalesce(1), path)
    non_baseline_terms = terms.where("NOT is_baseline").drop("is_baseline")
    return non_baseline_terms.withColumnRenamed("n_rows", "num_bids")


def provider_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per provider, controlling for hours, bid type and area."""
    return prices.provider_index(*read_all(spark, data_dir, BIDS, JOBS))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's bid volume, mean price and how often their bid was the highest."""
    return providers.scorecard(*read_all(spark, data_dir, BIDS, JOBS))


def top_providers_by_area(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Find the providers who bid on the most jobs in each area, including ties."""
    return providers.most_active_by_area(*read_all(spark, data_dir, BIDS, JOBS), top)


def provider_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure provider market concentration in each area."""
    return providers.market_concentration(*read_all(spark, data_dir, BIDS, JOBS))


def approx_frequent_providers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find providers with a large share of all bids, without counting every provider."""
    frequent = find_frequent_values(
        BIDS.read(spark, data_dir), "provider_id", min_share
    )
    return frequent.toDF("provider_id", "num_bids", "total_bids")


def booking_propensity(
    spark: SparkSession, data_dir: str, scoring_start: date = propensity.SCORING_START
) -> DataFrame:
    """Train a model on historical jobs and predict each recent job's booking probability."""
    tables = read_all(spark, data_dir, JOBS, BIDS, CATEGORIES)
    return propensity.booking_propensity(*tables, scoring_start)


def job_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write jobs with channel, time to booking and bid summary, partitioned by posting month."""
    fact_table = facts.job_facts(*read_all(spark, data_dir, JOBS, BIDS, CATEGORIES))
    facts_with_month = fact_table.withColumn("posted_month", month_start("posted_date"))
    # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
    rebalanced = facts_with_month.hint("rebalance", "posted_month")
    path = f"{output_folder(spark, output_dir)}/job_facts"
    return replace_table(rebalanced, path, partition_by="posted_month").drop(
        "posted_month"
    )


def marketplace_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned foreign keys and invalid values that silently distort the reports."""
    return audit.integrity_audit(*read_all(spark, data_dir, JOBS, BIDS, CATEGORIES))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled area and channel labels that split one ranking row into several."""
    return audit.label_variants(*read_all(spark, data_dir, JOBS, CATEGORIES))


def job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job version with its validity interval, for point-in-time reporting."""
    return history.build_version_history(*read_all(spark, data_dir, JOBS, JOB_UPDATES))


def job_change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily job creations, bookings, cancellations, area changes and date changes."""
    return history.daily_change_counts(*read_all(spark, data_dir, JOBS, JOB_UPDATES))


def booking_report_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill booking counts per posting month as of each date on which updates arrived."""
    daily_reports = history.point_in_time_reports(
        *read_all(spark, data_dir, JOBS, JOB_UPDATES)
    )
    return replace_table(
        daily_reports, f"{output_folder(spark, output_dir)}/daily_booking_reports"
    )


def jobs_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change log into the stored jobs table in batches, avoiding a full reload."""
    jobs, updates = read_all(spark, data_dir, JOBS, JOB_UPDATES)
    table = changes.load_or_init_jobs_table(
        spark, f"{output_folder(spark, output_dir)}/current_jobs", jobs
    )
    for batch in changes.split_by_arrival_time(updates, batches):
        changes.merge_updates(table, batch)
    return changes.with_action(table.read())


def monthly_activity_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly counts from the change log and flag restated months."""
    path = f"{output_folder(spark, output_dir)}/monthly_counts"
    return changes.refresh_monthly_report(
        *read_all(spark, data_dir, JOBS, JOB_UPDATES), path
    )


def _export_report(
    report: reports.Report, source: DataFrame, output_dir: str | None
) -> DataFrame:
    """Compute a single-input report once, export it as CSV, and return the unformatted result."""
    result = checkpoint(report.compute(source))
    report.export(result, output_folder(source.sparkSession, output_dir))
    return result
