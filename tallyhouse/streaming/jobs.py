"""Streaming reports on jobs and job updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, to_date

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.flags import flag
from tallyhouse.functions.numbers import percent
from tallyhouse.marketplace.activity import conversion_counts
from tallyhouse.marketplace.changes import (
    as_versions,
    latest_versions,
    load_or_init_jobs_table,
)
from tallyhouse.marketplace.customers import booking_months, count_new_and_repeat
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.totals import sums
from tallyhouse.sources.tables import CATEGORIES, JOB_UPDATES, JOBS
from tallyhouse.sources.versioned import INITIAL_BATCH, KeyedTable
from tallyhouse.sources.workspace import output_folder
from tallyhouse.streaming.runner import IncrementalReport, run
from tallyhouse.streaming.stores import LiveTables

LATE_AFTER_SECONDS = 3_600


def stream_new_vs_repeat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain new and repeat customer counts per channel and month as jobs arrive.

    Each customer's booking months are stored, so a late-arriving earlier booking reclassifies their
    previous first month as a repeat. A customer's channel must not change once they have booked.
    """
    live_tables = LiveTables(spark, output_folder(spark, output_dir))
    state_dir = live_tables.state("new_vs_repeat")
    categories = CATEGORIES.read(spark, data_dir)

    def count_customers(bookings: DataFrame) -> DataFrame:
        customers = booking_months(bookings).join(categories, "user_id")
        return count_new_and_repeat(customers, "channel").withColumnRenamed(
            "month", "month_start"
        )

    months = drop_missing(JOBS.stream(spark, data_dir), "booked_date").select(
        "user_id", month_start("booked_date").alias("booked_date")
    )
    incremental_report = IncrementalReport(
        table=KeyedTable(
            spark, f"{state_dir}/booking_months", months.schema.toDDL(), ["user_id"]
        ),
        combine=_deduplicate,
        report=live_tables.new_vs_repeat(),
        group=["channel", "month_start"],
        tally=count_customers,
    )
    run(months.writeStream.foreachBatch(incremental_report.apply), state_dir, every)
    return incremental_report.report.read()


def stream_cohort_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge job updates into the jobs table and maintain booking rates per posting month."""
    live_tables = LiveTables(spark, output_folder(spark, output_dir))
    state_dir = live_tables.state("cohort_conversion")
    report = live_tables.cohort_conversion()
    jobs = load_or_init_jobs_table(
        spark, f"{state_dir}/current_jobs", JOBS.read(spark, data_dir)
    )
    if not report.batches():
        report.write(_with_booking_rate(_cohort_counts(jobs.read())), INITIAL_BATCH)

    incremental_report = IncrementalReport(
        table=jobs,
        combine=latest_versions,
        report=report,
        group=["month_start"],
        tally=_cohort_counts,
        present=_with_booking_rate,
    )
    versions = as_versions(JOB_UPDATES.stream(spark, data_dir))
    run(versions.writeStream.foreachBatch(incremental_report.apply), state_dir, every)
    return report.read()


def stream_daily_job_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count deduplicated job updates by event date, including how many arrived late.

    Duplicates can arrive arbitrarily late, so every update is retained. They are stored in a table
    because streaming `dropDuplicates` would first shuffle all copies of an update to one task.
    """
    live_tables = LiveTables(spark, output_folder(spark, output_dir))
    state_dir = live_tables.state("daily_job_changes")
    report = live_tables.daily_job_changes()
    delay = (col("arrived_at") - col("changed_at")).cast("decimal(20,6)")
    updates = JOB_UPDATES.stream(spark, data_dir).select(
        "update_id",
        to_date("changed_at").alias("change_date"),
        lit(1).alias("updates"),
        flag(isnotnull("booked_date")).alias("booked_updates"),
        flag(delay > LATE_AFTER_SECONDS).alias("late_updates"),
        floor(delay).cast("bigint").alias("max_delay_seconds"),
    )
    seen = KeyedTable(
        spark, f"{state_dir}/seen_updates", updates.schema.toDDL(), ["update_id"]
    )

    def count_new_updates(rows: DataFrame, batch_id: int) -> None:
        with seen.merging(rows, batch_id, _deduplicate) as (before, after):
            new_updates = after.join(before, "update_id", "left_anti").drop("update_id")
            by_date = (
                report.read(before=batch_id)
                .unionByName(new_updates)
                .groupBy("change_date")
            )
            counts = sums("updates", "booked_updates", "late_updates")
            max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
            report.write(by_date.agg(*counts, max_delay), batch_id)

    run(updates.writeStream.foreachBatch(count_new_updates), state_dir, every)
    return report.read()


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _cohort_counts(jobs: DataFrame) -> DataFrame:
    return conversion_counts(jobs).withColumnRenamed("month", "month_start")


def _with_booking_rate(counts: DataFrame) -> DataFrame:
    return counts.where("posted > 0").withColumn(
        "booked_pct", percent("booked", "posted")
    )
