"""Job version history and point-in-time reports derived from the change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
)

from tallyhouse.marketplace.activity import conversion_counts
from tallyhouse.marketplace.changes import as_versions
from tallyhouse.operators.siblings import with_neighbor
from tallyhouse.operators.totals import sums
from tallyhouse.sources.workspace import materialize

_CHANGE_ORDER = ("changed_at", "update_id")
_DATES = ("posted_date", "booked_date")
_COUNTS = ("posted", "booked", "booked_fast")


def build_version_history(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 job history, with each version valid over [`valid_from`, `valid_to`).

    `valid_from` is null for the initial snapshot, and `valid_to` is null for the current version.
    """
    return with_neighbor(
        _union_versions(jobs, updates), "job_id", _CHANGE_ORDER, offset=1
    ).select(
        "job_id",
        "update_id",
        "user_id",
        "posted_date",
        "booked_date",
        "area",
        col("changed_at").alias("valid_from"),
        col("neighbor.changed_at").alias("valid_to"),
    )


def daily_change_counts(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Count daily updates by type of change from the previous version. Types can overlap."""
    has_previous = isnotnull("neighbor")
    was_booked = isnotnull("neighbor.booked_date")
    is_booked = isnotnull("booked_date")

    def has_changed(column: str) -> Column:
        return has_previous & ~col(column).eqNullSafe(col(f"neighbor.{column}"))

    is_redated = has_changed("posted_date") | (
        was_booked & is_booked & has_changed("booked_date")
    )
    return (
        with_neighbor(
            _union_versions(jobs, updates), "job_id", _CHANGE_ORDER, offset=-1
        )
        .where(isnotnull("update_id"))
        .groupBy(to_date("changed_at").alias("change_date"))
        .agg(
            count("*").alias("updates"),
            count_if(~has_previous).alias("created"),
            count_if(is_booked & ~was_booked).alias("booked"),
            count_if(was_booked & ~is_booked).alias("cancelled"),
            count_if(has_changed("area")).alias("moved"),
            count_if(is_redated).alias("redated"),
        )
    )


def point_in_time_reports(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute `conversion_counts` per posting month as of each date on which updates arrived.

    To avoid replicating every job for every date, the report is a running sum of daily deltas.
    Each date adds its new versions and subtracts the versions they supersede.
    """
    # This window and `month_window` operate on one row per day, not one per job.
    dates = updates.select(to_date("arrived_at").alias("as_of_date")).distinct()
    days = materialize(
        dates.withColumn("day", row_number().over(Window.orderBy("as_of_date")))
    )
    counts = conversion_counts(
        _version_deltas(jobs, updates), by=["as_of_date", "sign"]
    )
    signed_counts = counts.withColumns(
        {name: col(name) * col("sign") for name in _COUNTS}
    )
    baseline = conversion_counts(jobs).withColumn("day", lit(1))
    deltas = baseline.union(
        signed_counts.join(days, "as_of_date").select(*baseline.columns)
    )

    month_window = Window.partitionBy("month").orderBy("day")
    end_day = coalesce(lead("day").over(month_window) - 1, lit(days.count()))
    return (
        deltas.groupBy("month", "day")
        .agg(*sums(*_COUNTS))
        .withColumns(
            {
                "until": end_day,
                **{name: F.sum(name).over(month_window) for name in _COUNTS},
            }
        )
        .where("posted > 0")
        .withColumn("day", explode(sequence("day", "until")))
        .join(days, "day")
        .select("as_of_date", col("month").alias("month_start"), *_COUNTS)
    )


def _version_deltas(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each job's dates after (`sign` 1) and before (`sign` -1) each update arrival date."""
    daily_latest = updates.groupBy(
        "job_id", to_date("arrived_at").alias("as_of_date")
    ).agg(F.max(struct(*_CHANGE_ORDER, struct(*_DATES).alias("dates"))).alias("newest"))
    job_window = Window.partitionBy("job_id").orderBy("as_of_date")

    def get_version(frame_end: int, sign: int) -> Column:
        latest = F.max("newest").over(
            job_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return coalesce(latest.dates, "extracted").withField("sign", lit(sign))

    return (
        daily_latest.join(
            jobs.select("job_id", struct(*_DATES).alias("extracted")), "job_id", "left"
        )
        .select(
            "as_of_date",
            array(get_version(0, sign=1), get_version(-1, sign=-1)).alias("versions"),
        )
        .select("as_of_date", inline("versions"))
    )


def _union_versions(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    return as_versions(jobs).unionByName(as_versions(updates).distinct())
