"""Incremental updates to the jobs table and its monthly report from a change log.

The log contains duplicate and late-arriving rows, so nothing here depends on arrival order: a job's
most recently changed version wins, and any logged version takes precedence over the extract.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.marketplace.activity import activity_counts
from tallyhouse.operators.totals import apply_deltas
from tallyhouse.sources.folders import is_complete
from tallyhouse.sources.results import replace_partitions, replace_table
from tallyhouse.sources.tables import JOBS
from tallyhouse.sources.versioned import KeyedTable
from tallyhouse.sources.workspace import cached, materialize

_VERSION_SCHEMA = (
    f"{JOBS.schema}, changed_at timestamp_ntz, update_id bigint, in_extract boolean"
)
_REPORT_COUNTS = ("posted_before", "posted_after", "booked_before", "booked_after")


def as_versions(df: DataFrame) -> DataFrame:
    """Convert change log rows, or extract rows (which have no `update_id`), to job versions."""
    in_extract = "update_id" not in df.columns
    if in_extract:
        df = df.selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "CAST(NULL AS bigint) AS update_id",
        )
    extract_flag = lit(in_extract).alias("in_extract")
    return df.select(*JOBS.columns, "changed_at", "update_id", extract_flag)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each job's latest version by `changed_at`, breaking ties by highest `update_id`."""
    value_cols = [
        name for name in versions.drop("job_id").columns if name in JOBS.columns
    ]
    max_version = F.max(struct("changed_at", "update_id", *value_cols)).alias("newest")
    latest = versions.groupBy("job_id").agg(
        max_version, bool_or("in_extract").alias("in_extract")
    )
    return latest.select("job_id", "newest.*", "in_extract")


def load_or_init_jobs_table(
    spark: SparkSession, path: str, extract: DataFrame
) -> KeyedTable:
    """Load the table of current versions at `path`, initializing it from the extract if missing."""
    table = KeyedTable(spark, path, _VERSION_SCHEMA, ["job_id"])
    table.initialize(as_versions(extract))
    return table


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the log into equal arrival-time intervals, using filters that can be pushed down."""
    earliest, latest = updates.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if earliest is None:
        return []
    arrived_at = col("arrived_at")
    starts = [
        lit((earliest + (latest - earliest) * i // num_batches).isoformat()).cast(
            "timestamp_ntz"
        )
        for i in range(num_batches)
    ]
    predicates = [
        (arrived_at >= start) & (arrived_at < stop) for start, stop in pairwise(starts)
    ]
    return list(map(updates.where, [*predicates, arrived_at >= starts[-1]]))


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert new jobs and updates newer than the stored version. Replaying updates is a no-op."""
    version = struct("changed_at", "update_id")
    with cached(latest_versions(as_versions(updates))) as incoming:
        stored = table.read_keys(incoming).select(
            "job_id", version.alias("stored"), "in_extract"
        )
        joined = incoming.drop("in_extract").join(stored, "job_id", "left")
        newer = joined.where(isnull("stored") | (version > col("stored"))).drop(
            "stored"
        )
        with cached(newer.fillna(False, "in_extract")) as upserts:
            if not upserts.isEmpty():
                table.upsert(upserts, table.last_batch() + 1)


def with_action(versions: DataFrame) -> DataFrame:
    """Return current versions as job rows with the log's `action`: inserted, updated or kept."""
    action = (
        when(~col("in_extract"), "inserted")
        .when(isnotnull("update_id"), "updated")
        .otherwise("kept")
    )
    columns = ("job_id", "user_id", "posted_date", "booked_date", "area", "update_id")
    return versions.select(*columns, action.alias("action"))


def refresh_monthly_report(jobs: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Incrementally refresh the monthly counts stored at `path` and return them.

    The report stores the extract's counts alongside the current ones. Only changed jobs are
    recounted, and only month partitions that differ from the stored data are overwritten.
    """
    spark = jobs.sparkSession
    before = materialize(activity_counts(jobs))
    if not is_complete(spark, path):
        replace_table(_join_before_after(before, before), path, "month_start")

    changed = materialize(latest_versions(as_versions(updates).drop("user_id", "area")))
    superseded = jobs.join(changed, "job_id", "left_semi")
    after = apply_deltas(
        before, activity_counts(changed), activity_counts(superseded), ["month"]
    )
    current = _join_before_after(before, after)

    def read_report() -> DataFrame:
        return spark.read.schema(current.schema).parquet(path).select(*current.columns)

    # A stored month that no longer has any activity is overwritten with zeros.
    expected = current.join(
        read_report().select("month_start"), "month_start", "full"
    ).fillna(0)
    changed_months = materialize(
        expected.join(read_report(), expected.columns, "left_anti")
    )
    replace_partitions(changed_months, path, "month_start")
    is_restated = expr("posted_before != posted_after OR booked_before != booked_after")
    return (
        read_report()
        .where(greatest(*_REPORT_COUNTS) > 0)
        .withColumn("changed", is_restated)
    )


def _join_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    before_counts = before.toDF("month_start", "posted_before", "booked_before")
    after_counts = after.toDF("month_start", "posted_after", "booked_after")
    joined = after_counts.join(before_counts, "month_start", "left").fillna(0)
    return joined.select("month_start", *_REPORT_COUNTS)
