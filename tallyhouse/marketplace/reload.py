"""Publish an updated release of the three marketplace tables with referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tallyhouse.marketplace.changes import as_versions, latest_versions
from tallyhouse.operators.joins import join_unique, join_lookup
from tallyhouse.sources.releases import DraftRelease, Release, ReleaseStore
from tallyhouse.sources.tables import BIDS, CATEGORIES, JOBS, read_all

TABLES = (JOBS, BIDS, CATEGORIES)


def publish_updated_release(
    store: ReleaseStore, previous: Release, updates: DataFrame
) -> Release:
    """Apply the change log to a release, restore referential integrity, and publish the result."""
    jobs, bids, categories = read_all(store.spark, previous.folder, *TABLES)
    draft = DraftRelease(store, TABLES)
    jobs = draft.store({JOBS: current_jobs(jobs, updates)})[JOBS]
    draft.store(
        {BIDS: bids_on(jobs, bids), CATEGORIES: add_missing_customers(categories, jobs)}
    )
    return draft.publish()


def current_jobs(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `jobs` with the latest update for each job upserted."""
    updated_jobs = latest_versions(as_versions(updates)).select(*JOBS.columns)
    unchanged_jobs = join_unique(
        jobs, updates.select("job_id").distinct(), ["job_id"], "left_anti"
    )
    return updated_jobs.unionByName(unchanged_jobs)


def bids_on(jobs: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the bids whose `job_id` exists in `jobs`, preserving duplicates."""
    return join_lookup(
        bids.where(isnotnull("job_id")), jobs.select("job_id"), ["job_id"], "left_semi"
    )


def add_missing_customers(categories: DataFrame, jobs: DataFrame) -> DataFrame:
    """Append a null-channel row for each customer in `jobs` who is missing from `categories`."""
    customers = jobs.select("user_id").distinct()
    missing = join_unique(
        customers, categories.select("user_id"), ["user_id"], "left_anti"
    )
    return categories.unionByName(missing, allowMissingColumns=True)
