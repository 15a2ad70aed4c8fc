"""Data quality checks for orphaned IDs and invalid values, which silently distort reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    lower,
    struct,
    trim,
    zeroifnull,
)

from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.profiling import count_levels
from tallyhouse.sources.workspace import materialize


def integrity_audit(
    jobs: DataFrame, bids: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per check with its `violations` and `checked_rows`, including duplicates."""
    return (
        _checks_by_job(jobs, bids)
        .union(_checks_by_customer(jobs, categories))
        .union(_check_duplicate_bids(bids))
    )


def label_variants(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    """Find areas and channels that match a more common spelling once trimmed and lowercased."""
    labels = count_levels(jobs, {"area": col("area")}).union(
        count_levels(categories, {"channel": col("channel")})
    )
    normalized = materialize(labels.withColumn("folded", lower(trim("level"))))
    canonical = F.min(struct(-col("n_rows"), "level"))["level"].alias("usual_level")
    with_canonical = with_group_aggregates(normalized, ["factor", "folded"], canonical)
    return with_canonical.where("level != usual_level").drop("folded")


def _checks_by_job(jobs: DataFrame, bids: DataFrame) -> DataFrame:
    bid_counts = bids.groupBy("job_id").agg(
        count("*").alias("bids"), count_if(col("rev_cents") <= 0).alias("unpaid")
    )
    return _aggregate_checks(
        bid_counts.join(jobs.withColumn("jobs", lit(1)), "job_id", "full"),
        bids={
            "bid_without_job_id": "sum(bids) FILTER (WHERE job_id IS NULL)",
            "bid_on_unknown_job": "sum(bids) FILTER (WHERE job_id IS NOT NULL AND jobs IS NULL)",
            "bid_not_positive": "sum(unpaid)",
        },
        jobs={
            "booked_without_bids": "count_if(booked_date IS NOT NULL AND bids IS NULL)",
            "booked_before_posted": "count_if(booked_date < posted_date)",
            "booked_without_post_date": "count_if(booked_date IS NOT NULL AND posted_date IS NULL)",
        },
    )


def _checks_by_customer(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    job_counts = jobs.groupBy("user_id").agg(count("*").alias("jobs"))
    return _aggregate_checks(
        job_counts.join(categories.withColumn("users", lit(1)), "user_id", "full"),
        jobs={"job_without_category": "sum(jobs) FILTER (WHERE users IS NULL)"},
        users={"user_without_jobs": "count_if(jobs IS NULL)"},
    )


def _check_duplicate_bids(bids: DataFrame) -> DataFrame:
    distinct_bids = bids.groupBy(*bids.columns).agg(count("*").alias("bids"))
    return _aggregate_checks(distinct_bids, bids={"bid_repeated": "sum(bids - 1)"})


def _aggregate_checks(df: DataFrame, **checks: dict[str, str]) -> DataFrame:
    """Run checks in a single aggregation. Each keyword names its checks' row count column."""
    results = [
        struct(
            lit(name).alias("check_name"),
            zeroifnull(expr(violations_expr)).alias("violations"),
            zeroifnull(F.sum(count_col)).alias("checked_rows"),
        )
        for count_col, check_exprs in checks.items()
        for name, violations_expr in check_exprs.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
