"""Bid price statistics per job area, and price indices by day and by provider."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ln, struct

from tallyhouse.functions.numbers import cents_to_amount
from tallyhouse.models.absorbed import factor_terms
from tallyhouse.models.linear import line_fits
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.quantiles import QUARTILES, exact_quantiles
from tallyhouse.sources.workspace import materialize, materialize_for_join

_PRICE_INDEX = "IF(is_baseline, 100, 100 * exp(estimate)) AS price_index"


def with_area(bids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the job's `area` to each bid, dropping bids with no matching job."""
    return join_lookup(bids, jobs.select("job_id", "area"), ["job_id"], "inner")


def price_quartiles(bids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute the min, max and exact quartiles of the price in cents, per area and bid type."""
    priced_bids = drop_missing(bids, "rev_cents").select(
        "job_id", "bid_type", "rev_cents"
    )
    area_bids = materialize_for_join(with_area(priced_bids, jobs).drop("job_id"))
    probabilities = {"min": 0, **QUARTILES, "max": 1}
    return exact_quantiles(
        area_bids, ["area", "bid_type"], "rev_cents", probabilities
    ).select(
        "area",
        "bid_type",
        col("n_values").alias("num_bids"),
        col("min").cast("int").alias("min_cents"),
        *(col(name).alias(f"{name}_cents") for name in QUARTILES),
        col("max").cast("int").alias("max_cents"),
    )


def price_outliers(
    bids: DataFrame, jobs: DataFrame, iqr_multiplier: float
) -> DataFrame:
    """Return bids more than `iqr_multiplier` IQRs below Q1 or above Q3 for their area and type.

    As in `price_quartiles`, a null area or bid type forms its own group.
    """
    group_cols = ["area", "bid_type"]
    area_bids = materialize(
        with_area(drop_missing(bids, "rev_cents").drop("time_hours"), jobs)
    )
    # A struct join key makes the join null-safe, since null fields compare as equal.
    group_key = struct(*group_cols).alias("group")
    margin = (col("q3") - col("q1")) * iqr_multiplier
    fences = exact_quantiles(area_bids, group_cols, "rev_cents", QUARTILES).select(
        group_key,
        (col("q1") - margin).alias("low_fence"),
        (col("q3") + margin).alias("high_fence"),
    )
    return (
        join_lookup(
            area_bids.select("*", group_key),
            materialize_for_join(fences),
            ["group"],
            "inner",
        )
        .where("rev_cents NOT BETWEEN low_fence AND high_fence")
        .select(
            "job_id", "provider_id", *group_cols, "rev_cents", "low_fence", "high_fence"
        )
    )


def fit_fee_and_rate(bids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Estimate each area's `base_fee` and `hourly_rate` by regressing price on proposed hours."""
    priced_bids = drop_missing(bids, "rev_cents", "time_hours").select(
        "job_id", "time_hours", cents_to_amount("rev_cents").alias("price")
    )
    fits = line_fits(with_area(priced_bids, jobs), "time_hours", "price", ["area"])
    return fits.toDF(
        "area", "num_bids", "base_fee", "hourly_rate", "rate_std_error", "r_squared"
    )


def price_terms(bids: DataFrame, jobs: DataFrame, by: str = "posted_date") -> DataFrame:
    """Regress log price on log hours, bid type, area and `by`, and return the `Term`s.

    `by` can be a column of either table, with any cardinality. Bids without a positive price and
    positive hours are excluded because the log is undefined, as are bids missing a type, an area
    or a `by` value.
    """
    valid_bids = drop_missing(bids, "time_hours", "bid_type").where(
        "rev_cents > 0 AND time_hours > 0"
    )
    log_bids = valid_bids.withColumns(
        {"log_cents": ln("rev_cents"), "log_hours": ln("time_hours")}
    )
    job_cols = ["job_id", "area"] if by in bids.columns else ["job_id", "area", by]
    model_input = join_lookup(log_bids, jobs.select(job_cols), ["job_id"], "inner")
    return factor_terms(
        model_input, "log_cents", ["log_hours"], ["bid_type", "area", by]
    )


def daily_price_index(terms: DataFrame) -> DataFrame:
    """Convert `price_terms` output to a daily price index for comparable bids (baseline = 100).

    The index is null for a day whose effect is collinear with the bid type and area effects.
    """
    return terms.where("factor = 'posted_date'").selectExpr(
        "date(level) AS posted_date",
        "n_rows AS num_bids",
        _PRICE_INDEX,
        "is_baseline",
    )


def provider_index(bids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute each provider's price index for comparable bids (most active provider = 100).

    `log_std_error` is the standard error of the log index. The index is null for a provider
    whose effect is collinear with the bid type and area effects.
    """
    terms = price_terms(bids, jobs, by="provider_id").where("factor = 'provider_id'")
    return terms.selectExpr(
        "level AS provider_id",
        "n_rows AS num_bids",
        _PRICE_INDEX,
        "std_error AS log_std_error",
        "is_baseline",
    )
