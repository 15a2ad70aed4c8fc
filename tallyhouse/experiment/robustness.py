"""Robustness checks for the ROAS estimate and validity checks for the experiment."""

from datetime import date, timedelta
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.experiment import CONTROL, TEST
from tallyhouse.experiment.roas import (
    FEATURES,
    LABEL,
    SPEND_TERM_INDEX,
    city_means,
    filter_complete_cities,
)
from tallyhouse.models.distributions import t_critical
from tallyhouse.models.linear import LinearFit, least_squares
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.quantiles import QUARTILES, exact_quantiles


def compute_robust_interval(cities: DataFrame, fit: LinearFit, level: float) -> dict:
    """Return the ROAS with White's heteroskedasticity-robust (HC1) standard error and interval."""
    summary = {"cities": fit.n_rows, "roas": fit.estimates[SPEND_TERM_INDEX]}
    if not fit.df_residual:
        return summary
    influence = fit.sensitivity("cost_test") * (col(LABEL) - fit.prediction())
    (variance,) = filter_complete_cities(cities).agg(F.sum(F.pow(influence, 2))).first()
    std_error = sqrt(variance * fit.n_rows / fit.df_residual)
    margin = t_critical(level, fit.df_residual) * std_error
    return summary | {
        "classical_std_error": fit.std_errors[SPEND_TERM_INDEX],
        "std_error": std_error,
        "ci_low": summary["roas"] - margin,
        "ci_high": summary["roas"] + margin,
    }


def compute_placebo_city_means(
    pairs: DataFrame, cutoff: date, placebo_days: int
) -> DataFrame:
    """Compute city means as if test-period spend occurred in the `placebo_days` before the cutoff.

    Later ads cannot have affected those sales, so any estimated effect indicates bias in the method.
    """
    is_pre = col("obs_date") < cutoff
    placebo_means = city_means(pairs.where(is_pre), cutoff - timedelta(placebo_days))
    test_spend = city_means(pairs.where(~is_pre), cutoff).select("gma", "cost_test")
    return placebo_means.select("gma", "sales_pre", LABEL).join(test_spend, "gma")


def fit_by_city_size(cities: DataFrame) -> DataFrame:
    """Fit the main regression per quartile of pre-period sales, where 1 is the smallest cities."""
    complete_cities = filter_complete_cities(cities)
    boundaries = (
        exact_quantiles(complete_cities, [], "sales_pre", QUARTILES)
        .select(*QUARTILES)
        .first()
    )
    quartile = sum(
        ((col("sales_pre") > boundary).cast("int") for boundary in boundaries), lit(1)
    )
    binned_cities = complete_cities.withColumn("size_quartile", quartile)
    return least_squares(binned_cities, LABEL, FEATURES, ["size_quartile"]).select(
        "size_quartile",
        col("n_rows").alias("cities"),
        col("means")[0].alias("mean_sales_pre"),
        col("estimates")[SPEND_TERM_INDEX].alias("roas"),
        col("std_errors")[SPEND_TERM_INDEX].alias("std_error"),
    )


def daily_lift(sales: DataFrame, assignment: DataFrame, cutoff: date) -> DataFrame:
    """Compute each arm's daily sales index and the test arm's lift over control.

    The index is sales relative to the same cities' pre-period baseline. Lift should be near zero
    before the cutoff and rise from the cutoff onward.
    """
    valid_sales = drop_missing(sales, "obs_date", "sales")
    pre_sales = valid_sales.where(col("obs_date") < cutoff)
    baselines = pre_sales.groupBy("gma").agg(avg("sales").alias("usual"))
    daily_sales = valid_sales.groupBy("gma", "obs_date").agg(
        avg("sales").alias("sales")
    )

    def compute_sales_index(arm: int) -> Column:
        in_arm = col("gma_group") == arm
        return try_divide(
            *(F.sum(when(in_arm, col(name))) for name in ("sales", "usual"))
        )

    return (
        daily_sales.join(baselines.join(assignment, "gma"), "gma")
        .groupBy("obs_date")
        .agg(
            compute_sales_index(CONTROL).alias("control_index"),
            compute_sales_index(TEST).alias("test_index"),
        )
        .withColumn("lift", try_divide("test_index", "control_index") - 1)
    )


def compute_compliance(
    spend: DataFrame, assignment: DataFrame, cutoff: date
) -> DataFrame:
    """Count advertising cities and sum spend per arm, before and during the test.

    Unassigned cities are grouped under a null arm.
    """
    is_pre = col("obs_date") < cutoff
    cost = col("cost_clicks")
    city_spend = (
        drop_missing(spend, "obs_date", "cost_clicks")
        .groupBy("gma")
        .agg(
            F.sum(when(is_pre, cost)).alias("early"),
            F.sum(when(~is_pre, cost)).alias("during"),
        )
    )
    return (
        city_spend.join(assignment, "gma", "full")
        .groupBy("gma_group")
        .agg(
            count("*").alias("cities"),
            count_if(col("early") > 0).alias("early_cities"),
            count_if(col("during") > 0).alias("advertising_cities"),
            zeroifnull(F.sum("early")).alias("early_cost"),
            zeroifnull(F.sum("during")).alias("test_cost"),
        )
    )
