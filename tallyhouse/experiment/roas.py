"""Return on ad spend (ROAS): incremental sales per additional unit of spend.

The main estimate regresses each city's mean test-period sales on its mean pre-period sales, which
control for baseline demand, and on its mean spend. The spend coefficient is the ROAS. The other
estimators in this module cross-check that result.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    percentile,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyhouse.experiment import CONTROL, TEST
from tallyhouse.models.bootstrap import resampled_moments
from tallyhouse.models.fixed_effects import FixedEffectsFit, fit_two_way
from tallyhouse.models.linear import LinearFit, fit_linear, solve
from tallyhouse.models.moments import compute_moments, compute_running_moments
from tallyhouse.operators.missing import drop_missing
from tallyhouse.sources.results import create_small_df

LABEL = "sales_test"
FEATURES = ("sales_pre", "cost_test")

# Index of the spend coefficient in the estimates; the intercept is at index 0.
SPEND_TERM_INDEX = 2


def city_means(pairs: DataFrame, cutoff: date) -> DataFrame:
    """Compute each city's pair count and pair-weighted mean sales and cost for both periods.

    The test period starts on the cutoff date.
    """
    is_pre = col("obs_date") < cutoff
    return pairs.groupBy("gma").agg(
        _mean("sales", is_pre).alias("sales_pre"),
        _mean("sales", ~is_pre).alias("sales_test"),
        _mean("cost", is_pre).alias("cost_pre"),
        _mean("cost", ~is_pre).alias("cost_test"),
        F.sum(when(is_pre, col("pairs")).otherwise(0)).alias("pre_rows"),
        F.sum(when(is_pre, 0).otherwise(col("pairs"))).alias("test_rows"),
    )


def filter_complete_cities(cities: DataFrame) -> DataFrame:
    """Keep cities with both pre-period and test-period sales."""
    return drop_missing(cities, "sales_pre", "sales_test")


def fit_roas(cities: DataFrame, spend: str = "cost_test") -> LinearFit:
    """Fit the main regression on cities with data in both periods, regardless of arm."""
    return fit_linear(cities, LABEL, ["sales_pre", spend])


def summarize_roas(fit: LinearFit, level: float) -> dict:
    """Return the ROAS with its standard error, confidence interval, city count and R-squared."""
    spend_term = fit.coefficients(level)[SPEND_TERM_INDEX]
    return {
        **spend_term,
        "roas": spend_term["estimate"],
        "cities": fit.n_rows,
        "r_squared": fit.r_squared,
    }


def build_summary_table(spark: SparkSession, fit: LinearFit, level: float) -> DataFrame:
    """Return one row with the ROAS, standard error, confidence interval and city count `n`."""
    schema = "roas double, std_error double, ci_low double, ci_high double, n bigint"
    return create_small_df(
        spark, [{**summarize_roas(fit, level), "n": fit.n_rows}], schema
    )


def build_coefficient_table(
    spark: SparkSession, fit: LinearFit, level: float
) -> DataFrame:
    """Return each regression coefficient with its t-test and confidence interval at `level`."""
    return create_small_df(
        spark,
        ({**term, "cities": fit.n_rows} for term in fit.coefficients(level)),
        "term string, term_no int, estimate double, std_error double, t_value double, "
        "p_value double, ci_low double, ci_high double, significant boolean, cities bigint",
    )


def compute_city_residuals(cities: DataFrame, fit: LinearFit) -> DataFrame:
    """Compute each fitted city's prediction, residual, leverage and ad-attributed daily sales."""
    return filter_complete_cities(cities).select(
        "gma",
        fit.prediction().alias("fitted"),
        (col(LABEL) - fit.prediction()).alias("residual"),
        fit.leverage().alias("leverage"),
        (col("cost_test") * fit.estimates[SPEND_TERM_INDEX]).alias("daily_lift"),
    )


def compute_ratio_estimate(cities: DataFrame, assignment: DataFrame) -> DataFrame:
    """Divide the test arm's incremental daily sales, net of control growth, by its daily spend."""

    def sum_for_arm(column: str, arm: int) -> Column:
        return F.sum(when(col("gma_group") == arm, col(column)))

    control_growth = try_divide(
        sum_for_arm("sales_test", CONTROL), sum_for_arm("sales_pre", CONTROL)
    )
    incremental_sales = sum_for_arm("sales_test", TEST) - control_growth * sum_for_arm(
        "sales_pre", TEST
    )
    assigned_cities = filter_complete_cities(cities).join(assignment, "gma")
    return assigned_cities.agg(
        count_if(col("gma_group") == CONTROL).alias("control_cities"),
        count_if(col("gma_group") == TEST).alias("test_cities"),
        control_growth.alias("control_growth"),
        incremental_sales.alias("incremental_sales"),
        sum_for_arm("cost_test", TEST).alias("test_spend"),
        try_divide(incremental_sales, sum_for_arm("cost_test", TEST)).alias("roas"),
    )


def compute_running_estimate(pairs: DataFrame, cutoff: date) -> DataFrame:
    """Compute the main estimate as of each test day, or null where the model cannot be fitted.

    Each day a city reports, its updated means are added to the sample and its previous means are
    retracted. Accumulating these deltas gives each day's regression without a city-date cross join.
    """
    is_pre = col("obs_date") < cutoff
    city_window = Window.partitionBy("gma").orderBy("obs_date")

    def build_signed_means(frame_end: int, sign: int) -> Column:
        def running_sum(value: Column) -> Column:
            return F.sum(value).over(
                city_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        sales_pre = _mean("sales", is_pre, running_sum)
        sales_test = _mean("sales", ~is_pre, running_sum)
        # A city without pre-period sales gets sign 0: it affects no sums, but its dates are kept.
        return struct(
            when(sales_pre.isNull(), 0).otherwise(sign).alias("sign"),
            coalesce(sales_pre, sales_test).alias("sales_pre"),
            _mean("cost", ~is_pre, running_sum).alias("cost_test"),
            sales_test.alias(LABEL),
        )

    deltas = (
        pairs.withColumn(
            "change",
            array(build_signed_means(0, sign=1), build_signed_means(-1, sign=-1)),
        )
        .where(~is_pre)
        .select(col("obs_date").alias("through_date"), inline("change"))
    )
    columns = [*FEATURES, LABEL]
    daily_moments = compute_moments(deltas, columns, by=["through_date", "sign"])
    running_moments = compute_running_moments(
        daily_moments, len(columns), step="through_date", sign="sign"
    )
    return solve(running_moments, FEATURES, ["through_date"]).select(
        "through_date",
        col("n_rows").alias("cities"),
        when(col("n_rows") > len(columns), col("estimates")[SPEND_TERM_INDEX]).alias(
            "roas"
        ),
        col("std_errors")[SPEND_TERM_INDEX].alias("std_error"),
    )


def compute_fixed_effects_estimate(pairs: DataFrame) -> FixedEffectsFit:
    """Regress daily sales on daily cost with city and date fixed effects."""
    return fit_two_way(
        pairs.selectExpr(
            "gma AS unit",
            "obs_date AS day",
            "pairs AS weight",
            "cost AS x",
            "sales AS y",
            "cost_spread AS x_spread",
            "sales_spread AS y_spread",
        )
    )


def compute_bootstrap_interval(
    cities: DataFrame, level: float, resamples: int, seed: int
) -> DataFrame:
    """Return one row with the ROAS standard error and percentile interval from resampling cities.

    Unlike the classical interval, this allows large cities to have higher variance than small
    ones. Singular resamples have no estimate and are skipped.
    """
    bootstrap_moments = resampled_moments(
        cities, [*FEATURES, LABEL], "gma", resamples, seed
    )
    fits = solve(bootstrap_moments, FEATURES, ["resample"])
    roas = col("estimates")[SPEND_TERM_INDEX]
    return fits.agg(
        stddev_samp(roas).alias("std_error"),
        percentile(roas, (1 - level) / 2).alias("ci_low"),
        percentile(roas, (1 + level) / 2).alias("ci_high"),
    )


def _mean(
    column: str, in_period: Column, sum_fn: Callable[[Column], Column] = F.sum
) -> Column:
    """Average the cell means within a period, weighted by pair count."""
    weight = when(in_period, col("pairs"))
    return sum_fn(weight * col(column)) / sum_fn(weight)
