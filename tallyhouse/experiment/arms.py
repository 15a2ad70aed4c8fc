"""Daily sales by experiment arm: regression features, quantiles and pre-period balance checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.experiment import ARM_NAMES, CONTROL, TEST
from tallyhouse.functions.dates import (
    days_between,
    month_dummies,
    months_up_to,
    phase,
    weekday_dummies,
)
from tallyhouse.functions.numbers import known
from tallyhouse.models.linear import line_fits
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.missing import drop_missing

FIRST_DAY = date(2014, 1, 1)
PERCENTILES = (1, 25, 50, 75, 99)

# The rank error of an approximate quantile is at most 1 / accuracy of its group's row count.
_QUANTILE_ACCURACY = 5_000


def with_arm(sales: DataFrame, assignment: DataFrame) -> DataFrame:
    """Join sales to their `gma_group`, keeping only cities in the control or test arm."""
    return join_lookup(sales, in_experiment(assignment), ["gma"], "inner")


def in_experiment(df: DataFrame) -> DataFrame:
    """Filter to rows whose `gma_group` is the control or test arm."""
    return df.where(col("gma_group").isin(CONTROL, TEST))


def calendar_features(
    sales: DataFrame, assignment: DataFrame, cutoff: date, month: int
) -> DataFrame:
    """Return sales with arm, phase, and dummies for weekdays and the three months up to `month`."""
    arm = when(col("gma_group") == TEST, ARM_NAMES[TEST]).otherwise(ARM_NAMES[CONTROL])
    labelled = with_arm(sales, assignment).select(
        "gma",
        "obs_date",
        known("sales").alias("sales"),
        arm.alias("arm"),
        phase("obs_date", cutoff).alias("phase"),
    )
    month_columns = month_dummies("obs_date", months_up_to(month, count=3))
    return labelled.withColumns(month_columns | weekday_dummies("obs_date"))


def compute_balance(sales: DataFrame, assignment: DataFrame, cutoff: date) -> DataFrame:
    """Return one row comparing the arms' pre-period city means by effect size and Welch's t."""
    city_means = _before(sales, cutoff).groupBy("gma").agg(avg("sales").alias("level"))
    agg_exprs = (
        expr(f"{statistic}(level) FILTER (WHERE gma_group = {arm}) AS {name}_{suffix}")
        for statistic, suffix in (
            ("count", "cities"),
            ("avg", "mean"),
            ("stddev_samp", "sd"),
        )
        for arm, name in ARM_NAMES.items()
    )
    mean_diff = col("test_mean") - col("control_mean")
    control_var = F.pow("control_sd", 2)
    test_var = F.pow("test_sd", 2)
    std_error = sqrt(
        control_var / col("control_cities") + test_var / col("test_cities")
    )
    return (
        city_means.join(assignment, "gma")
        .agg(*agg_exprs)
        .withColumn(
            "std_difference", try_divide(mean_diff, sqrt((control_var + test_var) / 2))
        )
        .withColumn("t_value", try_divide(mean_diff, std_error))
    )


def fit_city_trends(
    sales: DataFrame, cutoff: date, origin: date = FIRST_DAY
) -> DataFrame:
    """Fit a linear regression of pre-period sales on days since `origin` for each city."""
    pre_period = _before(sales, cutoff).withColumn(
        "day", days_between(lit(origin), "obs_date")
    )
    return line_fits(pre_period, "day", "sales", ["gma"])


def compute_sales_quantiles(
    sales: DataFrame,
    assignment: DataFrame,
    cutoff: date,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate daily sales percentiles per arm and phase using bounded-size sketches."""
    probabilities = [pct / 100 for pct in percentiles]
    group_stats = (
        with_arm(drop_missing(sales, "obs_date", "sales"), assignment)
        .groupBy("gma_group", phase("obs_date", cutoff).alias("phase"))
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("sales", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    sales_by_pct = map_from_arrays(lit(list(percentiles)), "quantiles")
    exploded = group_stats.select("*", explode(sales_by_pct).alias("pct", "sales"))
    return exploded.select("gma_group", "phase", "pct", "n_rows", "sales")


def _before(sales: DataFrame, cutoff: date) -> DataFrame:
    return drop_missing(sales, "sales").where(col("obs_date") < cutoff)
