"""Monthly and day-of-week effects on sales, and how they compare between arms."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, lower, when

from tallyhouse.experiment import ARM_NAMES, CONTROL, DEFAULT_MONTH, TEST
from tallyhouse.experiment.arms import in_experiment
from tallyhouse.functions.dates import (
    WEEKDAYS,
    month_name,
    month_start,
    months_up_to,
    weekday_name,
)
from tallyhouse.models.linear import STATISTICS_SCHEMA, LinearFit, fit_factor
from tallyhouse.models.moments import compute_moments
from tallyhouse.sources.results import create_small_df

# Sunday is the baseline.
WEEKDAY_TERMS = WEEKDAYS[:-1]

_COEFFICIENT_SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double, n_rows bigint"


def aggregate_daily_arm_sales(cells: DataFrame) -> DataFrame:
    """Compute `n_rows`, mean `sales` and the sum of squared deviations (`spread`) per arm and day.

    `cells` are city-day aggregates with their `gma_group`. Seasonal terms depend only on the date,
    so these sufficient statistics give the same fits as the full panel.
    """
    valid_cells = in_experiment(cells).where("obs_date IS NOT NULL AND sales_n > 0")
    weighted_cells = valid_cells.selectExpr(
        "gma_group",
        "obs_date",
        "sales_n * greatest(spend_rows, 1) AS n_rows",
        "sales_sum / sales_n AS sales",
        "sales_variance * n_rows AS spread",
    )
    return _pool_summaries(weighted_cells, "gma_group", "obs_date")


def fit_monthly_models(
    daily_sales: DataFrame, month: int = DEFAULT_MONTH
) -> dict[int, LinearFit]:
    """Regress each arm's sales on indicators for `month` and the preceding month.

    All other months are the baseline.
    """
    terms = months_up_to(month, count=2)
    summaries = _summarize_terms_by_arm(daily_sales, month_name("obs_date"), terms)
    return {arm: fit_factor(summaries[arm], terms) for arm in ARM_NAMES}


def fit_weekday_model(
    daily_sales: DataFrame, arm: int = TEST, month: int = DEFAULT_MONTH
) -> LinearFit:
    """Regress one arm's sales on weekday indicators for the given month of the year."""
    filtered_sales = daily_sales.where(
        (col("gma_group") == arm) & (F.month("obs_date") == month)
    )
    summaries = _summarize_terms_by_arm(
        filtered_sales, weekday_name("obs_date"), WEEKDAY_TERMS
    )
    return fit_factor(summaries[arm], WEEKDAY_TERMS)


def build_monthly_table(
    spark: SparkSession, monthly_fits: dict[int, LinearFit]
) -> DataFrame:
    """Return the coefficients of both arms' monthly models."""
    rows = (
        {"gma_group": arm, **term}
        for arm in monthly_fits
        for term in monthly_fits[arm].coefficients()
    )
    return create_small_df(spark, rows, f"gma_group int, {_COEFFICIENT_SCHEMA}")


def build_weekday_table(spark: SparkSession, weekday_fit: LinearFit) -> DataFrame:
    """Return the coefficients of the weekday model."""
    return create_small_df(spark, weekday_fit.coefficients(), _COEFFICIENT_SCHEMA)


def build_statistics_table(
    spark: SparkSession, monthly_fits: dict[int, LinearFit], weekday_fit: LinearFit
) -> DataFrame:
    """Return goodness-of-fit statistics for the monthly and weekday models."""
    fits = {f"{ARM_NAMES[arm]}_months": fit for arm, fit in monthly_fits.items()}
    fits["test_weekdays"] = weekday_fit
    rows = ({"model": name, **fit.statistics()} for name, fit in fits.items())
    return create_small_df(spark, rows, f"model string, {STATISTICS_SCHEMA}")


def compare_arms_by_month(daily_sales: DataFrame) -> DataFrame:
    """Compute each arm's mean sales and the gap between arms per calendar month.

    Changes in the means are month over month; the change in the gap is from the first month.
    """

    def compute_arm_mean(arm: int) -> Column:
        weight = when(col("gma_group") == arm, col("n_rows"))
        return (F.sum(weight * col("sales")) / F.sum(weight)).alias(
            f"{ARM_NAMES[arm]}_mean"
        )

    month = month_start("obs_date").alias("month_start")
    monthly_means = daily_sales.groupBy(month).agg(
        compute_arm_mean(CONTROL), compute_arm_mean(TEST)
    )
    month_window = Window.orderBy("month_start")
    control = col("control_mean")
    test = col("test_mean")
    return monthly_means.select(
        "*",
        (test - control).alias("arm_gap"),
        (control - lag(control).over(month_window)).alias("control_change"),
        (test - lag(test).over(month_window)).alias("test_change"),
        (test - control - first(test - control).over(month_window)).alias("gap_change"),
    )


def _pool_summaries(summaries: DataFrame, *group_columns: str) -> DataFrame:
    """Pool sales summary statistics into one row per group."""
    moments = compute_moments(
        summaries, ["sales"], group_columns, weight="n_rows", spread={"sales": "spread"}
    )
    return moments.toDF(*group_columns, "n_rows", "sales", "spread")


def _summarize_terms_by_arm(
    daily_sales: DataFrame, factor: Column, terms: Sequence[str]
) -> dict[int, dict]:
    """Collect sales summaries by arm and term. Factor levels not in `terms` form the baseline."""
    labelled_sales = daily_sales.withColumn(
        "term", when(lower(factor).isin(*terms), lower(factor))
    )
    summaries = defaultdict(dict)
    for arm, term, *summary in _pool_summaries(
        labelled_sales, "gma_group", "term"
    ).collect():
        summaries[arm][term] = summary
    return summaries
