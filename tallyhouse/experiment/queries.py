"""Advertising experiment jobs that read from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.experiment import (
    DEFAULT_CUTOFF,
    DEFAULT_LEVEL,
    DEFAULT_MONTH,
    TEST,
    arms,
    audit,
    panel,
    roas,
    robustness,
    scatter,
    seasonality,
)
from tallyhouse.models.instruments import fit_two_stage_least_squares
from tallyhouse.models.linear import STATISTICS_SCHEMA
from tallyhouse.sources.results import replace_table, create_small_df
from tallyhouse.sources.tables import AD_SPEND, ASSIGNMENT, SALES, read_all
from tallyhouse.sources.workspace import materialize, output_folder


def experiment_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write spend, arm and sales as one city-by-day panel, keeping unmatched rows."""
    merged = panel.merge_panel(*read_all(spark, data_dir, AD_SPEND, ASSIGNMENT, SALES))
    return replace_table(merged, f"{output_folder(spark, output_dir)}/panel")


def experiment_panel_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated panel with one row per city and day, avoiding join fan-out."""
    spend, assignment, sales = read_all(spark, data_dir, AD_SPEND, ASSIGNMENT, SALES)
    daily_panel = panel.build_deduplicated_panel(
        panel.city_days(spend, sales), assignment
    )
    return replace_table(daily_panel, f"{output_folder(spark, output_dir)}/daily_panel")


def panel_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel's missing values, distinguishing unmatched join rows from source nulls."""
    return audit.count_missing_values(_load_panel_cells(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiment's date range and the number of reporting cities per day."""
    return audit.compute_daily_coverage(_load_panel_cells(spark, data_dir))


def negative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the panel rows with negative sales for review. No analysis excludes them."""
    return audit.negative_rows(*read_all(spark, data_dir, AD_SPEND, ASSIGNMENT, SALES))


def spend_sales_grid(
    spark: SparkSession, data_dir: str, bins: int = scatter.DEFAULT_BINS
) -> DataFrame:
    """Compute a 2D histogram of ad cost against sales."""
    return scatter.compute_histogram_2d(
        *read_all(spark, data_dir, AD_SPEND, SALES), bins
    )


def spend_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between ad cost and sales on days with clicks."""
    return scatter.compute_correlation(*read_all(spark, data_dir, AD_SPEND, SALES))


def calendar_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Write daily sales with phase, month and weekday indicators, partitioned by arm."""
    features = arms.calendar_features(
        *read_all(spark, data_dir, SALES, ASSIGNMENT), cutoff, month
    )
    path = f"{output_folder(spark, output_dir)}/calendar_features"
    return replace_table(features, path, partition_by="arm")


def arm_balance(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Check randomization balance by comparing the arms' pre-period sales."""
    return arms.compute_balance(*read_all(spark, data_dir, SALES, ASSIGNMENT), cutoff)


def city_trend_fits(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit each city's pre-period sales trend to detect pre-existing drift."""
    return arms.fit_city_trends(SALES.read(spark, data_dir), cutoff)


def approx_sales_quantiles(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute approximate quantiles of daily sales per arm and phase, without sorting."""
    return arms.compute_sales_quantiles(
        *read_all(spark, data_dir, SALES, ASSIGNMENT), cutoff
    )


def monthly_trend_by_arm(
    spark: SparkSession, data_dir: str, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Test for seasonality by regressing daily sales on month indicators within each arm."""
    fits = seasonality.fit_monthly_models(_load_daily_arm_sales(spark, data_dir), month)
    return seasonality.build_monthly_table(spark, fits)


def weekday_effect(
    spark: SparkSession, data_dir: str, arm: int = TEST, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Test for a day-of-week effect on an arm's sales within one month."""
    fit = seasonality.fit_weekday_model(
        _load_daily_arm_sales(spark, data_dir), arm, month
    )
    return seasonality.build_weekday_table(spark, fit)


def seasonality_fit_statistics(
    spark: SparkSession, data_dir: str, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Return the R-squared, residual error and F-test of the seasonal regressions."""
    daily_sales = materialize(_load_daily_arm_sales(spark, data_dir))
    fits = seasonality.fit_monthly_models(
        daily_sales, month
    ), seasonality.fit_weekday_model(daily_sales, TEST, month)
    return seasonality.build_statistics_table(spark, *fits)


def arm_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean daily sales between arms and month over month."""
    return seasonality.compare_arms_by_month(_load_daily_arm_sales(spark, data_dir))


def pre_post_means(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each city's mean pre-period sales and mean test-period sales and spend."""
    return _load_city_means(spark, data_dir, cutoff).drop("cost_pre")


def roas_estimate(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Return the main ROAS estimate, its confidence interval and the city count `n`."""
    return roas.build_summary_table(
        spark, roas.fit_roas(_load_city_means(spark, data_dir, cutoff)), level
    )


def roas_corrected(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Estimate ROAS with each city-day counted once, regardless of duplicate rows."""
    cities = roas.city_means(
        _pairs(spark, data_dir).withColumn("pairs", lit(1)), cutoff
    )
    return roas.build_summary_table(spark, roas.fit_roas(cities), level)


def roas_instrumented(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate ROAS by two-stage least squares, using arm assignment as an instrument for spend.

    Advertisers spend more where they expect higher sales, which can bias the main estimate upward.
    """
    assignment = arms.in_experiment(ASSIGNMENT.read(spark, data_dir))
    cities = _load_city_means(spark, data_dir, cutoff).join(assignment, "gma")
    fit = fit_two_stage_least_squares(
        cities, roas.LABEL, "cost_test", "gma_group", control="sales_pre"
    )
    return fit.toDF("cities", "roas", "std_error", "spend_explained")


def roas_fit_statistics(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the R-squared, residual error and F-test of the ROAS regression."""
    fit = roas.fit_roas(_load_city_means(spark, data_dir, cutoff))
    return create_small_df(spark, [fit.statistics()], STATISTICS_SCHEMA)


def roas_coefficients(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Return each ROAS regression coefficient with its t-test and confidence interval."""
    return roas.build_coefficient_table(
        spark, roas.fit_roas(_load_city_means(spark, data_dir, cutoff)), level
    )


def roas_city_residuals(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each city's residual and leverage to identify outliers and influential cities."""
    cities = materialize(_load_city_means(spark, data_dir, cutoff))
    return roas.compute_city_residuals(cities, roas.fit_roas(cities))


def roas_ratio(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate ROAS as incremental sales divided by spend, to cross-check the regression."""
    return roas.compute_ratio_estimate(
        _load_city_means(spark, data_dir, cutoff), ASSIGNMENT.read(spark, data_dir)
    )


def roas_with_pre_spend(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Estimate ROAS from the change in spend, to account for pre-period advertising."""
    complete_cities = roas.filter_complete_cities(
        _load_city_means(spark, data_dir, cutoff)
    )
    cities = materialize(
        complete_cities.withColumn("cost_change", expr("cost_test - cost_pre"))
    )
    summary = roas.summarize_roas(roas.fit_roas(cities, spend="cost_change"), level)
    return create_small_df(
        spark,
        [{**summary, "early_cities": cities.where("cost_pre > 0").count()}],
        "cities bigint, early_cities bigint, roas double, std_error double, "
        "ci_low double, ci_high double",
    )


def roas_by_day(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the running ROAS estimate for each test day, to show how it converges."""
    return roas.compute_running_estimate(_pairs(spark, data_dir), cutoff)


def roas_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROAS from daily rows with city and date fixed effects."""
    fit = roas.compute_fixed_effects_estimate(_pairs(spark, data_dir))
    return create_small_df(
        spark,
        [{**vars(fit), "cities": fit.units, "dates": fit.days, "roas": fit.slope}],
        "n_rows bigint, cities bigint, dates bigint, roas double, residual_ss double",
    )


def roas_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    level: float = DEFAULT_LEVEL,
    resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a ROAS confidence interval over cities, allowing for heteroskedasticity."""
    cities = materialize(_load_city_means(spark, data_dir, cutoff))
    estimate = roas.summarize_roas(roas.fit_roas(cities), level)
    return roas.compute_bootstrap_interval(cities, level, resamples, seed).select(
        lit(estimate["cities"]).cast("bigint").alias("cities"),
        lit(estimate["roas"]).alias("roas"),
        "*",
    )


def roas_robust_interval(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Compute a heteroskedasticity-robust ROAS confidence interval in one extra pass over cities."""
    cities = materialize(_load_city_means(spark, data_dir, cutoff))
    return create_small_df(
        spark,
        [robustness.compute_robust_interval(cities, roas.fit_roas(cities), level)],
        "cities bigint, roas double, classical_std_error double, std_error double, "
        "ci_low double, ci_high double",
    )


def roas_placebo(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    level: float = DEFAULT_LEVEL,
    days: int = 30,
) -> DataFrame:
    """Run a placebo regression on pre-period sales, where spend should have no effect."""
    cities = robustness.compute_placebo_city_means(
        _pairs(spark, data_dir), cutoff, days
    )
    return roas.build_coefficient_table(spark, roas.fit_roas(cities), level)


def roas_by_city_size(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate ROAS per city size quartile to show where spend is most effective."""
    return robustness.fit_by_city_size(
        materialize(_load_city_means(spark, data_dir, cutoff))
    )


def daily_lift(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the test arm's daily sales lift, which should appear only once the ads start."""
    return robustness.daily_lift(*read_all(spark, data_dir, SALES, ASSIGNMENT), cutoff)


def spend_compliance(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Report whether ads ran as planned: in the test arm only, and not before the cutoff."""
    return robustness.compute_compliance(
        *read_all(spark, data_dir, AD_SPEND, ASSIGNMENT), cutoff
    )


def _load_panel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.build_panel_cells(
        *read_all(spark, data_dir, AD_SPEND, ASSIGNMENT, SALES)
    )


def _load_daily_arm_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    spend, assignment, sales = read_all(spark, data_dir, AD_SPEND, ASSIGNMENT, SALES)
    return seasonality.aggregate_daily_arm_sales(
        panel.city_days(spend, sales).join(assignment, "gma")
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.dated_pairs(
        panel.city_days(*read_all(spark, data_dir, AD_SPEND, SALES))
    )


def _load_city_means(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    return roas.city_means(_pairs(spark, data_dir), cutoff)
