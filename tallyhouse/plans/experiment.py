"""Pipelines for designing and analysing an advertising experiment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.experiment import (
    DEFAULT_CUTOFF,
    DEFAULT_LEVEL,
    DEFAULT_MONTH,
    audit,
    design,
    panel,
    roas,
    scatter,
    seasonality,
)
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.results import ResultFolder, replace_table, create_small_df
from tallyhouse.sources.tables import AD_SPEND, ASSIGNMENT, SALES, read_all
from tallyhouse.sources.workspace import materialize, output_folder

_SUMMARY_SCHEMA = (
    "panel_rows bigint, missing_cells bigint, first_date date, last_date date, "
    "negative_rows bigint, cities bigint, roas double, std_error double, ci_low double, "
    "ci_high double, r_squared double"
)


def experiment_design_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    seed: int = 0,
) -> DataFrame:
    """Randomly assign cities to equal-sized arms, using pairs matched on pre-cutoff sales.

    Writes the assignment table that the study reads, along with the arm sizes.
    Returns each city with its median sales, pair and arm.
    """
    results = ResultFolder(output_folder(spark, output_dir))
    medians = design.compute_city_medians(SALES.read(spark, data_dir), cutoff)
    assignments = results.store(
        "city_pairs", design.assign_matched_pairs(materialize(medians), seed)
    )
    replace_table(
        assignments.select(*ASSIGNMENT.columns), ASSIGNMENT.path(results.path)
    )
    results.store("arm_sizes", design.arm_sizes(assignments))
    return assignments


def roas_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    level: float = DEFAULT_LEVEL,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Join and audit spend, assignments and sales, test for seasonality, and estimate ROAS.

    The test period starts on `cutoff`, and `month` is the test month for the seasonality models.
    Each step's output is written as a table. Returns one row with the panel's data quality metrics
    and the return on ad spend (ROAS), with its confidence interval at the given `level`.
    """
    sources = read_all(
        spark, data_dir, AD_SPEND, ASSIGNMENT, SALES, input_format=input_format
    )
    results = ResultFolder(output_folder(spark, output_dir))
    # Join the sources once; downstream steps only filter or aggregate the saved panel.
    panel_df = results.store("panel", panel.merge_panel_with_source_flags(*sources))
    audit_metrics, roas_metrics = run_concurrently(
        spark,
        lambda: _run_descriptive_analysis(panel_df, month, results),
        lambda: _estimate_roas(panel_df, cutoff, level, results),
    )
    return results.store(
        "summary",
        create_small_df(spark, [audit_metrics | roas_metrics], _SUMMARY_SCHEMA),
    )


def _run_descriptive_analysis(
    panel_df: DataFrame, month: int, results: ResultFolder
) -> dict:
    """Write the audit, seasonality and chart tables, reusing one aggregate by arm and day."""
    cells = materialize(
        panel.aggregate_daily_cells(panel_df, *scatter.build_axis_bound_exprs())
    )
    audit_metrics, *_ = run_concurrently(
        panel_df.sparkSession,
        lambda: _audit(cells, results),
        lambda: _test_seasonality(cells, month, results),
        lambda: _store_charts(panel_df, cells, results),
    )
    return audit_metrics


def _audit(cells: DataFrame, results: ResultFolder) -> dict:
    missing_counts = results.store("missing_cells", audit.count_missing_values(cells))
    daily_counts = results.store("rows_per_day", audit.rows_per_day(cells))
    total = missing_counts.where("column_name = 'total'").first()
    summary = daily_counts.selectExpr(
        "min(obs_date) AS first_date",
        "max(obs_date) AS last_date",
        "sum(negative_rows) AS negative_rows",
    ).first()
    return {
        "panel_rows": total.panel_rows,
        "missing_cells": total.missing,
        **summary.asDict(),
    }


def _store_charts(panel_df: DataFrame, cells: DataFrame, results: ResultFolder) -> None:
    grid, correlation = scatter.summarize_panel(panel_df, cells)
    results.store_all(
        spend_sales_grid=grid,
        spend_sales_correlation=correlation,
        negative_sales=panel_df.where("sales < 0").select(*audit.NEGATIVE_COLUMNS),
    )


def _test_seasonality(cells: DataFrame, month: int, results: ResultFolder) -> None:
    spark = cells.sparkSession
    daily_sales = materialize(seasonality.aggregate_daily_arm_sales(cells))
    monthly_fits = seasonality.fit_monthly_models(daily_sales, month)
    weekday_fit = seasonality.fit_weekday_model(daily_sales, month=month)
    results.store_all(
        monthly_trend=seasonality.build_monthly_table(spark, monthly_fits),
        weekday_effect=seasonality.build_weekday_table(spark, weekday_fit),
        seasonality_statistics=seasonality.build_statistics_table(
            spark, monthly_fits, weekday_fit
        ),
        arm_contrast=seasonality.compare_arms_by_month(daily_sales),
    )


def _estimate_roas(
    panel_df: DataFrame, cutoff: date, level: float, results: ResultFolder
) -> dict:
    city_means = results.store(
        "city_means", roas.city_means(panel.panel_rows_to_pairs(panel_df), cutoff)
    )
    fit = roas.fit_roas(city_means)
    results.store(
        "coefficients", roas.build_coefficient_table(panel_df.sparkSession, fit, level)
    )
    return roas.summarize_roas(fit, level)
