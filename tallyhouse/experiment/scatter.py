"""Summaries of ad cost against sales on days with clicks, aggregated for plotting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from tallyhouse.experiment.panel import city_days, summarize_paired_cells
from tallyhouse.functions.flags import equal_width_bin
from tallyhouse.models.moments import compute_moments, rounding_tolerance_sql
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.missing import drop_missing

DEFAULT_BINS = 20


def compute_histogram_2d(
    spend: DataFrame, sales: DataFrame, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count cost-sales pairs in `bins` equal-width bins between each axis's min and max.

    Each feed is binned and aggregated before the join, so a city-day yields at most bins**2 rows.
    """
    spend = _filter_rows_with_clicks(spend)
    cost_low, cost_high, sales_low, sales_high = _get_axis_bounds(
        summarize_paired_cells(city_days(spend, sales))
    )
    cost_bins = _aggregate_by_bin(
        spend, "cost_clicks", "cost", cost_low, cost_high, bins
    )
    sales_bins = _aggregate_by_bin(sales, "sales", "sales", sales_low, sales_high, bins)
    return (
        join_null_safe(cost_bins, sales_bins, ["gma", "obs_date"], "inner")
        .groupBy("cost_bin", "sales_bin")
        .agg(
            expr("sum(cost_n * sales_n) AS n_rows"),
            expr("sum(cost_sum * sales_n) / sum(cost_n * sales_n) AS mean_cost"),
            expr("sum(sales_sum * cost_n) / sum(cost_n * sales_n) AS mean_sales"),
        )
    )


def compute_correlation(spend: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row with the pair count, means, sample covariance and Pearson correlation."""
    pairs = summarize_paired_cells(city_days(_filter_rows_with_clicks(spend), sales))
    sum_squares_columns = {"cost": "cost_spread", "sales": "sales_spread"}
    return _correlation_from_moments(
        compute_moments(
            pairs, ["cost", "sales"], weight="pairs", spread=sum_squares_columns
        )
    )


def build_axis_bound_exprs() -> list[Column]:
    """Build aggregate expressions for the min and max of both axes over a merged panel."""
    is_valid_point = expr(
        "ad_clicks > 0 AND cost_clicks IS NOT NULL AND sales IS NOT NULL"
    )
    return [
        agg_fn(when(is_valid_point, col(column))).alias(f"{axis}_{name}")
        for axis, column in (("cost", "cost_clicks"), ("sales", "sales"))
        for name, agg_fn in (("min", F.min), ("max", F.max))
    ]


def summarize_panel(
    panel: DataFrame, cells: DataFrame, bins: int = DEFAULT_BINS
) -> tuple[DataFrame, DataFrame]:
    """Compute a stored panel's 2D histogram and correlation, using the axis bounds in `cells`."""
    points = drop_missing(_filter_rows_with_clicks(panel), "cost_clicks", "sales")
    cost = col("cost_clicks")
    sales = col("sales")
    bounds = _get_axis_bounds(cells)
    histogram = points.groupBy(
        equal_width_bin(cost, *bounds[:2], bins).alias("cost_bin"),
        equal_width_bin(sales, *bounds[2:], bins).alias("sales_bin"),
    ).agg(
        count("*").alias("n_rows"),
        avg(cost).alias("mean_cost"),
        avg(sales).alias("mean_sales"),
    )
    return histogram, _correlation_from_moments(
        compute_moments(points, ["cost_clicks", "sales"])
    )


def _get_axis_bounds(cells: DataFrame) -> tuple[float, float, float, float]:
    bound_exprs = (
        F.min("cost_min"),
        F.max("cost_max"),
        F.min("sales_min"),
        F.max("sales_max"),
    )
    return cells.agg(*bound_exprs).first()


def _correlation_from_moments(moments: DataFrame) -> DataFrame:
    both_have_variance = (
        f"s_0_0 > {rounding_tolerance_sql(0)} AND s_1_1 > {rounding_tolerance_sql(1)}"
    )
    return moments.selectExpr(
        "n AS n_rows",
        "mean_0 AS mean_cost",
        "mean_1 AS mean_sales",
        "try_divide(s_0_1, n - 1) AS covariance",
        f"IF({both_have_variance}, s_0_1 / sqrt(s_0_0) / sqrt(s_1_1), NULL) AS pearson_r",
    )


def _filter_rows_with_clicks(df: DataFrame) -> DataFrame:
    return df.where(col("ad_clicks") > 0)


def _aggregate_by_bin(
    df: DataFrame, column: str, axis: str, low: float, high: float, bins: int
) -> DataFrame:
    """Count and sum values per city, day and bin. Out-of-range values are unpaired and dropped."""
    bin_index = equal_width_bin(col(column), low, high, bins).alias(f"{axis}_bin")
    return (
        df.where(col(column).between(low, high))
        .groupBy("gma", "obs_date", bin_index)
        .agg(count("*").alias(f"{axis}_n"), F.sum(column).alias(f"{axis}_sum"))
    )
