"""The city-by-day panel of spend, arm and sales.

City and date are not a unique key in either feed, so joining sales to spend is many-to-many. Only
the merge materializes those row pairs. The analyses use one cell of counts and sums per city and
day, and derive sums over the pairs by multiplication. This avoids join fan-out from duplicate
keys: a city has at most one cell per calendar day, regardless of its row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, var_pop

from tallyhouse.operators.joins import join_natural
from tallyhouse.operators.missing import drop_missing, nan_to_null

PANEL_COLUMNS = ("gma", "obs_date", "gma_group", "ad_clicks", "cost_clicks", "sales")

# Per-cell aggregates. Spark prunes those that a query does not use.
_CELL_AGGREGATES = (
    "count(is_sales) AS sales_rows",
    "count(sales) AS sales_n",
    "sum(sales) AS sales_sum",
    "var_pop(sales) AS sales_variance",
    "min(sales) AS sales_min",
    "max(sales) AS sales_max",
    "count(is_spend) AS spend_rows",
    "count(ad_clicks) AS clicks_n",
    "count(cost_clicks) AS cost_n",
    "sum(cost_clicks) AS cost_sum",
    "var_pop(cost_clicks) AS cost_variance",
    "min(cost_clicks) AS cost_min",
    "max(cost_clicks) AS cost_max",
)


def merge_panel(spend: DataFrame, assignment: DataFrame, sales: DataFrame) -> DataFrame:
    """Join arms to sales by city and then to spend by city and day, keeping unmatched rows."""
    return nan_to_null(join_natural([spend, assignment, sales])).select(*PANEL_COLUMNS)


def merge_panel_with_source_flags(
    spend: DataFrame, assignment: DataFrame, sales: DataFrame
) -> DataFrame:
    """Merge as in `merge_panel`, adding `has_spend`, `has_assignment` and `has_sales` flags."""
    sources = {"has_spend": spend, "has_assignment": assignment, "has_sales": sales}
    merged = join_natural(
        [df.withColumn(flag, lit(True)) for flag, df in sources.items()]
    )
    return (
        nan_to_null(merged)
        .select(*PANEL_COLUMNS, *sources)
        .fillna(False, list(sources))
    )


def aggregate_daily_cells(flagged_panel: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `merge_panel_with_source_flags` output across cities by day, arm and source flags.

    Missing-value and sales totals match those of `build_panel_cells`. `extra_aggs` are additional
    aggregate expressions.
    """
    source_flags = ("has_assignment", "has_sales", "has_spend")
    cells = flagged_panel.groupBy(
        "obs_date", "gma_group", *source_flags, isnull("gma").alias("no_city")
    ).agg(
        F.max("gma").alias("gma"),
        count("*").alias("panel_rows"),
        count("sales").alias("sales_n"),
        F.sum("sales").alias("sales_sum"),
        var_pop("sales").alias("sales_variance"),
        count("ad_clicks").alias("clicks_n"),
        count("cost_clicks").alias("cost_n"),
        count_if(col("sales") < 0).alias("negative_rows"),
        *extra_aggs,
    )
    # The panel is already joined, so the fan-out multipliers are 1.
    return cells.selectExpr(
        "*",
        "bigint(has_sales) AS sales_rows",
        "bigint(has_spend) AS spend_rows",
        "1L AS sales_copies",
        "1L AS spend_copies",
    )


def panel_rows_to_pairs(panel: DataFrame) -> DataFrame:
    """Convert each complete panel row to a single pair, for use in place of `dated_pairs`."""
    complete_rows = drop_missing(panel, "obs_date", "sales", "cost_clicks")
    return complete_rows.selectExpr(
        "gma", "obs_date", "1L AS pairs", "sales", "cost_clicks AS cost"
    )


def city_days(spend: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate both feeds to one cell per city and day. Null dates form their own group."""
    return (
        _union_feeds(spend, sales)
        .groupBy("gma", "obs_date")
        .agg(*map(expr, _CELL_AGGREGATES))
    )


def build_panel_cells(
    spend: DataFrame, assignment: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build `city_days` cells with the arms and row counts they would have in the merged panel.

    A cell represents `panel_rows` rows, in which each sales row appears `sales_copies` times and
    each spend row `spend_copies` times. Arms are joined through sales, so `has_assignment` is
    false for spend-only cells, and an assigned city with no sales gets one placeholder row with a
    null date.
    """
    cities_without_sales = assignment.join(
        sales.select("gma").distinct(), "gma", "left_anti"
    )
    placeholders = cities_without_sales.selectExpr("gma", "true AS is_stand_in")
    return (
        _union_feeds(spend, sales)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("gma", "obs_date")
        .agg(*map(expr, _CELL_AGGREGATES), count("is_stand_in").alias("stand_ins"))
        .join(
            assignment.selectExpr("gma", "gma_group AS arm", "true AS assigned"),
            "gma",
            "left",
        )
        .selectExpr(
            "* EXCEPT (stand_ins, arm, assigned)",
            "assigned IS NOT NULL AND sales_rows + stand_ins > 0 AS has_assignment",
            "IF(has_assignment, arm, NULL) AS gma_group",
            "greatest(spend_rows, 1) AS sales_copies",
            "greatest(sales_rows, 1) AS spend_copies",
            "sales_copies * spend_copies AS panel_rows",
        )
    )


def build_deduplicated_panel(cells: DataFrame, assignment: DataFrame) -> DataFrame:
    """Build a panel with one row per city and day from `city_days`, joined to each city's arm.

    Only dated cells with sales or cost are kept. Duplicates are averaged, and `is_restated` flags
    the days on which their values conflict.
    """
    return (
        cells.where("obs_date IS NOT NULL AND sales_n + cost_n > 0")
        .join(assignment, "gma", "left")
        .selectExpr(
            "gma",
            "obs_date",
            "gma_group",
            "try_divide(cost_sum, cost_n) AS cost_clicks",
            "try_divide(sales_sum, sales_n) AS sales",
            "coalesce(sales_min < sales_max OR cost_min < cost_max, false) AS is_restated",
        )
    )


def summarize_paired_cells(cells: DataFrame) -> DataFrame:
    """Keep cells with both sales and cost, adding the `pairs` count and mean `sales` and `cost`.

    `sales_spread` and `cost_spread` are the pairs' sums of squared deviations from those means.
    """
    return cells.where("sales_n > 0 AND cost_n > 0").selectExpr(
        "*",
        "sales_n * cost_n AS pairs",
        "sales_sum / sales_n AS sales",
        "cost_sum / cost_n AS cost",
        "sales_variance * sales_n * cost_n AS sales_spread",
        "cost_variance * sales_n * cost_n AS cost_spread",
    )


def dated_pairs(cells: DataFrame) -> DataFrame:
    """Return `summarize_paired_cells` rows with a non-null date, the input to all ROAS estimates."""
    return summarize_paired_cells(cells).where("obs_date IS NOT NULL")


def _union_feeds(spend: DataFrame, sales: DataFrame) -> DataFrame:
    spend_rows = nan_to_null(spend).withColumn("is_spend", lit(True))
    sales_rows = nan_to_null(sales).withColumn("is_sales", lit(True))
    return spend_rows.unionByName(sales_rows, allowMissingColumns=True)
