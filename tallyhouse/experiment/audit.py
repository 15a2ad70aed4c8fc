"""Data quality checks for the merged panel: missing values, date coverage and negative sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline

from tallyhouse.operators.joins import join_many_to_many, join_lookup
from tallyhouse.operators.missing import nan_to_null
from tallyhouse.sizing import is_broadcastable
from tallyhouse.sources.workspace import materialize_for_join

NEGATIVE_COLUMNS = ("gma", "obs_date", "gma_group", "cost_clicks", "sales")

# Panel column -> (missing count per cell, predicate for cells with no row from the column's source).
_MISSING_COUNT_EXPRS = {
    "gma": ("IF(gma IS NULL, panel_rows, 0)", "false"),
    "obs_date": ("IF(obs_date IS NULL, panel_rows, 0)", "sales_rows + spend_rows = 0"),
    "gma_group": ("IF(gma_group IS NULL, panel_rows, 0)", "NOT has_assignment"),
    "ad_clicks": ("panel_rows - clicks_n * spend_copies", "spend_rows = 0"),
    "cost_clicks": ("panel_rows - cost_n * spend_copies", "spend_rows = 0"),
    "sales": ("panel_rows - sales_n * sales_copies", "sales_rows = 0"),
}


def count_missing_values(cells: DataFrame) -> DataFrame:
    """Count `missing` values and those caused by `unmatched` rows, per column and in `total`."""
    count_exprs = {
        name: (missing, f"IF({is_unmatched}, panel_rows, 0)")
        for name, (missing, is_unmatched) in _MISSING_COUNT_EXPRS.items()
    }
    count_exprs["total"] = tuple(
        " + ".join(parts) for parts in zip(*count_exprs.values())
    )
    struct_exprs = (
        f"struct('{name}' AS column_name, zeroifnull(sum({missing})) AS missing, "
        f"zeroifnull(sum({unmatched})) AS unmatched, zeroifnull(sum(panel_rows)) AS panel_rows)"
        for name, (missing, unmatched) in count_exprs.items()
    )
    return cells.agg(array(*map(expr, struct_exprs)).alias("gaps")).select(
        inline("gaps")
    )


def rows_per_day(cells: DataFrame) -> DataFrame:
    """Count total and negative-sales rows per day from the output of `aggregate_daily_cells`."""
    return cells.groupBy("obs_date").agg(
        F.sum("panel_rows").alias("n_rows"),
        F.sum("negative_rows").alias("negative_rows"),
    )


def compute_daily_coverage(cells: DataFrame) -> DataFrame:
    """Count rows and cities per day from `build_panel_cells` and add the panel's date range."""
    daily_counts = cells.groupBy("obs_date").agg(
        F.sum("panel_rows").alias("n_rows"),
        count("gma").alias("cities"),
        count_if(col("sales_n") > 0).alias("cities_with_sales"),
        count_if(col("cost_n") > 0).alias("cities_with_cost"),
    )
    global_window = Window.partitionBy()
    return daily_counts.select(
        "*",
        F.min("obs_date").over(global_window).alias("first_date"),
        F.max("obs_date").over(global_window).alias("last_date"),
    )


def negative_rows(
    spend: DataFrame, assignment: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the panel rows with negative sales.

    Sales are filtered before the join. If the result is too large to broadcast, prefiltering on
    its city and date keys still keeps most non-matching spend rows out of the shuffle.
    """
    negative_sales = sales.where(col("sales") < 0)
    costs = nan_to_null(spend.select("gma", "obs_date", "cost_clicks"))

    def join_costs(df: DataFrame) -> DataFrame:
        return join_many_to_many(
            materialize_for_join(df), costs, ["gma", "obs_date"], "left"
        )

    # If the assignment join needs a shuffle, run it before duplicate keys fan out the rows.
    if is_broadcastable(assignment):
        return join_lookup(join_costs(negative_sales), assignment, ["gma"]).select(
            *NEGATIVE_COLUMNS
        )
    return join_costs(join_lookup(negative_sales, assignment, ["gma"])).select(
        *NEGATIVE_COLUMNS
    )
