"""Monitor a running experiment from its sales and ad spend streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.experiment.arms import in_experiment
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.totals import sums
from tallyhouse.sources.tables import AD_SPEND, ASSIGNMENT, SALES
from tallyhouse.sources.versioned import KeyedTable
from tallyhouse.sources.workspace import output_folder
from tallyhouse.streaming.runner import IncrementalReport, run
from tallyhouse.streaming.stores import LiveTables

# The date is the leading key column, so a batch of recent dates can skip older stored data.
_CELL_KEY = ("obs_date", "gma")
_REPORT_KEY = ("obs_date", "gma_group")


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join sales with ad spend as both arrive and maintain daily totals per arm.

    A stream-stream join would have to keep every row in state for future matches. The joined totals
    for a city-day can be derived from each side's count and sums, so only those are stored.
    Arm assignments must not change during the experiment.
    """
    live_tables = LiveTables(spark, output_folder(spark, output_dir))
    state_dir = live_tables.state("experiment_monitor")
    arms = in_experiment(ASSIGNMENT.read(spark, data_dir))
    sales = drop_missing(SALES.stream(spark, data_dir), "obs_date", "sales")
    spend = drop_missing(AD_SPEND.stream(spark, data_dir), "obs_date", "cost_clicks")
    events = sales.selectExpr("*", "1L AS sales_n").unionByName(
        spend.selectExpr("*", "1L AS cost_n"), allowMissingColumns=True
    )
    incremental_report = IncrementalReport(
        table=KeyedTable(
            spark, f"{state_dir}/city_days", events.schema.toDDL(), _CELL_KEY
        ),
        combine=_sum_by_cell,
        report=live_tables.experiment_totals(),
        group=_REPORT_KEY,
        tally=lambda city_days: _arm_totals(city_days.join(arms, "gma")),
        present=lambda totals: totals.withColumn(
            "mean_sales", expr("total_sales / n_rows")
        ),
    )
    run(events.writeStream.foreachBatch(incremental_report.apply), state_dir, every)
    return incremental_report.report.read()


def _sum_by_cell(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_CELL_KEY).agg(*sums(*rows.drop(*_CELL_KEY).columns))


def _arm_totals(city_days: DataFrame) -> DataFrame:
    return (
        drop_missing(city_days, "sales_n", "cost_n")
        .groupBy(*_REPORT_KEY)
        .agg(
            expr("sum(sales_n * cost_n) AS n_rows"),
            expr("sum(sales * cost_n) AS total_sales"),
            expr("sum(cost_clicks * sales_n) AS total_cost"),
            expr("sum(zeroifnull(ad_clicks) * sales_n) AS total_clicks"),
        )
    )
