"""Totals, distributions and incremental updates of grouped counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping_id, lit


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def with_total_row(detail_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Append a grand total row that sums the measures, flagged by `is_total`.

    Its other columns are null. Unlike a rollup, this adds the row even when the input is empty.
    """
    total_df = detail_df.agg(*sums(*measures)).withColumn("is_total", lit(True))
    return detail_df.withColumn("is_total", lit(False)).unionByName(
        total_df, allowMissingColumns=True
    )


def cube_grain(first: str, second: str) -> Column:
    """Label the grain of a two-column cube's rows: `first_second`, `first`, `second` or `total`."""
    labels = array(*map(lit, (f"{first}_{second}", first, second, "total")))
    return labels[grouping_id().cast("int")]


def apply_deltas(
    report_df: DataFrame,
    added_df: DataFrame,
    removed_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Incrementally update a report's sums from the sums of added and removed rows.

    Columns that exist only in the report, such as rates, are dropped.
    """
    measures = [name for name in added_df.columns if name not in keys]
    negated_df = removed_df.withColumns({name: -col(name) for name in measures})
    combined_df = (
        report_df.select(*added_df.columns).union(added_df).unionByName(negated_df)
    )
    return combined_df.groupBy(*keys).agg(*sums(*measures))
