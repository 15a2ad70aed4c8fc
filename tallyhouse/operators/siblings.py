"""Comparisons between rows that share a key, without a quadratic self-join.

A correlated EXISTS compares every pair of rows within a key. The key's minimum and maximum
give the same result in one aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lead, lit, struct, when

from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.skew import find_hot_keys


def split_by_earlier_period(
    df: DataFrame, key: str, period: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key occurs in an earlier period and the rest. Null is never earlier."""
    with_first_df = with_group_aggregates(df, [key], F.min(period).alias("_first"))
    has_earlier = coalesce(col(period) > col("_first"), lit(False))
    later_df = with_first_df.where(has_earlier)
    first_df = with_first_df.where(~has_earlier)
    return later_df.select(*df.columns), first_df.select(*df.columns)


def drop_conflicting_rows(df: DataFrame, key: str, value: str) -> DataFrame:
    """Drop rows whose value differs from another row with the same key. Nulls never conflict."""
    flagged_df = with_group_aggregates(
        df, [key], (F.min(value) != F.max(value)).alias("_varies")
    )
    has_conflict = isnotnull(value) & coalesce("_varies", lit(False))
    return flagged_df.where(~has_conflict).select(*df.columns)


def with_neighbor(
    df: DataFrame, key: str, order: Sequence[str], offset: int
) -> DataFrame:
    """Add a `neighbor` struct with the row `offset` positions ahead within the key, or null.

    This is a skew-safe `lead` or `lag`. Non-skewed keys use a single window, and hot keys use a
    self-join on row number. `order` must have no ties within a key.
    """
    hot_keys = find_hot_keys(df, [key])
    row_struct = struct(*df.columns)
    window = Window.partitionBy(key).orderBy(*order)
    neighbor = when(isnotnull(key), lead(row_struct, offset).over(window))
    non_skewed_df = df.where(~hot_keys.includes_row()).withColumn("neighbor", neighbor)
    if not hot_keys:
        return non_skewed_df
    numbered_df = number_rows(df.where(hot_keys.includes_row()), [key, *order])
    shifted_row_no = (col("row_no") - offset).alias("row_no")
    shifted_df = numbered_df.select(key, shifted_row_no, row_struct.alias("neighbor"))
    return non_skewed_df.unionByName(
        numbered_df.join(shifted_df, [key, "row_no"], "left").drop("row_no")
    )
