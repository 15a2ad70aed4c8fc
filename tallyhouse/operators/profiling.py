"""Data profiling for any table: completeness, summary statistics and value frequencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType

from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.missing import nan_to_null
from tallyhouse.operators.quantiles import QUARTILES, exact_quantiles
from tallyhouse.operators.ranking import rank_by_count
from tallyhouse.sources.workspace import materialize


def column_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal, data type, row count and non-null count."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            count(name).alias("non_null"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return _aggregate_to_rows(nan_to_null(df), profiles)


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not names:
        raise ValueError("the table has no numeric column to describe")
    numeric_df = nan_to_null(df.select(*(col(name).cast("double") for name in names)))
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in names
    ]
    unpivoted_df = numeric_df.unpivot([], names, "column_name", "value")
    quartiles_df = exact_quantiles(
        unpivoted_df, ["column_name"], "value", QUARTILES
    ).drop("n_values")
    return (
        _aggregate_to_rows(numeric_df, summaries)
        .join(quartiles_df, "column_name", "left")
        .select(
            "column_name",
            "n_values",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value"
        )
    )


def missing_by_group(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """Count missing values per group and column, with each group's share of the column total."""
    null_counts = [count_if(isnull(name)).alias(name) for name in columns]
    per_group_df = (
        nan_to_null(df).groupBy(group).agg(count("*").alias("n_rows"), *null_counts)
    )
    unpivoted_df = materialize(
        per_group_df.unpivot([group, "n_rows"], columns, "column_name", "missing")
    )
    # Safe to broadcast: one row per column.
    totals_df = broadcast(
        unpivoted_df.groupBy("column_name").agg(F.sum("missing").alias("_total"))
    )
    return unpivoted_df.join(totals_df, "column_name").select(
        group,
        "column_name",
        "n_rows",
        "missing",
        (col("missing") / col("n_rows")).alias("missing_rate"),
        try_divide("missing", "_total").alias("share_of_missing"),
    )


def count_levels(
    df: DataFrame, factors: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows` grouped by `factor`, non-null `level` (as a string) and the `by` columns.

    Rows are first counted per combination of levels, so only those counts are unpivoted.
    """
    levels_df = df.select(*by, *(level.alias(name) for name, level in factors.items()))
    counts_df = levels_df.groupBy(*levels_df.columns).agg(count("*").alias("n_rows"))
    string_df = counts_df.withColumns(
        {name: col(name).cast("string") for name in factors}
    )
    return (
        string_df.unpivot([*by, "n_rows"], list(factors), "factor", "level")
        .where(isnotnull("level"))
        .groupBy("factor", "level", *by)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def value_counts(df: DataFrame, factors: Mapping[str, Column]) -> DataFrame:
    """Return each factor's levels with `n_rows` and `level_rank` (1 for the most frequent)."""
    ranked_df = rank_by_count(
        materialize(count_levels(df, factors)), ["factor"], "n_rows"
    )
    return ranked_df.select(
        "factor", "level", "n_rows", col("rank").cast("int").alias("level_rank")
    )


def compute_drift(
    old_df: DataFrame, new_df: DataFrame, factors: Mapping[str, Column]
) -> DataFrame:
    """Measure each factor's distribution drift and count the levels found only in `new_df`.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    old_counts_df = count_levels(old_df, factors).withColumnRenamed("n_rows", "old")
    new_counts_df = count_levels(new_df, factors).withColumnRenamed("n_rows", "new")
    levels_df = materialize(
        old_counts_df.join(new_counts_df, ["factor", "level"], "full").fillna(0)
    )
    totals = F.sum("old").alias("all_old"), F.sum("new").alias("all_new")
    share_diff = try_divide("new", "all_new") - try_divide("old", "all_old")
    return (
        with_group_aggregates(levels_df, ["factor"], *totals)
        .groupBy("factor")
        .agg(
            count("*").alias("levels"),
            count_if(col("old") == 0).alias("unseen_levels"),
            F.sum(expr("IF(old = 0, new, 0)")).alias("unseen_rows"),
            (F.sum(F.abs(share_diff)) / 2).alias("distance"),
        )
    )


def _aggregate_to_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass and return one row per struct."""
    return df.agg(array(*summaries).alias("_summaries")).select(inline("_summaries"))
