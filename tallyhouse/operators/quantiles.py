"""Exact quantiles per group, computed without sorting or shuffling the input rows.

A histogram locates the bins that contain the target positions. Only those bins are refined, first
into narrower bins and finally into distinct values. Every pass is a grouped count, so groups and
runs of equal values can be of any size. This usually takes two passes, and at most five.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log,
    signum,
    when,
)

from tallyhouse.operators.joins import join_many_to_many
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.windows import sum_preceding, unbounded_frame
from tallyhouse.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A bin with more rows than this is split before a task sorts it, unless all its values are equal.
MAX_SORTED_ROWS = 1_000_000


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return `n_values` and the named, linearly interpolated quantiles for each group with values.

    `df` is read twice, so materialize it first if it is expensive to compute.
    """
    if not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError(
            f"quantiles lie between 0 and 1, unlike some of {dict(quantiles)}"
        )
    positions = {
        name: (col("n_values") - 1) * float(q) for name, q in quantiles.items()
    }
    valid_df = drop_missing(df, value).select(
        *group, col(value).cast("double").alias("_value")
    )
    candidates_df = _refine_bins(valid_df, group, positions.values())
    values_df = _select_target_bins(
        candidates_df, group, col("_value"), positions.values()
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("_before") <= position, col("_low")))

    def interpolate(position: Column) -> Column:
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * (F.max(position) % 1)

    return values_df.groupBy(*group).agg(
        F.max("n_values").alias("n_values"),
        *(interpolate(position).alias(name) for name, position in positions.items()),
    )


def _init_bins(rows: DataFrame) -> DataFrame:
    """Initialize each group as a single bin with no preceding rows and an unknown size."""
    return rows.selectExpr("*", "0L AS _before", "CAST(NULL AS bigint) AS n_values")


def _refine_bins(
    rows: DataFrame, group: Sequence[str], positions: Collection[Column]
) -> DataFrame:
    """Split the target bins until they are small enough to sort, then return their rows."""
    binned_df = rows.withColumn("_first_bin", _first_bin("_value"))
    candidates_df = _init_bins(rows)
    next_bin = _first_bin("_value")
    while True:
        bins_df = materialize(
            _select_target_bins(candidates_df, group, next_bin, positions)
        )
        keyed_bins_df = bins_df.withColumn("_first_bin", _first_bin("_low"))
        candidates_df = join_many_to_many(
            binned_df, keyed_bins_df, [*group, "_first_bin"], "inner"
        )
        candidates_df = candidates_df.where("_value BETWEEN _low AND _high")
        if bins_df.where(f"_rows > {MAX_SORTED_ROWS} AND _low < _high").isEmpty():
            return candidates_df
        candidates_df = materialize(candidates_df)
        binned_df = candidates_df.select(*binned_df.columns)
        next_bin = expr("bigint(try_divide(_value - _low, _high - _low) * 65536)")


def _first_bin(value: str) -> Column:
    """Return a log-scale bin index, monotonic in the value. Bins are 0.4% wide at any magnitude."""
    # The logarithms of all finite doubles lie between -746 and 710.
    magnitude = least(log(F.abs(value)), lit(710)) + 746
    return (signum(value) * magnitude * 256).cast("bigint")


def _select_target_bins(
    rows: DataFrame,
    group: Sequence[str],
    next_bin: Column,
    positions: Collection[Column],
) -> DataFrame:
    """Split bins by `next_bin`, which increases with the value, and keep those at `positions`.

    Each bin has `_rows` rows with values from `_low` to `_high`. `_before` counts how many of its
    group's `n_values` rows are below `_low`.
    """
    bins_df = rows.groupBy(*group, "_before", "n_values", next_bin.alias("_bin")).agg(
        count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    parent_window = Window.partitionBy(*group, "_before").orderBy("_low")
    cumulative_df = bins_df.withColumns(
        {
            "_before": col("_before") + sum_preceding("_rows", parent_window),
            "n_values": coalesce(
                "n_values", F.sum("_rows").over(unbounded_frame(parent_window))
            ),
        }
    )
    start = col("_before")
    end = col("_before") + col("_rows")
    # A fractional position needs both adjacent rows for interpolation.
    conditions = ((position > start - 1) & (position < end) for position in positions)
    return cumulative_df.where(reduce(or_, conditions)).drop("_bin")
