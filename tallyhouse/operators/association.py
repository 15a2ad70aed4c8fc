"""Measures of association between a binary outcome and factors or their interactions."""

from collections.abc import Mapping
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    inline,
    lit,
    log,
    nullifzero,
    sqrt,
    struct,
    try_divide,
)

from tallyhouse.functions.flags import equal_width_bin
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.profiling import count_levels
from tallyhouse.operators.totals import sums
from tallyhouse.sources.workspace import materialize

_OUTCOMES = ("positives", "negatives")


def outcome_crosstab(
    df: DataFrame, factors: Mapping[str, Column], label: str
) -> DataFrame:
    """Return `negatives`, `positives` and `positive_rate` per factor level, for labels 0 and 1."""
    counts_df = count_levels(df.where(col(label).isin(0, 1)), factors, by=[label])
    n_rows = F.sum("n_rows")
    positives = F.sum(col("n_rows") * col(label))
    return counts_df.groupBy("factor", "level").agg(
        (n_rows - positives).alias("negatives"),
        positives.alias("positives"),
        (positives / n_rows).alias("positive_rate"),
    )


def compute_calibration(
    df: DataFrame, probability: Column, label: str, n_bins: int
) -> DataFrame:
    """Compare predicted and observed positive rates in equal-width probability bins.

    `threshold` is each bin's lower bound. The true and false positive rates come from classifying
    all rows in that bin or above as positive, so together they form the ROC curve.
    """
    bins_df = df.groupBy(
        (equal_width_bin(probability, 0, 1, n_bins) / n_bins).alias("threshold")
    ).agg(
        F.count("*").alias("n_rows"),
        avg(probability).alias("mean_probability"),
        F.sum(label).alias("positives"),
    )

    def predicted_positive_rate(count: Column) -> Column:
        predicted_positives = F.sum(count).over(Window.orderBy(desc("threshold")))
        return try_divide(predicted_positives, F.sum(count).over(Window.partitionBy()))

    n_rows = col("n_rows")
    positives = col("positives")
    return bins_df.select(
        "threshold",
        "n_rows",
        "mean_probability",
        (positives / n_rows).alias("positive_rate"),
        predicted_positive_rate(positives).alias("true_positive_rate"),
        predicted_positive_rate(n_rows - positives).alias("false_positive_rate"),
    )


def screen_interactions(
    df: DataFrame, factors: Mapping[str, Column], label: str
) -> DataFrame:
    """Estimate the interaction effect for each pair of co-occurring factor levels.

    Among rows where both factors are non-null, two levels define a 2x2 contingency table.
    `log_odds_ratio` is the interaction term of a logistic model on its four cells. It and its
    `std_error` are null if any cell has no positives or no negatives.
    """
    factor_cols = ["factor_a", "factor_b"]
    joint_df = materialize(_joint_counts(df, factors, label))
    cells_df = joint_df
    for margin, keys in {
        "a": [*factor_cols, "level_a"],
        "b": [*factor_cols, "level_b"],
        "all": factor_cols,
    }.items():
        totals = (F.sum(outcome).alias(f"{outcome}_{margin}") for outcome in _OUTCOMES)
        cells_df = join_lookup(cells_df, joint_df.groupBy(*keys).agg(*totals), keys)

    def contingency_counts(outcome: str) -> list[Column]:
        both, a, b, total = (
            col(outcome + suffix) for suffix in ("", "_a", "_b", "_all")
        )
        return [nullifzero(n) for n in (both, total - a - b + both, a - both, b - both)]

    def log_cross_ratio(
        both: Column, neither: Column, only_a: Column, only_b: Column
    ) -> Column:
        return log((both / only_a) * (neither / only_b))

    positives, negatives = map(contingency_counts, _OUTCOMES)
    return cells_df.select(
        "factor_a",
        "level_a",
        "factor_b",
        "level_b",
        (col("positives") + col("negatives")).alias("n_rows"),
        (log_cross_ratio(*positives) - log_cross_ratio(*negatives)).alias(
            "log_odds_ratio"
        ),
        sqrt(reduce(add, (1 / n for n in positives + negatives))).alias("std_error"),
    )


def _joint_counts(
    df: DataFrame, factors: Mapping[str, Column], label: str
) -> DataFrame:
    """Count outcomes for each pair of factors and their non-null levels in a single pass."""
    counts_df = (
        df.where(col(label).isin(0, 1))
        .groupBy(*(level.alias(name) for name, level in factors.items()))
        .agg(F.sum(label).alias("positives"), F.sum(1 - col(label)).alias("negatives"))
    )
    keys = ("factor_a", "level_a", "factor_b", "level_b")
    pair_structs = (
        struct(lit(a), col(a).cast("string"), lit(b), col(b).cast("string")).cast(
            f"struct<{', '.join(f'{key}: string' for key in keys)}>"
        )
        for a, b in combinations(factors, 2)
    )
    pairs_df = counts_df.select(inline(array(*pair_structs)), *_OUTCOMES)
    return drop_missing(pairs_df, *keys).groupBy(*keys).agg(*sums(*_OUTCOMES))
