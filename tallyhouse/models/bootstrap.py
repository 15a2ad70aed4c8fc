"""Poisson bootstrap using per-row weights instead of materialized copies of the data."""

from collections.abc import Sequence
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from tallyhouse.models.moments import column_pairs, moments_from_sums
from tallyhouse.operators.missing import drop_missing
from tallyhouse.sizing import shuffle_partitions

# Poisson(1) CDF for 0 to 12 draws. The probability of more than 12 is about 1e-10.
_POISSON_CDF = list(accumulate(exp(-1) / factorial(draws) for draws in range(13)))


def resample(df: DataFrame, key: str, n_resamples: int, seed: int) -> DataFrame:
    """Emit each row once per `resample`, with its bootstrap weight (often 0) in `draws`.

    In a large sample the weights are Poisson with mean 1 (Hanley and MacGibbon, 2006), so rows can
    be sampled independently. Weights come from a hash of the row's unique key, which makes them
    deterministic across reruns and task retries. Aggregate by resample immediately afterwards to
    avoid materializing the exploded rows.
    """
    uniform = shiftrightunsigned(xxhash64(key, "resample", lit(seed)), 1)
    draws_sql = " + ".join(
        f"int(_uniform >= {int(prob * 2**63)}L)" for prob in _POISSON_CDF
    )
    return (
        df.repartition(shuffle_partitions(df), key)
        .withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
        .withColumn("_uniform", uniform)
        .withColumn("draws", expr(draws_sql))
        .drop("_uniform")
    )


def resampled_moments(
    df: DataFrame, columns: Sequence[str], key: str, n_resamples: int, seed: int
) -> DataFrame:
    """Compute column moments for each `resample` of the complete rows. Scans `df` twice."""
    complete_df = drop_missing(df, *columns)
    indices = range(len(columns))
    means = complete_df.agg(*(zeroifnull(avg(name)) for name in columns)).first()
    centred_df = complete_df.select(
        key, *((col(columns[i]) - means[i]).alias(f"x{i}") for i in indices)
    )
    aggregates = [
        "sum(draws) AS n",
        *(f"{means[i]!r}D AS centre_{i}" for i in indices),
        *(f"sum(draws * x{i}) AS sum_{i}" for i in indices),
        *(
            f"sum(draws * x{i} * x{j}) AS raw_{i}_{j}"
            for i, j in column_pairs(len(columns))
        ),
        *(f"sum(draws * x{i} * x{i}) AS gross_{i}" for i in indices),
    ]
    resampled_df = resample(centred_df, key, n_resamples, seed)
    sums_df = resampled_df.groupBy("resample").agg(*map(expr, aggregates))
    return moments_from_sums(sums_df, len(columns), by=["resample"])
