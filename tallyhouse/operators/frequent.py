"""Find a column's frequent values (heavy hitters) without counting every distinct value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode

from tallyhouse.operators.missing import drop_missing


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values in at least `min_support` of the non-null rows, with `n_rows` and `total_rows`.

    A Misra-Gries sketch yields at most 2 / `min_support` candidates, including every frequent
    value. A second pass counts those exactly and puts all other values in one group, so shuffle
    size does not grow with the column's cardinality.
    """
    values_df = drop_missing(df, column).select(column)
    sketch_df = values_df.freqItems([column], min_support / 2).toDF("candidates")
    candidates_df = sketch_df.select(explode("candidates").alias("_candidate"))
    counts_df = (
        values_df.join(
            broadcast(candidates_df), col(column) == col("_candidate"), "left"
        )
        .groupBy(col("_candidate").alias(column))
        .agg(count("*").alias("n_rows"))
        .withColumn("total_rows", F.sum("n_rows").over(Window.partitionBy()))
    )
    return drop_missing(counts_df, column).where(
        col("n_rows") / col("total_rows") >= min_support
    )
