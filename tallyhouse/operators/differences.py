"""Row-level diff between two snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

CHANGE_TYPES = ("added", "removed")


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each distinct changed row with its `change` (added or removed) and count in `copies`.

    Comparison is null-safe, and NaN equals NaN. Map-side partial aggregation runs before the single
    shuffle, so heavily duplicated rows do not cause skew.
    """
    signed_df = before_df.withColumn("_net", lit(-1)).unionByName(
        after_df.withColumn("_net", lit(1))
    )
    net_df = (
        signed_df.groupBy(*before_df.columns)
        .agg(F.sum("_net").alias("_net"))
        .where("_net != 0")
    )
    change_type = when(col("_net") > 0, CHANGE_TYPES[0]).otherwise(CHANGE_TYPES[1])
    return net_df.select(
        *before_df.columns, F.abs("_net").alias("copies"), change_type.alias("change")
    )
