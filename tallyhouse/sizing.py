"""DataFrame size estimates for choosing between equivalent execution strategies.

These are the optimizer estimates shown by `explain("cost")`. They are based on file sizes and do
not trigger a job. Byte size is a poor proxy for row count, so they are not used to handle skew.
"""

from pyspark.sql import DataFrame


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def max_partition_bytes(df: DataFrame) -> int:
    """`spark.sql.files.maxPartitionBytes`: the most of a file that one task is meant to read."""
    return df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast join threshold."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def can_build_local_hash_map(df: DataFrame) -> bool:
    """Return whether the estimated average shuffle partition is within the broadcast threshold."""
    return _estimated_bytes(df) <= _broadcast_threshold(df) * shuffle_partitions(df)


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(df: DataFrame) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
