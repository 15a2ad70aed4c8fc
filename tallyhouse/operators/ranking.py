"""Row numbers and ranks that never put a whole table or a hot group in one task.

A window sorts each of its partitions in a single task. Data too large for that is range
partitioned into ordered blocks. Each block is processed independently, and only the block sizes
are combined.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.operators.windows import sum_preceding, unbounded_frame
from tallyhouse.sizing import shuffle_partitions
from tallyhouse.sources.workspace import checkpoint, materialize, materialize_for_join


def sort_with_salt(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows, spreading a long run of equal sort keys over several tasks."""
    salted_df = df.withColumn("_source", spark_partition_id())
    # Set the partition count: duplicates compress so well that Spark would coalesce partitions.
    partitioned_df = salted_df.repartitionByRange(
        shuffle_partitions(df), *order, "_source"
    )
    return partitioned_df.drop("_source").sortWithinPartitions(*order)


def number_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort by `order`, which must have no ties, and add a consecutive `row_no` starting at 1."""
    id_columns = {"_block": spark_partition_id(), "_id": monotonically_increasing_id()}
    blocks_df = checkpoint(df.orderBy(*order).withColumns(id_columns))
    # One row per partition: IDs are consecutive within it, so one offset maps them to row numbers.
    block_stats = sorted(
        blocks_df.groupBy("_block").agg(F.min("_id"), count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in block_stats), initial=1)
    offsets = {
        block: start - first_id
        for (block, first_id, _), start in zip(block_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets, default=0) + 1)
    )
    return blocks_df.select(
        *df.columns, expr(f"_id + array({offsets_sql})[_block] AS row_no")
    )


def get_first_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the first `limit` rows ordered by `key`, with their `row_no`."""
    head_df = df.orderBy(key).limit(limit)
    return head_df.withColumn("row_no", row_number().over(Window.orderBy(key)))


def top_per_group(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return all rows with their group's maximum value, ignoring rows missing a group or value.

    Spark applies the rank filter before the shuffle, so only each task's top rows move. All rows
    of a hot group may tie, so they are matched against its broadcast maximum without a shuffle.
    """
    valid_df = drop_missing(df, *group, value)
    rank = F.rank().over(Window.partitionBy(*group).orderBy(desc(value)))

    def filter_top_ranked(non_skewed_df: DataFrame) -> DataFrame:
        return (
            non_skewed_df.withColumn("_rank", rank)
            .where("_rank = 1")
            .select(*df.columns)
        )

    hot_keys = find_hot_keys(valid_df, group)
    if not hot_keys:
        return filter_top_ranked(valid_df)
    max_df = materialize(
        valid_df.where(hot_keys.includes_row())
        .groupBy(*group)
        .agg(F.max(value).alias(value), count("*").alias("_rows"))
        .where(col("_rows") > hot_keys.rows_per_slice)
    )
    hot_top_df = valid_df.join(broadcast(max_df), [*group, value], "left_semi")
    return filter_top_ranked(
        valid_df.join(broadcast(max_df), list(group), "left_anti")
    ).unionByName(hot_top_df)


def rank_in_group(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add `rank` (1 for the highest value, shared by ties), `group_rows` and `group_max`.

    Rows missing a group or value are dropped. Non-skewed groups use a single window; hot groups
    are ranked by their distinct values, in range-partitioned blocks.
    """
    valid_df = drop_missing(df, *group, value)
    hot_keys = find_hot_keys(valid_df, group)
    window = Window.partitionBy(*group).orderBy(desc(value))
    ranked_df = valid_df.where(~hot_keys.includes_row()).select(
        "*",
        F.rank().over(window).cast("bigint").alias("rank"),
        count("*").over(unbounded_frame(window)).alias("group_rows"),
        F.max(value).over(unbounded_frame(window)).alias("group_max"),
    )
    if not hot_keys:
        return ranked_df
    hot_df = valid_df.where(hot_keys.includes_row())
    hot_ranks_df = materialize_for_join(_rank_in_blocks(hot_df, group, value))
    return ranked_df.unionByName(
        join_lookup(hot_df, hot_ranks_df, [*group, value], "inner")
    )


def rank_by_count(
    counts_df: DataFrame,
    group: Sequence[str],
    count_col: str,
    max_rank: int | None = None,
) -> DataFrame:
    """Add `rank` by a column of row counts, descending, keeping ranks up to `max_rank` with ties.

    Counts that sum to N have fewer than sqrt(2N) distinct values, so the window over those
    values stays small regardless of the number of rows. Rows with a null group are dropped.
    """
    ties_df = counts_df.groupBy(*group, count_col).agg(count("*").alias("_ties"))
    num_larger = sum_preceding(
        "_ties", Window.partitionBy(*group).orderBy(desc(count_col))
    )
    ranks_df = ties_df.select(*group, count_col, (num_larger + 1).alias("rank"))
    if max_rank is not None:
        ranks_df = ranks_df.where(col("rank") <= max_rank)
    return join_lookup(
        counts_df, materialize_for_join(ranks_df), [*group, count_col], "inner"
    )


def _rank_in_blocks(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Compute the `rank_in_group` columns for each group and distinct value."""
    counts_df = df.groupBy(*group, value).agg(count("*").alias("_rows"))
    # Range bounds are randomly sampled, so checkpoint the blocks before two branches read them.
    blocks_df = checkpoint(
        counts_df.repartitionByRange(*group, desc(value)).withColumn(
            "_block", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group).orderBy("_block")
    offsets_df = (
        blocks_df.groupBy(*group, "_block")
        .agg(F.sum("_rows").alias("_rows"), F.max(value).alias("_top"))
        .select(
            *group,
            "_block",
            sum_preceding("_rows", group_window).alias("_earlier"),
            F.sum("_rows").over(unbounded_frame(group_window)).alias("group_rows"),
            F.max("_top").over(unbounded_frame(group_window)).alias("group_max"),
        )
    )
    block_window = Window.partitionBy(*group, "_block").orderBy(desc(value))
    rank = col("_earlier") + sum_preceding("_rows", block_window) + 1
    return blocks_df.join(offsets_df, [*group, "_block"]).select(
        *group, value, rank.alias("rank"), "group_rows", "group_max"
    )
