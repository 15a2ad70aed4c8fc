"""Salted aggregation over duplicate groups, whose sizes may be heavily skewed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import pmod, xxhash64

from tallyhouse.functions import ColumnOrName
from tallyhouse.sizing import shuffle_partitions

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Total = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def with_group_totals(
    rows: DataFrame, group: str, salt_by: str, **aggregations: Total
) -> DataFrame:
    """Add the named per-group aggregates to each row. The group key must not be null.

    Each group is salted by `salt_by` to spread its aggregation and join across many tasks. Only
    one partial aggregate per salt is shuffled to a single task.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), shuffle_partitions(rows)))
    partial_totals = salted.groupBy(group, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(group)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(group_totals, [group, "_salt"]).drop("_salt")
