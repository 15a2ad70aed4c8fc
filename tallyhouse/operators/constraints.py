"""Primary-key and not-null rules, checked as jobs because files cannot enforce them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull

from tallyhouse.errors import ConstraintError
from tallyhouse.operators.missing import any_null


def check_constraints(
    df: DataFrame, key: Sequence[str], not_null: Sequence[str] = ()
) -> DataFrame:
    """One row that says how far the table breaks its rules.

    `null_rows` lack a key or not-null column. Among rows with a complete key, `repeated_keys`
    stand on several rows, `surplus_rows` are the rows beyond one per key, and `conflicting_keys`
    stand on rows that differ.
    """
    others = [name for name in df.columns if name not in key]
    per_key = df.groupBy(*key).agg(
        count("*").alias("_rows"),
        count_if(any_null(*key, *not_null)).alias("_null_rows"),
        reduce(or_, map(_varies, others), lit(False)).alias("_conflicts"),
    )
    is_complete = ~any_null(*key)
    counts = per_key.agg(
        zeroifnull(F.sum("_rows")).alias("n_rows"),
        zeroifnull(F.sum("_null_rows")).alias("null_rows"),
        count_if(is_complete & (col("_rows") > 1)).alias("repeated_keys"),
        zeroifnull(F.sum(when(is_complete, col("_rows") - 1))).alias("surplus_rows"),
        count_if(is_complete & col("_conflicts")).alias("conflicting_keys"),
    )
    return counts.withColumn("passed", expr("null_rows = 0 AND repeated_keys = 0"))


def require_constraints(
    df: DataFrame, name: str, key: Sequence[str], not_null: Sequence[str] = ()
) -> None:
    """Raise `ConstraintError` if the table breaks a rule. Only the ruled columns are read."""
    found = check_constraints(df, key, not_null).drop("conflicting_keys").first()
    if not found.passed:
        raise ConstraintError(
            f"{name} has {found.repeated_keys} repeated value(s) of {', '.join(key)} and "
            f"{found.null_rows} row(s) with a null in {', '.join([*key, *not_null])}"
        )


def _varies(column: str) -> Column:
    """Whether a group has two values of the column, null counting as one."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
