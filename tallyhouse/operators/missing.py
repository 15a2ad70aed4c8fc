"""Helpers for normalizing missing values to null and filtering them out."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, isnull, lit, nullif

from tallyhouse.functions.numbers import known


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: known(name) for name in _get_columns_by_type(df, "double", "float")}
    )


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace-only strings are kept."""
    return df.withColumns(
        {name: nullif(name, lit("")) for name in _get_columns_by_type(df, "string")}
    )


def any_null(*columns: str) -> Column:
    """Return a condition that is true if any of the columns is null; false for no columns."""
    return reduce(or_, map(isnull, columns), lit(False))


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null or NaN.

    Unlike `dropna`, this uses a predicate that Spark can push down to a Parquet scan.
    """
    float_columns = [
        name for name in _get_columns_by_type(df, "double", "float") if name in columns
    ]
    return df.where(~reduce(or_, map(isnan, float_columns), any_null(*columns)))


def _get_columns_by_type(df: DataFrame, *data_types: str) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in data_types]
