"""Indicators and categories derived from raw columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, least, lit, nullif, substring, when

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.numbers import known


def indicator(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def flag(*conditions: Column) -> Column:
    """Return 1 if all conditions are true, or 0 if any is false or null.

    Conditions on two columns produce their interaction term.
    """
    return when(reduce(and_, conditions), 1).otherwise(0)


def all_zero_flag(columns: Sequence[str]) -> Column:
    """Return 1 if all the given columns are 0, otherwise 0."""
    return flag(*(col(name) == 0 for name in columns))


def first_char(text: ColumnOrName) -> Column:
    """Return the first character, or null for a null or empty string."""
    return nullif(substring(text, 1, 1), lit(""))


def bucketize(
    value: ColumnOrName, upper_bounds: Mapping[str, float], last_label: str
) -> Column:
    """Return the label of the first upper bound greater than the value, or else `last_label`.

    Bounds must be in ascending order. Null and NaN values yield null.
    """
    value = known(value)
    label = when(value.isNull(), None)
    for name, upper_bound in upper_bounds.items():
        label = label.when(value < upper_bound, name)
    return label.otherwise(last_label)


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the zero-based bin index of a value in [low, high]. `high` falls in the last bin."""
    if low == high:
        return lit(0)
    return least(
        floor(num_bins * (value - low) / (high - low)), lit(num_bins - 1)
    ).cast("int")


def predicted_class(probability: Column) -> Column:
    """Round a probability to class 0 or 1 using half-even rounding, so exactly 0.5 yields 0."""
    return indicator(probability > 0.5)
