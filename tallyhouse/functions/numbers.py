"""Exact rounding of rates and currency amounts, and NaN-to-null normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, try_divide

from tallyhouse.functions import ColumnOrName, as_column


def known(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as a value when summing and sorting."""
    return nanvl(value, lit(None))


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers and round to two decimal places, with ties away from zero.

    Returns null for a zero denominator. Uses decimal division because a double cannot represent
    a tie such as 1.005 exactly.
    """
    decimal_ratio = try_divide(as_column(numerator).cast("decimal(20,0)"), denominator)
    return F.round(decimal_ratio, 2).cast("double")


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the count `part` as a percentage of `whole`, rounded to two decimal places."""
    return rounded_ratio(as_column(part).cast("bigint") * 100, whole)


def cents_to_amount(cents: ColumnOrName) -> Column:
    """Convert cents to currency units."""
    return as_column(cents) / 100


def mean_amount(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean price in currency units, rounded to the cent, or null if `count` is 0."""
    return rounded_ratio(total_cents, as_column(count).cast("bigint") * 100)
