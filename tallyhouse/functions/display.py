"""Number formatting for exported reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, greatest, length, lit, lpad

from tallyhouse.functions import ColumnOrName, as_column


def pad_left(value: ColumnOrName, width: int) -> Column:
    """Left-pad to `width` characters without truncating. Null is treated as an empty string."""
    text = coalesce(as_column(value).cast("string"), lit(""))
    return lpad(text, greatest(length(text), lit(width)), " ")


def affix(value: ColumnOrName, prefix: str = "", suffix: str = "") -> Column:
    """Add a prefix and a suffix to the value, preserving nulls."""
    return concat(lit(prefix), as_column(value).cast("string"), lit(suffix))


def as_percent(rate: ColumnOrName) -> Column:
    """Format a percentage, e.g. `46.10 %`."""
    return affix(_round_two_decimals(rate), suffix=" %")


def as_dollars(amount: ColumnOrName) -> Column:
    """Format a dollar amount, e.g. `$1640.00` or `$-0.50`."""
    return affix(_round_two_decimals(amount), prefix="$")


def _round_two_decimals(value: ColumnOrName) -> Column:
    return as_column(value).cast("decimal(20,2)")
