"""Calendar names, periods and indicators."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    datediff,
    lit,
    make_date,
    trunc,
    weekday,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.flags import indicator

# Indicator names in calendar order. Hardcoded so that model terms do not depend on the locale.
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def months_up_to(month: int, count: int) -> tuple[str, ...]:
    """Return the indicator names of `count` consecutive months ending with `month` (1-12)."""
    if not 1 <= month <= len(MONTHS):
        raise ValueError(f"there is no month {month}")
    return tuple(MONTHS[index] for index in range(month - count, month))


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_name(day: ColumnOrName) -> Column:
    """Return the full English month name for a date."""
    return date_format(day, "MMMM")


def name_of_month(month_number: ColumnOrName) -> Column:
    """Return the full English name for a month number (1-12)."""
    return month_name(make_date(lit(2000), month_number, lit(1)))


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English weekday name for a date."""
    return date_format(day, "EEEE")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from `start` to `end`, negative when `end` is earlier."""
    return datediff(end, start)


def phase(day: ColumnOrName, cutoff: date) -> Column:
    """Return `pre` before the cutoff, `test` on or after it, and null for a null date."""
    day = as_column(day)
    return when(day < cutoff, "pre").when(day >= cutoff, "test")


def month_dummies(
    day: ColumnOrName, months: Sequence[str] = MONTHS
) -> dict[str, Column]:
    """One-hot encode the given months, ignoring the year. A null date yields all nulls."""
    month_number = F.month(day)
    return {name: indicator(month_number == MONTHS.index(name) + 1) for name in months}


def weekday_dummies(
    day: ColumnOrName, weekdays: Sequence[str] = WEEKDAYS
) -> dict[str, Column]:
    """One-hot encode the given weekdays. A null date yields all nulls."""
    weekday_index = weekday(day)
    return {name: indicator(weekday_index == WEEKDAYS.index(name)) for name in weekdays}
