"""Window frame helpers. Expressions over frames of the same ordered window share a single sort."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame that covers the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_preceding(column: str, window: WindowSpec) -> Column:
    """Sum a column, which must have no nulls, over the preceding rows; 0 for the first row."""
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )
