"""Computation, formatting and CSV export of the nine standard reports."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.display import affix, as_dollars, as_percent, pad_left
from tallyhouse.marketplace import activity, bids, customers, rates
from tallyhouse.sources.csv_files import write_csv

_TOTAL_LABEL_WIDTH = 24


@dataclass(frozen=True)
class ColumnFormat:
    """Display format for a column: rendered by `style` and right-aligned if `width` is set."""

    column: str
    width: int = 0
    style: Callable[[str], Column] = affix

    def text(self) -> Column:
        """Return the column formatted as display text."""
        text = self.style(self.column)
        return pad_left(text, self.width) if self.width else text


@dataclass(frozen=True, eq=False)
class Report:
    """A named report definition.

    Attributes:
        inputs: Input names, from `jobs`, `bids`, `categories` and `job_totals` (per-job bid totals).
        compute: Takes one DataFrame per input and returns unformatted rows in report order.
        layout: Maps each header in the exported file to its column format.
    """

    name: str
    inputs: tuple[str, ...]
    compute: Callable[..., DataFrame]
    layout: Mapping[str, ColumnFormat]

    def format(self, df: DataFrame) -> DataFrame:
        """Format the computed rows as display text, using the report's headers as column names."""
        return df.select(
            *(fmt.text().alias(header) for header, fmt in self.layout.items())
        )

    def export(self, df: DataFrame, output_dir: str) -> int:
        """Overwrite the CSV directory named after the report and return the record count."""
        return write_csv(self.format(df), f"{output_dir}/{self.name}")


def _format_group_label(column: str) -> Column:
    label = pad_left(lit("Total"), _TOTAL_LABEL_WIDTH)
    return when(col("is_total"), label).otherwise(col(column))


def _format_bid_bin(column: str) -> Column:
    return affix(pad_left(column, 3), suffix=" bid(s)")


PAYMENT_FORMAT = ColumnFormat("avg_payment", 10, as_dollars)
_RATE_FORMATS = {
    "Posted Jobs": ColumnFormat("posted", 7),
    "Booked Jobs": ColumnFormat("booked", 7),
    "Booking Rate": ColumnFormat("booking_pct", 10, as_percent),
}

# Downstream consumers depend on these headers and column widths.
MONTHLY_ACTIVITY = Report(
    "monthly_activity",
    ("jobs",),
    activity.activity_by_month_of_year,
    {
        "Month": ColumnFormat("month_name"),
        "Jobs Posted": ColumnFormat("posted"),
        "Jobs Booked": ColumnFormat("booked"),
    },
)
NEW_VS_REPEAT = Report(
    "new_vs_repeat",
    ("jobs",),
    customers.new_and_repeat_by_month_of_year,
    {
        "Month": ColumnFormat("month_name"),
        "New customers": ColumnFormat("new_customers"),
        "Repeat customers": ColumnFormat("repeat_customers"),
    },
)
COHORT_CONVERSION = Report(
    "cohort_conversion",
    ("jobs",),
    activity.conversion_by_month_of_year,
    {
        "Month": ColumnFormat("month_name", 9),
        "Posted": ColumnFormat("posted", 4),
        "Booked": ColumnFormat("booked", 4),
        "% Booked": ColumnFormat("booked_pct", 8, as_percent),
        "Booked (5-day)": ColumnFormat("booked_fast", 8),
        "% Booked (5-day)": ColumnFormat("booked_fast_pct", 12, as_percent),
    },
)
BOOKING_RATE_BY_AREA = Report(
    "booking_rate_by_area",
    ("jobs",),
    lambda jobs: rates.rate_by_area(jobs).orderBy(rates.ranking_order("area")),
    {"Job Area": ColumnFormat("area", style=_format_group_label), **_RATE_FORMATS},
)
BOOKING_RATE_BY_CHANNEL = Report(
    "booking_rate_by_channel",
    ("jobs", "categories"),
    lambda *inputs: rates.rate_by_channel(*inputs).orderBy(
        rates.ranking_order("channel")
    ),
    {
        "User Category": ColumnFormat("channel", style=_format_group_label),
        **_RATE_FORMATS,
    },
)
SINGLE_BOOKING_USERS = Report(
    "single_booking_users",
    ("jobs",),
    customers.count_single_day_bookings,
    {"Users booking only 1 job": ColumnFormat("users", 13)},
)
BID_STATS = Report(
    "bid_stats",
    ("job_totals",),
    bids.payments_by_job,
    {
        "Job ID": ColumnFormat("job_id"),
        "Num bids": ColumnFormat("num_bids"),
        "Avg. Payment": PAYMENT_FORMAT,
    },
)
TOP_BIDS = Report(
    "top_bids",
    ("bids",),
    bids.highest_bids,
    {
        "Job ID": ColumnFormat("job_id"),
        "Max Bid": ColumnFormat("max_bid", 10, as_dollars),
        "Provider ID": ColumnFormat("provider_id"),
    },
)
BID_HISTOGRAM = Report(
    "bid_histogram",
    ("job_totals",),
    bids.histogram,
    {
        "Bid bin number": ColumnFormat("num_bids", style=_format_bid_bin),
        "Num. Jobs": ColumnFormat("num_jobs", 5),
    },
)

STANDING_REPORTS = (
    MONTHLY_ACTIVITY,
    NEW_VS_REPEAT,
    COHORT_CONVERSION,
    BOOKING_RATE_BY_AREA,
    BOOKING_RATE_BY_CHANNEL,
    SINGLE_BOOKING_USERS,
    BID_STATS,
    TOP_BIDS,
    BID_HISTOGRAM,
)
