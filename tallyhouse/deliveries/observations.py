"""Field-by-field parsing of delivered ad spend and sales records using each file's header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from tallyhouse.deliveries.headed import parse_by_header
from tallyhouse.sources.tables import AD_SPEND, SALES, Table

FEEDS = (AD_SPEND, SALES)
COLUMNS = AD_SPEND.columns | SALES.columns

# Maps each column to its header name in the source files.
_HEADERS = {
    "gma": "gma",
    "obs_date": "date",
    "ad_clicks": "ad.clicks",
    "cost_clicks": "cost.clicks",
    "sales": "sales",
}


def parse_observations(lines: DataFrame) -> DataFrame:
    """Parse the ad spend and sales feeds with `parse_by_header`."""
    feed_lines = lines.where(col("feed").isin([table.name for table in FEEDS]))
    return parse_by_header(feed_lines, COLUMNS, _HEADERS).drop(
        "header", "absent_fields"
    )


def to_table_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return one feed's records with a non-null city, projected to the table's columns."""
    return records.where((col("feed") == table.name) & isnotnull("gma")).select(
        *table.columns
    )


def get_flagged_records(records: DataFrame) -> DataFrame:
    """Return rejected or partially loaded records with their location, raw text and reason."""
    reason = (
        when(col("malformed"), "malformed")
        .when(isnull("gma"), "missing_city")
        .when(col("unreadable") > 0, "unreadable_value")
    )
    annotated = records.select(
        "feed", "file_name", "line_no", "line_text", reason.alias("reason")
    )
    return annotated.where(isnotnull("reason"))
