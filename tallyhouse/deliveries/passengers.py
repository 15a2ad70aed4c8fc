"""Ingestion of delivered passenger records into the training and holdout tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, isnull, when

from tallyhouse.deliveries.headed import parse_by_header
from tallyhouse.deliveries.records import OK, is_ok, mark_duplicate_keys
from tallyhouse.sources.tables import HOLDOUT, TRAINING, Table

FEED = "passengers"
TABLES = (TRAINING, HOLDOUT)
LOADED = "loaded"

# Maps each column to its header name in the source files.
_HEADERS = {
    "passenger_id": "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "ticket": "Ticket",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}


def validate_passengers(lines: DataFrame) -> DataFrame:
    """Parse the passenger feed with `parse_by_header` and add `status` and `is_labelled`.

    The status is the first of `malformed`, `missing_id` and `repeated_key` that applies, otherwise
    `loaded`. Only the first record for each ID across all files is loaded. A record is labelled if
    its file has the label column, even if its own label is null.
    """
    parsed = parse_by_header(
        lines.where(col("feed") == FEED), TRAINING.columns, _HEADERS
    )
    status = (
        when(col("malformed"), "malformed")
        .when(isnull("passenger_id"), "missing_id")
        .otherwise(OK)
    )
    is_labelled = array_position("header", _HEADERS["survived"]) > 0
    records = parsed.withColumns({"status": status, "is_labelled": is_labelled}).drop(
        "header"
    )
    validated = mark_duplicate_keys(records, TRAINING)
    return validated.withColumn(
        "status", when(is_ok(), LOADED).otherwise(col("status"))
    )


def as_table(records: DataFrame, table: Table) -> DataFrame:
    """Return the loaded records for `table`: labelled for training, unlabelled for holdout."""
    matches_table = col("is_labelled") == ("survived" in table.columns)
    return records.where((col("status") == LOADED) & matches_table).select(
        *table.columns
    )


def doubtful(records: DataFrame) -> DataFrame:
    """Return rejected, truncated or partly unparseable records with their location and status."""
    flagged = records.where(
        f"status != '{LOADED}' OR absent_fields > 0 OR unreadable > 0"
    )
    return flagged[
        "file_name", "line_no", "line_text", "status", "absent_fields", "unreadable"
    ]
