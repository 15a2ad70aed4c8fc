"""Record-level parsing and validation of delivered lines against a table's declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from tallyhouse.functions.parsing import split_csv_line, field_text, parse_as
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.tables import Table
from tallyhouse.sources.workspace import materialize

OK = "ok"
QUARANTINE_SCHEMA = "file_name string, line_no int, line_text string, reason string"

_LINEAGE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
_PARSE_ERROR_BY_TYPE = {
    "date": "bad_date",
    "int": "bad_number",
    "bigint": "bad_number",
    "double": "bad_number",
}


def is_ok() -> Column:
    """Return a predicate for records that have passed all validation checks so far."""
    return col("status") == OK


def parse_records(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the table's feed into records with lineage columns, typed columns and a `status`.

    The status is the first of `bad_shape` (invalid quoting or field count), `bad_date` or
    `bad_number`, and `missing_id` that applies, otherwise `ok`. Each line is validated
    independently, so `lines` may be a streaming DataFrame.
    """
    reasons = (reason for _, reason in _check_fields(table))
    status = coalesce(_check_shape(table), *reasons, lit(OK))
    return _parse_fields(lines, table).select(
        *_LINEAGE_COLUMNS, status.alias("status"), *table.columns
    )


def list_validation_errors(lines: DataFrame, table: Table) -> DataFrame:
    """Return every error `parse_records` can detect, with its line, field, reason and raw value.

    A malformed record reports only `bad_shape`, under the field name `record`.
    """

    def build_error(field: str, reason: Column, raw_value: Column) -> Column:
        columns = (
            lit(field).alias("field_name"),
            reason.alias("reason"),
            raw_value.alias("raw_value"),
        )
        return when(isnotnull(reason), struct(*columns))

    record_error = build_error("record", _check_shape(table), lit(None).cast("string"))
    field_errors = [
        build_error(name, reason, col(f"_{name}"))
        for name, reason in _check_fields(table)
    ]
    errors = nvl2(record_error, array(record_error), array(field_errors))
    return (
        _parse_fields(lines, table)
        .select("*", inline(errors))
        .where(isnotnull("reason"))
        .select(
            "line_id",
            "field_name",
            "feed",
            "file_name",
            "line_no",
            "reason",
            "raw_value",
        )
    )


def mark_duplicate_keys(records: DataFrame, table: Table) -> DataFrame:
    """Mark valid records after the first for each key as `repeated_key`, across all files.

    The records are materialized, so their lines are parsed only once no matter how often the
    result is read.
    """
    records = materialize(records)
    if not table.key:
        return records
    duplicate_keys = (
        records.where(is_ok())
        .groupBy(*table.key)
        .agg(F.min("line_id").alias("_first"), count("*").alias("_records"))
        .where(col("_records") > 1)
    )
    is_duplicate = is_ok() & (col("line_id") > col("_first"))
    status = when(is_duplicate, "repeated_key").otherwise(col("status"))
    joined = join_lookup(records, materialize(duplicate_keys), table.key)
    return joined.withColumn("status", status).select(*records.columns)


def get_valid_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the valid records, projected to the table's columns."""
    return records.where(is_ok()).select(*table.columns)


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their location, raw text and rejection reason."""
    invalid = records.where(~is_ok())
    return invalid.select(
        "file_name", "line_no", "line_text", col("status").alias("reason")
    )


def _parse_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the table's feed into typed columns, keeping each raw value in `_<column>`."""
    records = lines.where((col("feed") == table.name) & (col("line_no") > 1))
    raw_values = records.withColumn("_fields", split_csv_line("line_text")).withColumns(
        {
            f"_{name}": field_text(get("_fields", i))
            for i, name in enumerate(table.columns)
        }
    )
    return raw_values.withColumns(
        {
            name: parse_as(f"_{name}", data_type)
            for name, data_type in table.columns.items()
        }
    )


def _check_shape(table: Table) -> Column:
    return when(~array_size("_fields").eqNullSafe(len(table.columns)), "bad_shape")


def _check_fields(table: Table) -> list[tuple[str, Column]]:
    """Return a (column name, error reason) pair per check. The reason is null if it passes."""
    type_checks = [
        (
            name,
            when(isnotnull(f"_{name}") & isnull(name), _PARSE_ERROR_BY_TYPE[data_type]),
        )
        for name, data_type in table.columns.items()
        if data_type in _PARSE_ERROR_BY_TYPE
    ]
    required = (*table.key, *table.not_null)
    return type_checks + [
        (name, when(isnull(f"_{name}"), "missing_id")) for name in required
    ]
