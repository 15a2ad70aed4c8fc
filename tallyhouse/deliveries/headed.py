"""Permissive, field-by-field parsing of delivered records using each file's own header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from tallyhouse.functions.flags import flag
from tallyhouse.functions.parsing import (
    split_csv_line,
    field_text,
    parse_observation,
    missing_to_null,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.workspace import materialize_for_join


def parse_by_header(
    lines: DataFrame, schema: Mapping[str, str], headers: Mapping[str, str]
) -> DataFrame:
    """Parse each data line into the columns of `schema`, using `headers` to locate their fields.

    Absent, empty, NA and NaN values become null. Other values that cannot be parsed as their type
    also become null and are counted in `unreadable`. `absent_fields` counts the fields a record
    lacks relative to its `header`. A record is `malformed`, with null values and zero counts, if
    its quoting is invalid, it has more fields than its header, or that header cannot be parsed.
    """
    header_names = transform(split_csv_line("line_text"), field_text)
    positions = {f"_{name}": array_position("header", headers[name]) for name in schema}
    file_headers = lines.where("line_no = 1").select(
        "file_name", header_names.alias("header")
    )

    def get_raw_value(name: str) -> Column:
        field = get("_fields", col(f"_{name}").cast("int") - 1)
        return when(~col("malformed"), field_text(field))

    absent_count = array_size("header") - array_size("_fields")
    parse_error_count = sum(
        flag(isnotnull(f"_{name}"), isnull(name)) for name in schema
    )
    return (
        join_lookup(
            lines.where("line_no > 1"),
            materialize_for_join(file_headers.withColumns(positions)),
            ["file_name"],
        )
        .withColumn("_fields", split_csv_line("line_text"))
        .withColumn("malformed", coalesce(absent_count < 0, lit(True)))
        .withColumns({f"_{name}": get_raw_value(name) for name in schema})
        .withColumns({f"_{name}": missing_to_null(f"_{name}") for name in schema})
        .withColumns(
            {
                name: parse_observation(f"_{name}", data_type)
                for name, data_type in schema.items()
            }
        )
        .select(
            *lines.columns,
            "header",
            *schema,
            greatest(absent_count, lit(0)).alias("absent_fields"),
            parse_error_count.alias("unreadable"),
            "malformed",
        )
    )
