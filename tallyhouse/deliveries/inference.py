"""Schema inference for feeds that have a header but no declared schema.

All records are scanned rather than sampled, because a single value can change a column's type.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    explode,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    transform,
    when,
)

from tallyhouse.functions.parsing import (
    split_csv_line,
    field_text,
    parse_as,
    missing_to_null,
)
from tallyhouse.sources.csv_files import plain_name

# Candidate types, narrowest first.
_NUMERIC_TYPES = ("bigint", "double")


def read_headers(lines: DataFrame, feeds: Sequence[str]) -> dict[str, list[str]]:
    """Return each feed's column names from its first delivered header, if it can be parsed."""
    headers = (
        lines.where(col("feed").isin(*feeds) & (col("line_no") == 1))
        .groupBy("feed")
        .agg(min_by("line_text", "line_id").alias("header"))
        .select("feed", transform(split_csv_line("header"), field_text))
    )
    return {
        feed: [plain_name(name or "") for name in names]
        for feed, names in headers.collect()
        if names
    }


def get_well_formed_records(
    lines: DataFrame, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return `feed` and `fields` for records with valid quoting and their header's field count."""
    field_count = lit(None)
    for feed, names in headers.items():
        field_count = when(col("feed") == feed, len(names)).otherwise(field_count)
    records = lines.where(col("feed").isin(list(headers)) & (col("line_no") > 1))
    parsed = records.select("feed", split_csv_line("line_text").alias("fields"))
    # Filter with explode, because predicate pushdown would make Spark split each line twice.
    valid_fields = explode(when(array_size("fields") == field_count, array("fields")))
    return parsed.select("feed", valid_fields.alias("fields"))


def infer_columns(
    records: DataFrame, headers: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Return each feed column's ordinal, name, inferred type, and non-null and null counts."""
    fields = records.select("feed", posexplode("fields").alias("position", "field"))
    values = fields.withColumn("value", _value(col("field")))
    counts = values.groupBy("feed", "position").agg(
        F.count("value"),
        count_if(isnull("value")),
        *(F.count(parse_as("value", data_type)) for data_type in _NUMERIC_TYPES),
    )
    column_stats = {
        (feed, position): stats for feed, position, *stats in counts.collect()
    }

    columns = []
    for feed, names in headers.items():
        for position, name in enumerate(names):
            non_null_count, null_count, *parsed_counts = column_stats.get(
                (feed, position), (0, 0)
            )
            matching_types = (
                data_type
                for data_type, count in zip(_NUMERIC_TYPES, parsed_counts)
                if count == non_null_count > 0
            )
            columns.append(
                {
                    "feed": feed,
                    "ordinal": position + 1,
                    "column_name": name,
                    "data_type": next(matching_types, "string"),
                    "present": non_null_count,
                    "missing": null_count,
                }
            )
    return columns


def apply_inferred_schema(
    records: DataFrame, feed: str, columns: Sequence[dict]
) -> DataFrame:
    """Return one feed's records with the column names and types from `infer_columns`."""
    feed_columns = [column for column in columns if column["feed"] == feed]
    exprs: dict[str, Column] = {}
    for position, column in enumerate(feed_columns):
        name = column["column_name"]
        # Headers may contain empty or duplicate column names, but tables cannot.
        while not name or name in exprs:
            name += f"_{column['ordinal']}"
        exprs[name] = (
            _value(get("fields", position)).cast(column["data_type"]).alias(name)
        )
    return records.where(col("feed") == feed).select(*exprs.values())


def _value(field: Column) -> Column:
    return missing_to_null(field_text(field))
