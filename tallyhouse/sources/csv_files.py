"""Read and write RFC 4180 CSV files with headers: inner quotes are doubled and nothing is trimmed.

Each read starts with a validation pass over the lines. It rejects malformed quoting that Spark
tolerates and locates multiline records; see `csv_blocks`. Large files are read in parallel with or
without such records. Lines end in LF or CRLF, or in a bare CR if all files in the read use it.

Fields are read as strings first and cast afterwards. Spark's own conversion parses `2015-03` as a
date, and lets a single irregular value change how the whole column is read.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    raise_error,
    when,
)

from tallyhouse.errors import InputError
from tallyhouse.functions.parsing import (
    MISSING_MARKERS,
    matches_type_sql,
    record_values_sql,
)
from tallyhouse.sources.csv_blocks import (
    STRIP_LINE_ENDING_SQL,
    Layout,
    find_layout,
    detect_line_ending,
    read_lines,
)
from tallyhouse.sources.folders import require_replaceable

_log = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, the reader defaults this to NUL and drops that character from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With column pruning enabled, the reader does not validate a record's field count.
_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
}

# Bit flags for the inferred types, in order of preference. Only a missing value matches them all.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4}
_ANY_TYPE = sum(_TYPE_BITS.values())

_MISSING = ("", *MISSING_MARKERS)


def read_csv_typed(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read CSV columns by position and cast them to the declared types. Empty fields become null.

    Stray quotes and blank lines are rejected eagerly. A record with the wrong number of fields,
    or a value that does not strictly match its type, fails any job that reads the record.
    """
    ending = detect_line_ending(spark, path)
    lines_df = read_lines(spark, path, ending)
    layout = find_layout(lines_df, ending, allow_blank_lines=len(column_types) == 1)
    if layout.needs_stitching:
        fields_df = _split_fields(
            layout.records().where("NOT is_header"),
            list(column_types),
            len(column_types),
        )
    else:
        fields_df = _read_native(spark, path, list(column_types), layout)

    checks = ["true"]
    for name, data_type in column_types.items():
        if data_type != "string":
            value_sql = f"`{name}`"
            is_valid = f"{matches_type_sql(value_sql, data_type)} AND try_cast({value_sql} AS {data_type}) IS NOT NULL"
            error_sql = f"raise_error(_file || ' has a {name} that is no {data_type}: ' || {value_sql})"
            checks.append(f"IF({value_sql} IS NULL OR {is_valid}, true, {error_sql})")
    cast_exprs = (
        f"try_cast(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in column_types.items()
    )
    return fields_df.where(" AND ".join(checks)).selectExpr(*cast_exprs)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as strings, naming columns with `plain_name`. All headers must match.

    Empty fields, NA, NaN and missing trailing fields become null. Blank lines are skipped.
    A record with more fields than the header is an error.
    """
    return _read_with_header(spark, path, lambda header: {})[0]


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_csv_text`, but cast each column to the first type that fits all of its values.

    Inference is lossless: a column with any non-matching value, or codes like `007`, stays a string.
    Types are inferred during the quote validation pass, which treats each line as a record. A
    second pass is needed if records require stitching or a data row starts like the header.
    """
    raw_df, layout = _read_with_header(spark, path, _type_inference_aggregates)
    files = {block.file for block in layout.blocks}
    if layout.needs_stitching or sum(block.headers for block in layout.blocks) != len(
        files
    ):
        mask_exprs = (
            f"bit_and({_type_mask_sql(f'`{name}`')})" for name in raw_df.columns
        )
        type_masks = raw_df.selectExpr(*mask_exprs).first() or ()
    else:
        column_indices = range(len(raw_df.columns))
        type_masks = [
            reduce(and_, (block[f"types_{i}"] for block in layout.blocks))
            for i in column_indices
        ]
    column_types = dict(zip(raw_df.columns, map(_type_from_mask, type_masks)))
    return raw_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in column_types.items()}
    )


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite a folder of CSV files. File name order and line order follow the order of `df`.

    Nulls are written as empty fields. Returns the record count observed during the write.
    """
    require_replaceable(df.sparkSession, path)
    observation = Observation()
    df.observe(observation, count("*").alias("records")).write.csv(
        path, "overwrite", **_DIALECT
    )
    _log.info("exported %s", path)
    return observation.get["records"]


def plain_name(header: str) -> str:
    """Normalise a header to a column name needing no quoting: `ad.Clicks` becomes `ad_clicks`."""
    return re.sub(r"[^a-z0-9]", "_", header.lower())


def _read_native(
    spark: SparkSession, path: str, column_names: Sequence[str], layout: Layout
) -> DataFrame:
    """Produce the same output as `_split_fields` with Spark's CSV reader, reading each file once."""

    def read_by_size(comparison: str, **options: object) -> DataFrame:
        reader = spark.read.schema(
            ", ".join(f"`{name}` string" for name in column_names)
        )
        fields_df = reader.options(**_DIALECT, **_STRICT_OPTIONS, **options).csv(path)
        filtered_df = fields_df.where(
            f"_metadata.file_size {comparison} {layout.unsplit_bytes}"
        )
        return filtered_df.selectExpr("*", "_metadata.file_path AS _file")

    if not layout.unsplit_bytes:
        return read_by_size(">")
    unsplit_df = read_by_size("<=", multiLine=True, lineSep="\n")
    has_larger_files = any(
        block.file_size > layout.unsplit_bytes for block in layout.blocks
    )
    return unsplit_df.union(read_by_size(">")) if has_larger_files else unsplit_df


def _read_with_header(
    spark: SparkSession,
    path: str,
    build_aggregates: Callable[[Sequence[str]], dict[str, str]],
) -> tuple[DataFrame, Layout]:
    """Return the `read_csv_text` DataFrame and the layout of the files.

    `build_aggregates(header)` supplies extra per-block aggregates over each line's `fields`.
    """
    fields_df = spark.read.csv(path, enforceSchema=False, **_DIALECT)
    header = fields_df.columns
    ending = detect_line_ending(spark, path)
    fields_col = expr(record_values_sql(STRIP_LINE_ENDING_SQL))
    lines_df = read_lines(spark, path, ending).withColumn("fields", fields_col)
    layout = find_layout(
        lines_df, ending, True, width="max(size(fields))", **build_aggregates(header)
    )

    if layout.needs_stitching:
        header = spark.read.csv(path, multiLine=True, **_DIALECT).columns
        fields_df = _split_fields(
            _drop_headers(header, layout.records()),
            list(map(plain_name, header)),
            at_least=1,
        )
        fields_df = fields_df.select(*fields_df.columns[:-1])
    elif malformed_files := [
        block.file for block in layout.blocks if block.width > max(len(header), 1)
    ]:
        raise InputError(
            f"{malformed_files[0]} has a record with more fields than the header"
        )
    column_names = list(map(plain_name, header))
    nullify_exprs = (
        f"IF(`{name}` IN {_MISSING}, NULL, `{name}`) AS `{name}`"
        for name in column_names
    )
    return fields_df.toDF(*column_names).selectExpr(*nullify_exprs), layout


def _drop_headers(header: Sequence[str], records_df: DataFrame) -> DataFrame:
    """Filter out header records. The read fails if any of them does not match `header`."""
    # Spark names unnamed columns by position: `_c0`, `_c1` and so on.
    actual_header_sql = f"transform({record_values_sql('text')}, (name, n) -> lower(IF(name = '', '_c' || n, name)))"
    header_matches = expr(actual_header_sql) == array(
        *(lower(lit(name)) for name in header)
    )
    mismatch_error = raise_error(
        concat("file", lit(f" has another header than {header}"))
    )
    return records_df.where(
        when(~col("is_header"), True)
        .when(header_matches, False)
        .otherwise(mismatch_error)
    )


def _split_fields(
    records_df: DataFrame, column_names: Sequence[str], at_least: int
) -> DataFrame:
    """Split each record into the named columns, followed by `_file`. Empty fields become null."""
    has_valid_size = (
        f"size(fields) >= {at_least} AND size(fields) <= {len(column_names)}"
    )
    error_sql = "raise_error(concat_ws(': ', file || ' has a malformed record', text))"
    # The generator blocks predicate pushdown, so each record is split once and always validated.
    return (
        records_df.selectExpr(
            "*", f"transform({record_values_sql('text')}, f -> nullif(f, '')) AS fields"
        )
        .selectExpr(
            "file",
            f"explode(IF({has_valid_size}, array(fields), {error_sql})) AS fields",
        )
        .selectExpr(
            *(f"get(fields, {i}) AS `{name}`" for i, name in enumerate(column_names)),
            "file AS _file",
        )
    )


def _type_inference_aggregates(header: Sequence[str]) -> dict[str, str]:
    """Build aggregates that count header-like lines and compute column type masks over the rest."""
    first_column_hex = "".join(header[:1]).encode().hex()
    is_header = f"get(fields, 0) <=> string(X'{first_column_hex}')"
    masks = enumerate(_type_mask_sql(f"get(fields, {i})") for i in range(len(header)))
    type_aggregates = {
        f"types_{i}": f"bit_and(IF({is_header}, {_ANY_TYPE}, {mask}))"
        for i, mask in masks
    }
    return {"headers": f"count_if({is_header})", **type_aggregates}


def _type_mask_sql(value_sql: str) -> str:
    """Return SQL for the `_TYPE_BITS` mask of the types that can hold a value without loss."""
    bigint_bit, double_bit, date_bit = _TYPE_BITS.values()
    is_finite = f"abs(try_cast({value_sql} AS double)) < double('inf')"
    double_mask_sql = (
        f"IF({matches_type_sql(value_sql, 'double')} AND {is_finite}, {double_bit}, 0)"
    )
    # Checking for a decimal point or hyphen first means most values need only one regex match.
    return f"""
        CASE WHEN {value_sql} IS NULL OR {value_sql} IN {_MISSING} THEN {_ANY_TYPE}
             WHEN contains({value_sql}, '.') THEN {double_mask_sql}
             WHEN contains({value_sql}, '-') AND {matches_type_sql(value_sql, "date", is_padded=False)}
                 THEN nvl2(try_cast({value_sql} AS date), {date_bit}, 0)
             WHEN NOT {matches_type_sql(value_sql, "bigint")} THEN {double_mask_sql}
             WHEN startswith({value_sql}, '0') AND {value_sql} != '0' THEN 0
             WHEN try_cast({value_sql} AS bigint) IS NOT NULL THEN {bigint_bit | double_bit}
             ELSE {double_mask_sql}
        END"""


def _type_from_mask(mask: int | None) -> str:
    if mask in (None, _ANY_TYPE):
        return "string"
    return next((name for name, bit in _TYPE_BITS.items() if mask & bit), "string")
