"""Detect CSV record boundaries per file block, including records with multiline quoted fields.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside quotes. Here, each block collects the few lines that open or close a quoted
field. The running parity of those lines across a file's blocks gives each block's initial quote
state, which determines the lines that belong to the same record. Only those lines are shuffled;
every other line is a complete record and stays in its partition.

The shuffle is skipped if multiline records occur only in files too small to be worth splitting.

For files with bare CR line endings, CR and LF are swapped until the records have been assembled,
so the same grammar applies to all files.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import groupby
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.errors import InputError
from tallyhouse.sizing import is_broadcastable, max_partition_bytes
from tallyhouse.sources.folders import read_first_bytes
from tallyhouse.sources.results import create_small_df
from tallyhouse.sources.workspace import cached, materialize

# Broadcast the positions of up to this many lines to stitch. Above that, use a sort-merge join.
MAX_BROADCAST_LINES = 2_000_000

# By default, Spark does not split files up to this size either.
MAX_UNSPLIT_BYTES = 4 * 2**20

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

_HEADER_BYTES = 2**14
_HEADER_WITH_BARE_CR = re.compile(rb'(?:"[^"]*+"|[^"\r\n]++)*+\r(?!\n)')

# RFC 4180 grammar: quoted content, a single field, and zero or more comma-terminated fields.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|[^",\r]*+)'
_FIELDS = rf"(?:{_FIELD},)*+"

# Line patterns, by where the line is inside quotes: at neither end, its end, its start, or both.
_COMPLETE_RECORD = rf"{_FIELDS}{_FIELD}\r?"
_RECORD_START = rf'{_FIELDS}"{_QUOTED}'
_RECORD_END = rf'{_QUOTED}"(?:,{_COMPLETE_RECORD}|\r?)'
_RECORD_CONTINUATION = rf'{_QUOTED}(?:",{_RECORD_START})?'

# A line whose first unescaped quote Spark would treat as closing a field, if one were already open.
_LENIENT_RECORD_END = rf'{_QUOTED}"[\x00-\x20]*+(?:,(?s:.*+))?'

# Expressions on the `line` column. This module uses SQL strings, which reach the JVM in one call.
STRIP_LINE_ENDING_SQL = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
_IS_BLANK = r"(line < '!' AND line RLIKE r'\A[\x00-\x20]*+\z')"

# Valid marker sequences for a block that starts outside or inside quotes. Each line that is not a
# complete record has a marker: `(` opens, `)` closes, `|` can do either, and `-` continues.
_VALID_FROM_OUTSIDE_QUOTES = r"(?:[(|]-*+[)|])*+(?:[(|]-*+)?"
_VALID_FROM_INSIDE_QUOTES = rf"-*+(?:[)|]{_VALID_FROM_OUTSIDE_QUOTES})?"


def detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return the line separator: CR if the first header ends in a bare CR, otherwise LF."""
    header_match = _HEADER_WITH_BARE_CR.match(
        read_first_bytes(spark, path, _HEADER_BYTES)
    )
    return "\r" if header_match and header_match.end() < _HEADER_BYTES else "\n"


def read_lines(spark: SparkSession, path: str, ending: str) -> DataFrame:
    """Read each `line` with its `file`, `file_size`, block `start` and an increasing `id`."""
    return spark.read.text(path, lineSep=ending).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS id",
        f"{_swap_line_endings('value', ending)} AS line",
    )


@dataclass(frozen=True)
class Layout:
    """Record boundaries and block statistics for a set of CSV files.

    Attributes:
        lines: the result of `read_lines`.
        ending: the line separator from `detect_line_ending`.
        blocks: one row per block, with `file`, `start` and the aggregates passed to `find_layout`.
        parts: the `start` and `id` of each line in a header or multiline record, with the `record`
            it belongs to. None if there is nothing to stitch.
        stitching_tasks: the partition count for stitching: how many blocks those lines would fill.
        unsplit_bytes: files up to this size should be read unsplit instead of being stitched.
    """

    lines: DataFrame
    ending: str
    blocks: Sequence[Row]
    parts: DataFrame | None = None
    stitching_tasks: int = 0
    unsplit_bytes: int = 0

    @property
    def needs_stitching(self) -> bool:
        """Whether the files must be read with `records` instead of Spark's CSV reader."""
        return self.parts is not None

    def records(self) -> DataFrame:
        """Return the `file`, `text` and `is_header` of every record. Requires `needs_stitching`.

        The text excludes the line ending. It is null if stitched lines do not form a valid record.
        """
        single_line_df = self.lines.join(
            self.parts, ["start", "id"], "left_anti"
        ).where(f"NOT {_IS_BLANK}")
        concat_sql = r"array_join(sort_array(collect_list(struct(start, id, line))).line, '\n') AS line"
        stitched_df = (
            self.lines.join(self.parts, ["start", "id"])
            .repartition(self.stitching_tasks, "record")
            .groupBy("file", "record")
            .agg(expr(concat_sql), expr("bool_or(is_header) AS is_header"))
            .selectExpr(
                "file",
                f"IF({_full_match_sql(_COMPLETE_RECORD)}, {STRIP_LINE_ENDING_SQL}, NULL)",
                "is_header",
            )
        )
        output_columns = (
            "file",
            f"{STRIP_LINE_ENDING_SQL} AS text",
            "false AS is_header",
        )
        records_df = single_line_df.selectExpr(*output_columns).union(stitched_df)
        return records_df.withColumn(
            "text", expr(_swap_line_endings("text", self.ending))
        )


def find_layout(
    lines: DataFrame, ending: str, allow_blank_lines: bool, **aggregates: str
) -> Layout:
    """Find record boundaries in one pass, also computing the given SQL `aggregates` per block.

    Unsplit reads are disabled when blank lines are allowed, as Spark would skip only empty ones.
    They are also disabled for CR line endings, which Spark would replace inside quoted fields.

    Raises:
        InputError: a file has a stray or unclosed quote, a carriage return that is neither quoted
            nor at the end of a line, or a blank line that is not allowed.
    """
    spark = lines.sparkSession
    min_partitions = _get_min_partitions(spark)
    allow_unsplit = ending == "\n" and not allow_blank_lines
    max_unsplit_bytes = (
        min(MAX_UNSPLIT_BYTES, max_partition_bytes(lines)) if allow_unsplit else 0
    )
    # Only stitching reuses the summary, and rereading small files is faster than caching it.
    cache_context = nullcontext if is_broadcastable(lines) else cached
    with cache_context(
        _summarise_blocks(lines, allow_blank_lines, max_unsplit_bytes, aggregates)
    ) as summary_df:
        blocks = sorted(
            summary_df.drop("toggles").collect(), key=lambda row: (row.file, row.start)
        )
        open_record_ids = list(_find_open_records(blocks))
        file_sizes = [
            block.file_size
            for block in blocks
            if block.n_toggles or block.has_inner_return
        ]
        unsplit_bytes = max(file_sizes, default=0)
        if all(
            block.reads_unsplit for block in blocks if block.file_size <= unsplit_bytes
        ):
            return Layout(lines, ending, blocks, unsplit_bytes=unsplit_bytes)
        boundaries_df = materialize(
            summary_df.select("start", "first_id", "last_id", "header_id", "toggles")
        )

    # Lines are identified by position, so pin the file splits in case the executor count changes.
    spark.conf.set(_MIN_PARTITIONS_SETTING, min_partitions)
    open_records = (
        {"first_id": block.first_id, "opened": opened}
        for block, opened in zip(blocks, open_record_ids)
        if opened is not None
    )
    parts_df = _build_parts(
        boundaries_df,
        create_small_df(spark, open_records, "first_id bigint, opened bigint"),
    )
    part_counts = list(map(_count_parts, blocks, open_record_ids))
    num_tasks = ceil(
        sum(count / _count_lines(block) for count, block in zip(part_counts, blocks))
    )
    join_strategy = "broadcast" if sum(part_counts) <= MAX_BROADCAST_LINES else "merge"
    return Layout(lines, ending, blocks, parts_df.hint(join_strategy), num_tasks)


def _summarise_blocks(
    lines: DataFrame, allow_blank_lines: bool, max_unsplit_bytes: int, aggregates: dict
) -> DataFrame:
    """Aggregate the lines into one summary row per block.

    `toggles` holds the ids of the lines that open or close a multiline record.
    `unlike_the_end` counts the lines whose quote state differs from that at the end of the block.
    `reads_unsplit` is true if the file is small and Spark would parse these lines the same way.
    """
    # Most lines skip the regex, as they contain neither a quote nor an embedded carriage return.
    has_embedded_cr = rf"contains({STRIP_LINE_ENDING_SQL}, '\r')"
    is_incomplete = f"""(contains(line, '"') OR {has_embedded_cr}) AND NOT {_full_match_sql(_COMPLETE_RECORD)}"""
    needs_marker = (
        is_incomplete if allow_blank_lines else f"{is_incomplete} OR {_IS_BLANK}"
    )
    marker_sql = f"""
        CASE WHEN {_full_match_sql(_RECORD_START)} THEN IF({_full_match_sql(_RECORD_END)}, '|', '(')
             WHEN {_full_match_sql(_RECORD_END)} THEN ')'
             WHEN {_full_match_sql(_RECORD_CONTINUATION)} THEN '-'
             ELSE '?'
        END AS mark"""
    spark_may_misparse = rf"endswith(line, '\r') OR {_full_match_sql(_LENIENT_RECORD_END)} AND {_full_match_sql(_COMPLETE_RECORD)}"
    base_aggregates = {
        "file_size": "max(file_size)",
        "reads_unsplit": f"bool_and(file_size <= {max_unsplit_bytes} AND NOT ({spark_may_misparse}))",
        "first_id": "min(id)",
        "last_id": "max(id)",
        "header_id": f"min(IF(start = 0 AND NOT {_IS_BLANK}, id, NULL))",
        "has_inner_return": f"bool_or({has_embedded_cr})",
        "marks": f"sort_array(collect_list(IF({needs_marker}, struct(id, {marker_sql}), NULL)))",
    }
    summary_sql = ", ".join(
        f"{aggregate} AS {name}"
        for name, aggregate in (base_aggregates | aggregates).items()
    )
    marker_sequence_sql = "array_join(block.marks.mark, '')"
    blocks_df = lines.groupBy("file", "start").agg(
        expr(f"struct({summary_sql}) AS block")
    )
    return blocks_df.selectExpr(
        "file",
        "start",
        "block.*",
        f"{_full_match_sql(_VALID_FROM_OUTSIDE_QUOTES, marker_sequence_sql)} AS sound_from_outside",
        f"{_full_match_sql(_VALID_FROM_INSIDE_QUOTES, marker_sequence_sql)} AS sound_from_inside",
        "filter(block.marks, line -> line.mark != '-').id AS toggles",
    ).selectExpr(
        "* EXCEPT (marks)",
        "size(toggles) AS n_toggles",
        "try_element_at(toggles, -1) AS last_toggle",
        "aggregate(toggles, 0L, (others, id) -> id - first_id - others) AS unlike_the_end",
    )


def _find_open_records(blocks: Sequence[Row]) -> Iterator[int | None]:
    """For each block, yield the first line id of the record still open at its start, or None."""
    for file, file_blocks in groupby(blocks, lambda block: block.file):
        opened = None
        for block in file_blocks:
            yield opened
            starts_in_quotes = opened is not None
            if not (
                block.sound_from_inside
                if starts_in_quotes
                else block.sound_from_outside
            ):
                raise InputError(
                    f"{file} has broken quoting, a stray line ending or a blank line"
                )
            if block.n_toggles:
                opened = (
                    block.last_toggle
                    if (starts_in_quotes + block.n_toggles) % 2
                    else None
                )
        if opened is not None:
            raise InputError(f"{file} has a quote that is never closed")


def _build_parts(blocks_df: DataFrame, open_records_df: DataFrame) -> DataFrame:
    """Build `Layout.parts`. Each pair of `bounds` is a record's first and last line in a block."""
    bounds_sql = """
        CASE WHEN opened IS NOT NULL THEN array(first_id)
             WHEN header_id IS NULL OR array_contains(toggles, header_id) THEN array()
             ELSE array(header_id, header_id)
        END || toggles || array(last_id)"""
    spans_sql = """
        transform(sequence(1, size(bounds) - 1, 2), n -> struct(
            bounds[n - 1] AS low, bounds[n] AS high,
            coalesce(IF(n = 1, opened, NULL), bounds[n - 1]) AS record))"""
    return (
        blocks_df.join(open_records_df, "first_id", "left")
        .withColumn("bounds", expr(bounds_sql))
        .where("size(bounds) > 1")
        .selectExpr("start", "header_id", f"inline({spans_sql})")
        .selectExpr("*", "explode(sequence(low, high)) AS id")
        .selectExpr("start", "id", "record", "id <=> header_id AS is_header")
    )


def _count_parts(block: Row, opened: int | None) -> int:
    """Return an upper bound on the number of rows `_build_parts` produces for the block."""
    ends_in_quotes = ((opened is not None) + block.n_toggles) % 2
    num_lines_in_end_state = _count_lines(block) - block.unlike_the_end
    return (
        (num_lines_in_end_state if ends_in_quotes else block.unlike_the_end)
        + block.n_toggles
        + 1
    )


def _count_lines(block: Row) -> int:
    return block.last_id - block.first_id + 1


def _get_min_partitions(spark: SparkSession) -> str:
    """Return the session's current minimum partition count for splitting a large input."""
    configured = spark.conf.get(_MIN_PARTITIONS_SETTING, None)
    default = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    return configured or default or str(spark.sparkContext.defaultParallelism)


def _swap_line_endings(text: str, ending: str) -> str:
    return text if ending == "\n" else rf"translate({text}, '\r\n', '\n\r')"


def _full_match_sql(pattern: str, text: str = "line") -> str:
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"
