"""Test helpers for building small tables and comparing results regardless of row order."""

import csv
import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators import quantiles, skew
from tallyhouse.sources.tables import CSV_LINES, Table

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from positional rows or dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str | Table, rows: Iterable[Sequence | dict]
) -> DataFrame:
    ddl = schema.schema if isinstance(schema, Table) else schema
    return spark.createDataFrame(arrow_table(ddl, rows), ddl)


def append_parquet_file(
    data_dir: Path, table: Table, rows: pa.Table | Iterable[Sequence | dict]
) -> None:
    """Append a Parquet file to a table atomically, so readers never see a partial write."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    contents = rows if isinstance(rows, pa.Table) else arrow_table(table.schema, rows)
    filename = f"delivery-{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(contents, table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def append_csv_lines(data_dir: Path, files: dict[tuple[str, str], list[str]]) -> None:
    """Append each file's lines to `CSV_LINES` in order. `files` is keyed by (feed, filename)."""
    lines = [
        (*file, n, text)
        for file, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    append_parquet_file(
        data_dir, CSV_LINES, [(line_id, *line) for line_id, line in enumerate(lines)]
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-8."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                (
                    pytest.approx(value, rel=1e-8, abs=1e-8, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the DuckDB query result over `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        columns = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
        rows = cursor.fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_rows(df, rows)


def exported(output_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Return the CSV part files' shared header and their records, ordered by filename and line."""
    headers, records = [], []
    for path in sorted(output_dir.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file, strict=True)
        headers.append(header)
        records += rows
    assert all(header == headers[0] for header in headers)
    return headers[0], records


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by `action`, including those in threads it starts."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configs. On exit they revert to defaults, not prior values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Make small tables take the paths of large ones: many partitions, hot keys, no broadcasts."""
    settings = NO_BROADCASTS | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with with_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_ROWS_PER_SLICE", 5)
        patch.setattr(quantiles, "MAX_SORTED_ROWS", 5)
        yield


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values, then rounded floats, so rounding error does not reorder rows."""
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], floats
