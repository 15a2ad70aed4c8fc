"""Store results as Parquet tables and build DataFrames from small computed results."""

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.parallel import run_for_each
from tallyhouse.sources.folders import require_replaceable

_log = logging.getLogger(__name__)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as coefficients, keeping the fields in `schema`.

    Using Arrow embeds the rows in the query plan, so no Python worker is started.
    """
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back.

    The write is idempotent, even after an interrupted run.
    """
    require_replaceable(df.sparkSession, path)
    _create_writer(df, partition_by).option("partitionOverwriteMode", "static").parquet(
        path
    )
    _log.info("stored %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite the partitions present in `df` and leave the others untouched."""
    _create_writer(df, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def replace_bucketed(
    df: DataFrame, path: str, key_columns: Sequence[str], buckets: int
) -> None:
    """Like `replace_table`, but bucketed and sorted by key. A skewed bucket spans many files."""
    require_replaceable(df.sparkSession, path)
    bucketed_df = df.withColumn("_bucket", pmod(F.hash(*key_columns), lit(buckets)))
    writer = _create_writer(
        bucketed_df.hint("rebalance", "_bucket").drop("_bucket"), None
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.bucketBy(buckets, *key_columns).sortBy(*key_columns).saveAsTable(
            table_name, "parquet", path=path
        )
    _log.info("stored %s", path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: str,
    key_columns: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a table written by `replace_bucketed`, so that joins on the key need not shuffle it."""
    with _temporary_table_name(spark) as table_name:
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(key_columns)}) INTO {buckets} BUCKETS"
        )
        statement = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION :path"
        spark.sql(statement, {"path": path})
        return spark.table(table_name)


@dataclass(frozen=True)
class ResultFolder:
    """A folder of named result tables."""

    path: str

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return a DataFrame that reads it back."""
        return replace_table(df, f"{self.path}/{name}")

    def store_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently."""
        spark = next(iter(tables.values())).sparkSession
        run_for_each(spark, lambda name: self.store(name, tables[name]), tables)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _create_writer(df: DataFrame, partition_by: str | None) -> DataFrameWriter:
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    return writer.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
