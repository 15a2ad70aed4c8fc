"""Shared storage for intermediate tables and for results with no explicit output directory.

No data lives only on an executor: after executor loss, it is reread from here or recomputed.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.sizing import is_broadcastable
from tallyhouse.sources.folders import remove_owned_folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"
LOCAL_DIR_VARIABLE = "TALLYHOUSE_LOCAL_DIR"

# Scratch folders created within the innermost `temporary_tables` block.
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_tables")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared directory accessible to all executors.

    It may be left unset only in local mode, where it falls back to the `TALLYHOUSE_LOCAL_DIR`
    environment variable and then to the Spark warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise TallyhouseError(f"set {SHARED_DIR_SETTING} to a folder on shared storage")
    return os.environ.get(LOCAL_DIR_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path in the shared directory."""
    return output_dir or f"{shared_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path, registered for cleanup by `temporary_tables`."""
    path = output_folder(spark, None)
    _temporary_paths.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory, so it survives executor loss.

    Downstream steps benefit from column pruning, and Spark plans joins using the actual size.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a join input unless Spark already considers it broadcastable.

    Spark estimates an aggregate or filter to be as large as its input. Once materialized, the rows
    are broadcast if their actual size allows, which avoids shuffling the other side.
    """
    return df if is_broadcastable(df) else materialize(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, preserving partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within the block on exit.

    A job's result may depend on these tables, so write or show it before the block ends.
    """
    scratch_paths: list[str] = []
    token = _temporary_paths.set(scratch_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in scratch_paths:
            remove_owned_folder(spark, path)
