"""Helpers for running NumPy code on size-bounded slices of Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.common.ragged import RaggedArray, run_offsets
from tallyhouse.sizing import shuffle_partitions
from tallyhouse.workers import ship_package

# Target slice size. Processing text takes tens of times its size in memory.
SLICE_BYTES = 2**20

# Spark's default is 64 MB, and the JVM and Python worker each hold several off-heap batch copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8, which Spark allows, with U+FFFD."""
    return make_valid_utf8(col(name).cast("string"))


def text_or_empty(name: str) -> Column:
    """Apply `sanitize_utf8` and replace nulls with empty strings."""
    return coalesce(sanitize_utf8(name), lit(""))


def with_batch_columns(
    df: DataFrame, source: Column, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns computed by applying `func` to each slice of `source`, without a shuffle.

    Existing columns with the same names are replaced. Only `source` is sent to Python workers.
    """
    configure_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for column in columns:
            for start, stop in _slice_bounds(column):
                yield pa.record_batch(func(column[start:stop])).to_struct_array()

    computed = compute(source)
    return df.withColumns({name: computed[name] for name in output_schema.names})


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    configure_session(df.sparkSession)

    def transform(batches: Batches) -> Batches:
        release_memory()
        return func(batches)

    return df.mapInArrow(transform, schema)


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must keep group sizes bounded."""
    configure_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def repartition_by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Distribute buckets 0, 1, ... evenly across partitions, avoiding hash partitioning skew."""
    return df.repartitionById(min(buckets, shuffle_partitions(df)), "bucket")


def map_buckets(
    df: DataFrame, buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `map_groups` on the `bucket` column, which must be an int less than `buckets`."""
    return map_groups(repartition_by_bucket(df, buckets), ["bucket"], func, schema)


def hash_bucket(buckets: int | Column, *columns: str) -> Column:
    """Hash the given columns to a bucket ID."""
    return pmod(xxhash64(*columns), buckets).cast("int")


def slices(batches: Batches, column: str) -> Batches:
    """Split batches into slices holding about `SLICE_BYTES` of `column`, or one large value."""
    for batch in batches:
        for start, stop in _slice_bounds(batch[column]):
            yield batch[start:stop]


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Group values into one row per `bucket`, with a list for each column.

    This lets Spark shuffle a few large rows instead of many small ones.
    """
    order = np.argsort(bucket, kind="stable")
    offsets = run_offsets(bucket[order])
    lists = {
        name: RaggedArray(values[order], offsets).to_lists()
        for name, values in columns.items()
    }
    return pa.table({"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **lists})


def unpack_column(rows: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column produced by `pack_by_bucket`."""
    return RaggedArray.of_lists(rows[name]).values


def bucket_count(spark: SparkSession, entries: int | None, per_bucket: int) -> int:
    """Return the bucket count for at most `per_bucket` entries each, with at least one per core."""
    return max(ceil((entries or 0) / per_bucket), spark.sparkContext.defaultParallelism)


def release_memory() -> None:
    """Release unused memory that this process's allocators have retained from earlier work."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def configure_session(spark: SparkSession) -> None:
    """Ship the package to Python workers and set the Arrow batch size if the user has not."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _slice_bounds(column: pa.Array) -> Iterator[tuple[int, int]]:
    is_list = pa.types.is_list(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    byte_sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (
        4 if is_list else 1
    )
    return pairwise(run_offsets(np.cumsum(byte_sizes) // SLICE_BYTES).tolist())
