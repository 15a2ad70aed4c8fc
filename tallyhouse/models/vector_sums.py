"""Sum a large vector over all rows of a materialised table, as in each iteration of a model fit."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyhouse.workers import ship_package

# Partial sums are tree-aggregated until the driver has at most this many bytes to collect.
MAX_COLLECTED_BYTES = 64 * 2**20
_FAN_IN = 64

AddBatch = Callable[[pa.RecordBatch, np.ndarray], None]


class VectorAggregator:
    """Runs repeated aggregations over a table, shuffling one vector per partition instead of rows.

    Each pass collects one vector, or as many as fit in `max_bytes` (default `MAX_COLLECTED_BYTES`).
    """

    def __init__(self, rows: DataFrame, max_bytes: int | None = None):
        ship_package(rows.sparkSession)
        self._max_bytes = MAX_COLLECTED_BYTES if max_bytes is None else max_bytes
        self._tasks = max(rows.rdd.getNumPartitions(), 1)
        # Cap the partition count, or executors added later could raise it beyond what the
        # aggregation tree is sized for.
        self._rows = rows.coalesce(self._tasks)

    def add_up(self, add_batch: AddBatch, size: int) -> np.ndarray:
        """Accumulate all batches into a vector of `size` zeros using `add_batch(batch, vector)`."""
        vectors_df, n_partitions = (
            _sum_per_partition(self._rows, add_batch, size),
            self._tasks,
        )
        while n_partitions > 1 and n_partitions * size * 8 > self._max_bytes:
            n_partitions = -(-n_partitions // _FAN_IN)
            tagged_df = vectors_df.withColumn("task", spark_partition_id())
            vectors_df = _sum_per_partition(
                tagged_df.repartitionById(n_partitions, "task"), _add_vectors, size
            )
        return sum(
            (np.frombuffer(row.vector) for row in vectors_df.collect()), np.zeros(size)
        )


def _sum_per_partition(rows: DataFrame, add_batch: AddBatch, size: int) -> DataFrame:
    return rows.mapInArrow(partial(_sum_batches, add_batch, size), "vector binary")


def _sum_batches(
    add_batch: AddBatch, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size)
    for batch in batches:
        add_batch(batch, total)
    yield pa.record_batch({"vector": [total.tobytes()]})


def _add_vectors(batch: pa.RecordBatch, total: np.ndarray) -> None:
    for vector in batch["vector"]:
        total += np.frombuffer(vector.as_buffer())
