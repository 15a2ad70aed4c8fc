"""Deterministic, size-limited sampling for model training."""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def draw(df: DataFrame, rows: int, by: str) -> DataFrame:
    """Sample up to `rows` rows, deduplicated on `by` and selected deterministically by its hash.

    A limit alone would send that many rows from every partition to a single task. To avoid this,
    the input is counted and prefiltered to slightly more than the requested number of rows.
    """
    fraction = (rows + 4 * sqrt(rows)) / max(df.count(), 1)
    key_hash = xxhash64(by)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .dropDuplicates([by])
        .orderBy(key_hash)
        .limit(rows)
    )
