"""Prefiltering of unmatched rows before a shuffle join, when the other side cannot be broadcast.

The other side's keys go into a blocked Bloom filter, with all bits of a key in one 64-bit word.
The words form a table of bounded size, built by an aggregate and applied by a broadcast join. Spark
injects its own runtime filter only for plain equality and for a side that it estimates to be tiny.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
)

# The false positive rate is about 1 in 200 at 4 keys per word, and about 1 in 6 at 16.
MAX_WORDS = 2**22
_KEYS_PER_WORD = 4
_SATURATION_KEYS_PER_WORD = 32

# The six hash bits starting at each offset select one bit of the key's word.
_BIT_OFFSETS = (40, 46, 52, 58)


def apply_bloom_filter(
    rows: DataFrame, build_df: DataFrame, key_hash: Column, key_count: int
) -> DataFrame:
    """Return all rows whose key is in `build_df`, plus some false positives.

    Args:
        key_hash: a 64-bit hash of the join key, valid for both tables.
        key_count: an upper bound on the number of distinct keys in `build_df`. If that many would
            saturate the largest filter, none is built and all rows are returned.
    """
    if key_count > MAX_WORDS * _SATURATION_KEYS_PER_WORD:
        return rows
    word_index = pmod(
        key_hash, lit(min(MAX_WORDS, ceil((key_count + 1) / _KEYS_PER_WORD)))
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (_bit_mask(key_hash, n) for n in _BIT_OFFSETS),
    )
    filter_df = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(filter_df), might_contain, "left_semi")


def _bit_mask(key_hash: Column, place: int) -> Column:
    """Return a 64-bit mask with one bit set. A shift uses only the low six bits of its distance."""
    distance = shiftrightunsigned(key_hash, place).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), distance)
