"""Read and write a corpus as one token id stream, stored in indexed, plane-compressed chunks.

`chunks/` has one file per shard, a range of documents in key order. Each row is a chunk: a block
of `block_ids` ids (fewer at the end of a shard) as compressed planes, plus the documents it
overlaps. `index/` records each chunk's stream offset, file and row. The index is written last, so
a complete index implies a complete dataset.

Both are stored as Parquet, so Spark commits them atomically on any file system and task retries
leave no partial output. A training data loader needs only pyarrow and `planes.decompress`.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tallyhouse.errors import InputError
from tallyhouse.llm.common.batches import Batches, map_batches, slices, text_or_empty
from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.llm.tokens import planes
from tallyhouse.llm.tokens.units import ID_DTYPE
from tallyhouse.llm.tokens.vocabulary import broadcast_encoder
from tallyhouse.sources.folders import is_complete
from tallyhouse.sources.results import create_small_df

# Offsets are in tokens: `position` is relative to the shard, and `doc_offsets` to the chunk.
_CHUNK_SCHEMA = (
    "shard bigint, position bigint, n_ids bigint, n_bytes bigint, plane_bits bigint, "
    "planes array<binary>, doc_ids array<bigint>, doc_offsets array<bigint>"
)
_INDEX_SCHEMA = (
    "start bigint, n_ids bigint, shard bigint, position bigint, file string, row bigint, "
    "n_bytes bigint"
)
_PART_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, part_start bigint, ids binary"
)

# Limit the row group size: rows are large, and readers hold a whole row group in memory.
_CHUNK_FILE_OPTIONS = {"compression": "none", "parquet.block.size": 32 * 2**20}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    block_ids: int = 2**18,
    plane_bits: int = 8,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write each full text's token ids, followed by `end_id`, in ascending order of integer key.

    `folder` must be new. `plane_bits` is 8 for byte planes and 1 for bit planes. A null or empty
    text produces only `end_id`, and long texts span chunks. Null keys sort first, and rows with
    duplicate keys are all written, ordered by text. Other columns are ignored. Empty input
    produces an empty stream.
    """
    if plane_bits not in planes.PLANE_BITS or block_ids < 1:
        raise ValueError(
            f"plane_bits must be in {planes.PLANE_BITS} and block_ids positive"
        )
    spark = docs.sparkSession
    texts = docs.select(
        col(key).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    sorted_texts = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    encoder = broadcast_encoder(spark, tokenizer, end_id)
    encode = partial(
        _encode_shard_chunks,
        encoder=encoder,
        block_ids=block_ids,
        plane_bits=plane_bits,
    )
    chunks = map_batches(sorted_texts, encode, _CHUNK_SCHEMA)
    chunks.write.options(**_CHUNK_FILE_OPTIONS).parquet(f"{folder}/chunks")
    _build_index(_read_chunks(spark, folder)).write.parquet(f"{folder}/index")


def read_chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each chunk's stream offset `start`, `n_ids`, `n_bytes`, `file` and `row`."""
    if not is_complete(spark, f"{folder}/index"):
        raise InputError(f"{folder} holds no complete token files")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, stream offset `start`, `n_tokens` and `ids`.

    Only the documents that span chunks are shuffled.
    """
    index = read_chunk_index(spark, folder)
    chunks = _with_global_start(_read_chunks(spark, folder), index)
    complete_docs = map_batches(
        chunks, partial(_document_parts, whole=True), _PART_SCHEMA
    )
    fragments = map_batches(chunks, partial(_document_parts, whole=False), _PART_SCHEMA)
    reassembled_docs = fragments.groupBy("doc_id", "start", "n_tokens").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY part_start)").alias("ids")
    )
    return complete_docs.drop("part_start").unionByName(reassembled_docs)


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the stream range [`start`, `stop`) as one row of `start` and `ids` per chunk.

    The index is used to prune shards and to decompress only the overlapping chunks.
    """
    overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
    index = read_chunk_index(spark, folder).where(overlaps)
    shard_filter = col("shard").between(
        *index.agg(F.min("shard"), F.max("shard")).first()
    )
    chunks = _with_global_start(
        _read_chunks(spark, folder).where(shard_filter), index
    ).where(overlaps)

    def trim_to_range(batches: Batches) -> Batches:
        for chunk, ids in _decompress_chunks(batches):
            offset = max(start - chunk["start"], 0)
            trimmed = ids[offset : stop - chunk["start"]]
            yield pa.record_batch(
                {"start": [chunk["start"] + offset], "ids": [trimmed.tobytes()]}
            )

    return map_batches(chunks, trim_to_range, "start bigint, ids binary")


class _ShardBuffer:
    """Buffers a shard's token ids and document boundaries until they are emitted as chunks."""

    def __init__(self, shard: int, plane_bits: int):
        self._shard = shard
        self._plane_bits = plane_bits
        self._position = 0
        self._ids = np.empty(0, ID_DTYPE)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_offsets = np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self._ids)

    def add(self, doc_ids: pa.Array, ids: RaggedArray) -> None:
        self._doc_offsets = np.concatenate(
            [self._doc_offsets, len(self) + ids.offsets[1:]]
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, ids.values])

    def take_chunk(self, num_ids: int) -> pa.RecordBatch:
        frames = planes.compress(self._ids[:num_ids], self._plane_bits)
        num_docs = np.searchsorted(self._doc_offsets, num_ids)
        chunk = {
            "shard": [self._shard],
            "position": [self._position],
            "n_ids": [num_ids],
            "n_bytes": [sum(map(len, frames))],
            "plane_bits": [self._plane_bits],
            "planes": pa.array([frames], pa.list_(pa.binary())),
            "doc_ids": pa.ListArray.from_arrays(
                [0, num_docs], self._doc_ids[:num_docs]
            ),
            "doc_offsets": [self._doc_offsets[: num_docs + 1]],
        }
        num_completed = num_docs - (self._doc_offsets[num_docs] > num_ids)
        self._ids, self._position = self._ids[num_ids:], self._position + num_ids
        self._doc_ids = self._doc_ids[num_completed:]
        self._doc_offsets = self._doc_offsets[num_completed:] - num_ids
        return pa.record_batch(chunk)


def _encode_shard_chunks(
    batches: Batches, encoder: Broadcast, block_ids: int, plane_bits: int
) -> Batches:
    buffer = _ShardBuffer(TaskContext.get().partitionId(), plane_bits)
    for batch in slices(batches, "text"):
        buffer.add(batch["id"], encoder.value(batch["text"]))
        while len(buffer) >= block_ids:
            yield buffer.take_chunk(block_ids)
    if len(buffer):
        yield buffer.take_chunk(len(buffer))


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{folder}/chunks")


def _build_index(chunks: DataFrame) -> DataFrame:
    # Safe to collect: one row per shard, bounded by the number of shuffle partitions.
    sizes = sorted(chunks.groupBy("shard").sum("n_ids").collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    shard_offsets = create_small_df(
        chunks.sparkSession,
        (
            {"shard": shard, "shard_start": start}
            for (shard, _), start in zip(sizes, starts)
        ),
        "shard bigint, shard_start bigint",
    )
    locations = chunks.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS row"
    )
    return locations.join(broadcast(shard_offsets), "shard").selectExpr(
        "shard_start + position AS start",
        "n_ids",
        "shard",
        "position",
        "file",
        "row",
        "n_bytes",
    )


def _with_global_start(chunks: DataFrame, index: DataFrame) -> DataFrame:
    """Add each chunk's global stream offset as `start`, broadcasting one row per shard."""
    shard_offsets = index.selectExpr(
        "shard", "start - position AS shard_start"
    ).distinct()
    joined = chunks.join(broadcast(shard_offsets), "shard")
    return joined.withColumn("start", col("shard_start") + col("position"))


def _decompress_chunks(batches: Batches) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            (chunk,) = batch.slice(row, 1).to_pylist()
            yield chunk, planes.decompress(
                chunk["planes"], chunk["n_ids"], chunk["plane_bits"]
            )


def _document_parts(batches: Batches, whole: bool) -> Batches:
    """Yield each chunk's complete documents if `whole`, otherwise its document fragments."""
    for chunk, ids in _decompress_chunks(batches):
        offsets = np.array(chunk["doc_offsets"])
        parts = RaggedArray(ids, offsets.clip(0, len(ids)))
        columns = {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "start": chunk["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "part_start": chunk["start"] + parts.offsets[:-1],
            "ids": parts.to_binary(),
        }
        yield pa.record_batch(columns).filter(
            (parts.lengths == np.diff(offsets)) == whole
        )
