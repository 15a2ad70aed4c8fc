"""File and folder utilities for any file system that Spark can write to."""

from contextlib import closing
from itertools import chain

from pyspark.sql import SparkSession

from tallyhouse.errors import TallyhouseError

# Matches the contents of a Spark output folder: data files, markers, checksums and partitions.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc,.spark-staging-*,*=*}"


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return len(_glob_statuses(spark, path)) > 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything other than Spark output. Call before overwriting it."""
    fs, hadoop_path = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    num_entries = len(_glob_statuses(spark, f"{path}/*"))
    if fs.isFile(hadoop_path) or num_entries > len(
        _glob_statuses(spark, f"{path}/{_SPARK_OUTPUT_GLOB}")
    ):
        raise TallyhouseError(
            f"{path} holds files that are not Spark output; choose another path"
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths are the same, as the write would delete the source before it is read."""
    if qualify_path(spark, source) == qualify_path(spark, target):
        raise TallyhouseError(f"{target} holds the input; choose another output folder")


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the leading decompressed bytes of the first non-empty data file at or in the path."""
    statuses = chain.from_iterable(
        _glob_statuses(spark, pattern) for pattern in (path, f"{path}/[^_.]*")
    )
    file_path = next(
        (
            status.getPath()
            for status in statuses
            if status.isFile() and status.getLen()
        ),
        None,
    )
    if file_path is None:
        return b""
    fs, _ = _hadoop_path(spark, path)
    codec, raw_stream = None, fs.open(file_path)
    if not file_path.getName().endswith(".csv"):
        codec_factory = getattr(
            spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(fs.getConf()).getCodec(file_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return stream.readNBytes(num_bytes)


def write_new_file(spark: SparkSession, path: str, contents: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(contents)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only pass one that the caller named and created in this run."""
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` through the JVM; PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = _hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []
