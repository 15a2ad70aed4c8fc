"""Session setup for the few steps that run NumPy in Spark's Python workers."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from tallyhouse.sources.folders import write_new_file
from tallyhouse.sources.workspace import shared_dir

_shipped_to, _shipping = WeakSet(), Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so they do not need it installed."""
    sc = spark.sparkContext
    root = Path(__file__).parent
    with _shipping:
        # A package running from an archive was already distributed with --py-files.
        if sc in _shipped_to or not root.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        path = f"{shared_dir(spark)}/tallyhouse-{uuid.uuid4().hex}.zip"
        write_new_file(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc)
