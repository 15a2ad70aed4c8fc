"""Readers that expose delivered files as numbered lines, so loaders can report errors by line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.operators.joins import join_unique
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.windows import sum_preceding
from tallyhouse.sources.folders import exists
from tallyhouse.sources.tables import CSV_LINES
from tallyhouse.sources.workspace import materialize, materialize_for_join


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `csv_lines` table in `data_dir`, falling back to `deliveries/<feed>/<file>`."""
    deliveries_dir = f"{data_dir}/deliveries"
    if CSV_LINES.stored_format(spark, data_dir) is None and exists(
        spark, deliveries_dir
    ):
        return read_numbered_lines(spark, deliveries_dir)
    return CSV_LINES.read(spark, data_dir)


def read_numbered_lines(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Read a directory's `<feed>/<file>` files into the `csv_lines` schema.

    `line_id` is ordered by delivery time, then file name, then line number. Large files are read in
    splits whose lines are counted independently, so only the per-split counts need to be sorted.
    """
    lines = materialize(
        spark.read.text(f"{deliveries_dir}/*", lineSep="\n").selectExpr(
            "substring_index(_metadata.file_path, '/', -2) AS path",
            "_metadata.file_modification_time AS delivered",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS id",
            "value AS line_text",
        )
    )
    splits = (
        lines.groupBy("delivered", "path", "start")
        .agg(F.min("id").alias("first_id"), count("*").alias("lines"))
        .withColumn(
            "earlier",
            sum_preceding("lines", Window.partitionBy("path").orderBy("start")),
        )
        .withColumn("file_name", expr("url_decode(replace(path, '+', '%2B'))"))
    )
    numbered_splits = materialize_for_join(
        number_rows(splits, ["delivered", "path", "start"])
    )
    return join_unique(lines, numbered_splits, ["path", "start"]).selectExpr(
        "shiftleft(row_no, 32) + (id - first_id) AS line_id",
        "substring_index(path, '/', 1) AS feed",
        "file_name",
        "int(earlier + (id - first_id) + 1) AS line_no",
        "line_text",
    )
