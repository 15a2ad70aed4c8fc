"""File-level validation that accepts or rejects entire files in delivery order.

A file is rejected if it contains an invalid record, a duplicate key, or a key already present in an
earlier accepted file. Rejected files do not block other files, so they can be fixed and resent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from tallyhouse.deliveries.conflicts import find_rejected_files
from tallyhouse.deliveries.records import is_ok, parse_records
from tallyhouse.operators.joins import join_unique, join_lookup
from tallyhouse.sources.tables import Table
from tallyhouse.sources.workspace import materialize


def validate_files(lines: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Return a per-file validation report for the table's feed, and the rows of accepted files."""
    records = materialize(parse_records(lines, table).drop("line_text"))
    lines_by_file = lines.where(col("feed") == table.name).groupBy("feed", "file_name")
    files = lines_by_file.agg(
        F.min("line_id").alias("place"), count_if(col("line_no") > 1).alias("records")
    )
    invalid = records.where(~is_ok()).select("file_name", "line_no")
    if table.key:
        invalid = _add_duplicate_key_errors(
            invalid, records.where(is_ok()), files, list(table.key)
        )
    error_stats = invalid.groupBy("file_name").agg(
        count("*").alias("bad_records"), F.min("line_no").alias("first_bad_line")
    )
    report = materialize(
        files.join(error_stats, "file_name", "left").selectExpr(
            "feed",
            "file_name",
            "records",
            "zeroifnull(bad_records) AS bad_records",
            "first_bad_line",
            "IF(bad_records IS NULL, records, 0) AS loaded_rows",
        )
    )
    rejected = report.where("bad_records > 0").select("file_name")
    return report, join_lookup(records, rejected, ["file_name"], "left_anti").select(
        *table.columns
    )


def _add_duplicate_key_errors(
    invalid: DataFrame, valid: DataFrame, files: DataFrame, key: list[str]
) -> DataFrame:
    """Extend `invalid` with lines that duplicate a key in their file or an earlier accepted one."""
    duplicate_keys = materialize(
        valid.groupBy(*key).count().where("count > 1").select(*key)
    )
    if duplicate_keys.isEmpty():
        return invalid
    duplicates = join_lookup(
        valid.select(*key, "line_id", *invalid.columns),
        duplicate_keys,
        key,
        "left_semi",
    )
    file_keys = duplicates.groupBy(*key, "file_name").agg(
        F.min("line_id").alias("first_line"), count("*").alias("lines")
    )
    invalid_files = invalid.select("file_name").union(
        file_keys.where("lines > 1").select("file_name")
    )
    file_status = files.join(
        invalid_files.distinct().withColumn("damaged", lit(True)), "file_name", "left"
    )
    file_keys = materialize(
        join_lookup(
            file_keys,
            file_status.select("file_name", "place", "damaged"),
            ["file_name"],
        )
    )

    candidates = file_keys.where(isnull("damaged")).select(*key, "place")
    accepted_keys = join_lookup(
        candidates, find_rejected_files(candidates, key), ["place"], "left_anti"
    )
    file_keys = join_lookup(
        file_keys, accepted_keys.withColumnRenamed("place", "owner"), key
    )
    has_conflict = coalesce(col("owner") < col("place"), lit(False))
    valid_line_ids = file_keys.where(~has_conflict).select(
        col("first_line").alias("line_id")
    )
    return invalid.union(
        join_unique(duplicates, valid_line_ids, ["line_id"], "left_anti")[
            invalid.columns
        ]
    )
