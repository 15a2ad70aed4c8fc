"""Jobs that load, validate and export the contents of a data directory."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, lit, month, when

from tallyhouse.deliveries import inference, observations, passengers, records
from tallyhouse.deliveries.admission import validate_files
from tallyhouse.deliveries.lines import read_delivered_lines
from tallyhouse.functions.dates import month_name, weekday_name
from tallyhouse.functions.parsing import split_csv_line, field_text, parse_date
from tallyhouse.operators import constraints
from tallyhouse.operators.missing import blank_to_null, nan_to_null
from tallyhouse.parallel import run_for_each, run_concurrently
from tallyhouse.sources.csv_files import read_csv_typed, write_csv
from tallyhouse.sources.folders import require_disjoint_paths
from tallyhouse.sources.results import replace_table, create_small_df
from tallyhouse.sources.tables import (
    AD_SPEND,
    ASSIGNMENT,
    BIDS,
    CATEGORIES,
    HOLDOUT,
    JOB_UPDATES,
    JOBS,
    SALES,
    TRAINING,
    Table,
)
from tallyhouse.sources.workspace import materialize, output_folder

DECLARED_FEEDS = (JOBS, BIDS, CATEGORIES)
UNDECLARED_FEEDS = ("ad_spend", "gma_sales", "passengers")


def marketplace_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered job, bid and category files, rejecting any file with an invalid record.

    The output directory can be used as input to the marketplace reports. Returns one row per file,
    with its first invalid line, if any. A rejected file can be resent.
    """
    lines = read_delivered_lines(spark, data_dir)
    target_dir = output_folder(spark, output_dir)

    def load_table(table: Table) -> DataFrame:
        report, accepted_rows = validate_files(lines, table)
        replace_table(accepted_rows, table.path(target_dir))
        return report

    return reduce(
        DataFrame.unionByName, run_for_each(spark, load_table, DECLARED_FEEDS).values()
    )


def marketplace_delivery_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validation errors of delivered job, bid and category files without loading them."""
    lines = read_delivered_lines(spark, data_dir)
    target_dir = output_folder(spark, output_dir)
    errors = (records.list_validation_errors(lines, table) for table in DECLARED_FEEDS)
    return replace_table(
        reduce(DataFrame.union, errors), f"{target_dir}/delivery_faults"
    )


def experiment_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered ad spend and sales files, replacing unparseable values with null.

    Writes the two input tables of the advertising study, plus a table of rejected or partially
    loaded records. Returns one row per record.
    """
    lines = read_delivered_lines(spark, data_dir)
    target_dir = output_folder(spark, output_dir)
    parsed = materialize(observations.parse_observations(lines))
    outputs = {
        table.path(target_dir): observations.to_table_rows(parsed, table)
        for table in observations.FEEDS
    }
    outputs[f"{target_dir}/doubtful_records"] = observations.get_flagged_records(parsed)
    run_for_each(spark, lambda path: replace_table(outputs[path], path), outputs)
    return parsed.select(
        "line_id", "feed", *observations.COLUMNS, "unreadable", "malformed"
    )


def passenger_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered passenger files, padding truncated records with nulls.

    Files with the label column go to the training table and the rest to the holdout table, so the
    output directory can be used as input to the outcome study. Also writes a table of rejected or
    partially loaded records. Returns one row per record.
    """
    lines = read_delivered_lines(spark, data_dir)
    target_dir = output_folder(spark, output_dir)
    validated = passengers.validate_passengers(lines)
    outputs = {
        table.path(target_dir): passengers.as_table(validated, table)
        for table in passengers.TABLES
    }
    outputs[f"{target_dir}/doubtful_passengers"] = passengers.doubtful(validated)
    run_for_each(spark, lambda path: replace_table(outputs[path], path), outputs)
    return validated.select(
        "line_id", "status", *TRAINING.columns, "absent_fields", "unreadable"
    )


def jobs_csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid records from delivered job files and quarantine invalid ones with a reason."""
    lines = read_delivered_lines(spark, data_dir)
    target_dir = output_folder(spark, output_dir)
    validated = records.mark_duplicate_keys(records.parse_records(lines, JOBS), JOBS)
    run_concurrently(
        spark,
        partial(
            replace_table,
            records.get_valid_records(validated, JOBS),
            JOBS.path(target_dir),
        ),
        partial(
            replace_table,
            records.get_quarantined_records(validated),
            f"{target_dir}/jobs_quarantine",
        ),
    )
    values = (when(records.is_ok(), col(name)).alias(name) for name in JOBS.columns)
    return validated.select("line_id", "status", *values)


def csv_infer_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer schemas for feeds without a declared one, write the tables and return the schemas."""
    lines = read_delivered_lines(spark, data_dir)
    target_dir = output_folder(spark, output_dir)
    headers = inference.read_headers(lines, UNDECLARED_FEEDS)
    parsed = inference.get_well_formed_records(lines, headers)
    columns = inference.infer_columns(parsed, headers)

    def write_feed(feed: str) -> None:
        replace_table(
            inference.apply_inferred_schema(parsed, feed, columns),
            f"{target_dir}/inferred/{feed}",
        )

    run_for_each(spark, write_feed, headers)
    return create_small_df(
        spark,
        columns,
        "feed string, ordinal int, column_name string, data_type string, "
        "present bigint, missing bigint",
    )


def parse_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered sales record's date, month and weekday, or nulls if unparseable."""
    lines = read_delivered_lines(spark, data_dir)
    raw_date = field_text(get("fields", list(SALES.columns).index("obs_date")))
    is_well_formed = array_size("fields") == len(SALES.columns)
    return (
        lines.where((col("feed") == SALES.name) & (col("line_no") > 1))
        .select("line_id", split_csv_line("line_text").alias("fields"))
        .select("line_id", when(is_well_formed, parse_date(raw_date)).alias("obs_date"))
        .withColumns(
            {
                "month_number": month("obs_date"),
                "month_name": month_name("obs_date"),
                "weekday_name": weekday_name("obs_date"),
            }
        )
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the holdout table as CSV and return the result of reading it back."""
    path = HOLDOUT.path(output_folder(spark, output_dir), "csv")
    require_disjoint_paths(spark, HOLDOUT.path(data_dir, "csv"), path)
    write_csv(blank_to_null(nan_to_null(HOLDOUT.read(spark, data_dir))), path)
    return read_csv_typed(spark, path, HOLDOUT.columns)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key and not-null constraint violations for each keyed input table.

    The change log is checked against the jobs table's constraints, to show the effect of loading it
    as that table.
    """
    log_as_jobs = replace(JOB_UPDATES, key=JOBS.key, not_null=JOBS.not_null)

    def check_table(table: Table) -> DataFrame:
        df = table.read(spark, data_dir)
        violations = constraints.check_constraints(df, table.key, table.not_null)
        return violations.select(lit(table.name).alias("table_name"), "*")

    keyed_tables = (JOBS, log_as_jobs, CATEGORIES, ASSIGNMENT, AD_SPEND, SALES)
    return reduce(DataFrame.unionByName, map(check_table, keyed_tables))
