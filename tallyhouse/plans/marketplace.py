"""Marketplace reporting and table reload pipelines."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.marketplace.bids import job_totals
from tallyhouse.marketplace.reload import publish_updated_release
from tallyhouse.marketplace.reports import STANDING_REPORTS, Report
from tallyhouse.operators.constraints import require_constraints
from tallyhouse.operators.differences import CHANGE_TYPES, diff_rows
from tallyhouse.parallel import run_for_each
from tallyhouse.sources.folders import require_disjoint_paths
from tallyhouse.sources.releases import ReleaseStore
from tallyhouse.sources.results import replace_table, create_small_df
from tallyhouse.sources.tables import BIDS, CATEGORIES, JOB_UPDATES, JOBS, Table
from tallyhouse.sources.workspace import materialize, output_folder

_INPUTS = (JOBS, BIDS, CATEGORIES)


def marketplace_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Validate and reload jobs, bids and categories, then export the nine standard reports.

    Writes tables to `working_tables` and CSV exports to `reports`. An invalid value or constraint
    violation fails the run before anything is overwritten. Returns each report's row count.
    """
    output_path = output_folder(spark, output_dir)
    working_path = f"{output_path}/working_tables"
    require_disjoint_paths(spark, data_dir, working_path)
    validated_dfs = run_for_each(
        spark, partial(_read_validated, spark, data_dir, input_format), _INPUTS
    )

    def reload_table(table: Table) -> DataFrame:
        return replace_table(validated_dfs[table], table.path(working_path))

    inputs = {
        table.name: df
        for table, df in run_for_each(spark, reload_table, _INPUTS).items()
    }
    inputs["job_totals"] = materialize(job_totals(inputs[BIDS.name]))

    def export_report(report: Report) -> int:
        report_df = report.compute(*(inputs[name] for name in report.inputs))
        return report.export(report_df, f"{output_path}/reports")

    counts = run_for_each(spark, export_report, STANDING_REPORTS)
    summary = (
        {"report": report.name, "data_rows": count} for report, count in counts.items()
    )
    return create_small_df(spark, summary, "report string, data_rows bigint")


def marketplace_reload_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically publish an updated release of jobs, bids and categories, and reconcile the rows.

    The inputs are published as a base release unless a matching one exists. The updated release
    has the change log applied, no orphaned bids, and a category row for every customer. It is
    published only once it is complete and satisfies its key constraints; until then, or if the run
    fails, readers of `releases` see the previous release. Reruns are idempotent. Added and removed
    rows are written to `changes`.
    """
    output_path = output_folder(spark, output_dir)
    releases = ReleaseStore(spark, f"{output_path}/releases")
    inputs = {table: table.read(spark, data_dir) for table in _INPUTS}
    base_release = releases.find(inputs) or releases.publish(inputs)
    new_release = publish_updated_release(
        releases, base_release, JOB_UPDATES.read(spark, data_dir)
    )

    def reconcile_table(table: Table) -> dict:
        before, after = (
            table.read(spark, release.folder) for release in (base_release, new_release)
        )
        change_counts = _store_changes(
            diff_rows(before, after), f"{output_path}/changes/{table.name}"
        )
        row_counts = {"rows_before": before.count(), "rows_after": after.count()}
        return {"table_name": table.name, **row_counts, **change_counts}

    return create_small_df(
        spark,
        run_for_each(spark, reconcile_table, _INPUTS).values(),
        "table_name string, rows_before bigint, rows_after bigint, added bigint, removed bigint",
    )


def _store_changes(changes: DataFrame, path: str) -> dict[str, int]:
    """Write changes partitioned by type; return per-type `copies` totals observed while writing."""
    totals = (
        expr(
            f"zeroifnull(sum(IF(change = '{change_type}', copies, 0))) AS {change_type}"
        )
        for change_type in CHANGE_TYPES
    )
    observation = Observation()
    replace_table(changes.observe(observation, *totals), path, partition_by="change")
    return observation.get


def _read_validated(
    spark: SparkSession, data_dir: str, input_format: str | None, table: Table
) -> DataFrame:
    df = table.read(spark, data_dir, input_format)
    if (input_format or table.stored_format(spark, data_dir)) == "csv":
        # CSV parsing is lazy. Force it now so malformed values fail before any overwrite.
        df = materialize(df)
    if table.key:
        require_constraints(df, table.name, table.key, table.not_null)
    return df
