"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.errors import TallyhouseError
from tallyhouse.sources.folders import exists
from tallyhouse.sources.releases import current_folder
from tallyhouse.sources.tables import register_views
from tallyhouse.sources.workspace import temporary_tables

_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat}

# The Spark UI is disabled unless enabled with `--conf`.
_DEFAULT_SETTINGS = {"spark.ui.enabled": "false"}


def main(
    argv: Sequence[str] | None = None, commands: dict[str, catalog.Job] | None = None
) -> None:
    """Run one job and show its result. Cluster settings come from `spark-submit`."""
    commands = commands or {**catalog.jobs(), "sql": _run_sql}
    options = vars(_build_parser(commands).parse_args(argv))
    name, save_as, show, settings = (
        options.pop(key) for key in ("job", "save_as", "show", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.config(map=_DEFAULT_SETTINGS | dict(settings))
    spark = builder.appName(f"tallyhouse {name}").getOrCreate()
    if save_as and exists(spark, save_as):
        raise SystemExit(f"{name}: {save_as} exists already")
    options["data_dir"] = current_folder(spark, options["data_dir"])
    try:
        with temporary_tables(spark):
            result = commands[name](spark, **options)
            if save_as:
                result.write.parquet(save_as)
                result = spark.read.parquet(save_as)
            result.show(show, truncate=40)
    except TallyhouseError as error:
        raise SystemExit(f"{name}: {error}") from error


def _run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run an ad hoc Spark SQL query with the data directory's tables registered as views."""
    register_views(spark, data_dir)
    return spark.sql(query)


def _build_parser(commands: dict[str, catalog.Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in commands.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        _add_arguments(subparsers.add_parser(name, help=summary, description=doc), job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: catalog.Job) -> None:
    parser.add_argument(
        "data_dir", help="the folder of the input tables, or of releases of them"
    )
    _, _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_OPTION_TYPES.get(parameter.annotation, str),
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--save-as", help="store the returned rows as Parquet in this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be given several times",
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
