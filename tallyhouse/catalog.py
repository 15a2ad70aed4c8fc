"""Registry of the library's jobs and their reference SQL.

A job is a public function in a job module that takes `(spark, data_dir)` and returns a DataFrame.
If its result can be expressed in plain SQL, `sql/<job>.sql` next to its module holds the equivalent
DuckDB query, over views named after the input tables. That SQL favors clarity over scalability,
and the tests compare the job's output against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "plans.marketplace",
    "plans.experiment",
    "plans.outcome",
    "deliveries.queries",
    "marketplace.queries",
    "experiment.queries",
    "outcome.queries",
    "streaming.bids",
    "streaming.jobs",
    "streaming.experiment",
    "streaming.scoring",
)


def jobs() -> dict[str, Job]:
    """Return all jobs by name, in module order."""
    modules = (import_module(f"{__package__}.{name}") for name in _JOB_MODULES)
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the reference SQL for the job with default arguments, or None if there is none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return expand_sql(path.read_text("utf-8")) if path.exists() else None


def expand_sql(sql: str) -> str:
    """Recursively replace each `{{name}}` with the library's `name.sql` query, in parentheses."""

    def load_subquery(match: re.Match) -> str:
        (path,) = Path(__file__).parent.glob(f"*/sql/{match[1]}.sql")
        return "(\n" + expand_sql(path.read_text("utf-8")) + ")"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)
