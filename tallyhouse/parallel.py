"""Helpers for running Spark actions concurrently to improve cluster utilisation."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, action: Callable[[Any], Any], items: Collection
) -> dict:
    """Apply `action` to each item using `run_concurrently` and return results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
