"""Spark session creation, configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# By default, Spark keeps a skewed join key in one task if splitting it would require an extra shuffle.
PLAN_OPTIONS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The reports share much of their generated code, but one refresh needs far more than the default 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

MAX_CONCURRENT_JOBS = 12


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("marketgrain").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the query planning options that are not already set. They affect plans, never results."""
    for key, value in unset_options(spark, PLAN_OPTIONS).items():
        spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and configuration, but isolated temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def unset_options(spark: SparkSession, options: Mapping[str, str]) -> dict[str, str]:
    """Return the subset of ``options`` that is not explicitly set on the session."""
    return {
        key: value
        for key, value in options.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Set session options within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before returning or raising. Jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent ``jobs`` with :func:`map_concurrently` and return their results in argument order."""
    return list(
        map_concurrently(spark, lambda index: jobs[index](), range(len(jobs))).values()
    )
