"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4
# Input folders contain many tiny files; the default open cost of 4 MB would limit each task to 32 of them.
TINY_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def session_builder(app_name: str = "ledgerfold") -> SparkSession.Builder:
    """Return a session builder with the settings the jobs expect. The caller sets the master and resource sizing."""
    return (
        SparkSession.builder.appName(app_name)
        # ANSI mode makes sums fail on 64-bit overflow instead of wrapping around.
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        # If every lookup partition is within this threshold, a shuffled hash join avoids sorting the invoices.
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        .config(map=TINY_FILE_SETTINGS)
        # Capturing the Python call site costs several JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that one job's small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
