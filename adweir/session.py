"""Spark session configuration and helpers that depend on the active session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings affect only performance and display, not query results.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One cleaning micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_THREADS = 16


def create_session_builder(app_name: str = "adweir") -> SparkSession.Builder:
    """Create a builder with the recommended config; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is also the useful limit for salting a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that small writes don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure. Actions inherit the caller's
    job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
