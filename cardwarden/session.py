"""SparkSession configuration and helpers for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from operator import call
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance only, never results.
_STARTUP_CONFIG = {
    # Above 2,000 shuffle partitions Spark reports average block sizes, which hides data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each date in a run generates the same few hundred classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONFIG = {
    # Use a shuffled hash join when dimension partitions are this small, to avoid sorting the facts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's tuning, which ``settings`` may override."""
    builder = SparkSession.builder.appName("cardwarden")
    builder = builder.config(map={**_STARTUP_CONFIG, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _DEFAULT_CONFIG.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few items, one thread each, and return the results in input order.

    A load consists of one large and many small Spark jobs. Submitting them concurrently keeps
    the small ones from leaving the cluster idle.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_with_background_tasks(
    spark: SparkSession,
    func: Callable[[], Result],
    tasks: Iterable[Callable[[], object]],
) -> Result:
    """Run ``func`` concurrently with background ``tasks`` and return its result once all finish."""
    return map_concurrently(spark, call, [func, *tasks])[0]
