"""SparkSession setup for the CLI, plus configuration and concurrency helpers for any session."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.app.name": "clickloom",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}

BROADCAST_BUDGET = "spark.clickloom.broadcastBudget"

_concurrent_jobs: ContextVar[int] = ContextVar("jobs_at_once", default=1)


def get_or_create_session() -> SparkSession:
    """Get or create a session. ``spark-submit`` and cluster settings override the defaults."""
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return _size_in_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return one step's total broadcast budget in bytes. Concurrent steps split it evenly."""
    return (
        _size_in_bytes(spark.conf.get(BROADCAST_BUDGET, "512m"))
        // _concurrent_jobs.get()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 10,
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool so their Spark jobs run concurrently.

    The threads inherit the caller's job group, tags and scheduler pool. Results are in input order.
    """
    items = list(items)

    def process_item(item: Item) -> Result:
        _concurrent_jobs.set(_concurrent_jobs.get() * min(max_workers, len(items)))
        return func(item)

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(process_item), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _size_in_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
