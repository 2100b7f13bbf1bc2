"""Helpers for sizing task parallelism and running Spark actions concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 6

# The sorts used to compute features hold about a kilobyte per event.
ROWS_PER_TASK_SETTING = "spark.gatesight.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Beyond this many tasks, shuffle blocks get so small that it is better to let the sorts spill.
MAX_SORTING_TASKS = 8_192


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks that the session is configured to use for a large stage."""
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should sort."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_sort_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the sort's task count, rounded up to full waves, or None if one wave is enough.

    The session's shuffle partitions are fixed in number and coalesced by compressed size, so
    relying on them alone would make per-task memory grow with the table.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (rows_per_task(spark) * cores))
    return (
        min(waves * cores, max(MAX_SORTING_TASKS, task_count(spark)))
        if waves > 1
        else None
    )


def limit_partitions(df: DataFrame, target_partitions: int) -> DataFrame:
    """Coalesce to at most the larger of `target_partitions` and `task_count`, without a shuffle.

    Top-N results are computed per partition and merged in one task. That task should receive as
    many partial results as it can handle, or one per core, but not one for each of a million file
    splits.
    """
    return df.coalesce(max(target_partitions, task_count(df.sparkSession)))


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls `func` on first use and caches the result."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that small stages do not leave the cluster idle.

    Results are in input order. Each action inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
