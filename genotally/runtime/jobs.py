"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_BYTES_PER_TASK = 2**28


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run actions concurrently, so that small jobs use the task slots that large ones leave idle.

    Results are returned in input order. If an action fails, its exception is raised after the
    others have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Return a task count that uses every core and limits each task's share of `n_bytes`.

    Use this when the shuffle size does not reflect the cost of the work.
    """
    return max(spark.sparkContext.defaultParallelism, -(-n_bytes // _BYTES_PER_TASK))
