"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 6

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Result],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool and return the results keyed by item.

    Iterative fits leave executors idle between jobs, so overlapping them improves utilization.
    The threads inherit the caller's job group, tags and scheduler pool. After a failure or an
    interrupt, running actions complete and pending ones are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        try:
            return {item: future.result() for item, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run distinct actions concurrently and return their results in argument order."""
    return list(map_concurrently(spark, actions, lambda action: action()).values())
