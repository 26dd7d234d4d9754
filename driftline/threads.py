"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to items concurrently and return results in order. All calls finish before any error is raised.

    The threads only submit jobs. They inherit the caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_background(func: Callable[[], Result]) -> Future[Result]:
    """Run ``func`` on a background thread. It has no job group, so stopping a stream does not cancel it."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(func)
    pool.shutdown(wait=False)
    return future
