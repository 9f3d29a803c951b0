"""Concurrent submission of independent Spark actions, so that straggler tasks do not leave the cluster idle."""

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Call ``action`` on each item in a thread that inherits the caller's job group and scratch scope."""
    target = inheritable_thread_target(spark)(action)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target, item) for item in items
        ]
        return [future.result() for future in futures]
