"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently and return their results in input order.

    This lets small writes use executors that a large one leaves idle. Each action inherits the
    caller's job group and tags. A failure is raised only after all actions have finished.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    # Spark tracks the running query in thread-local properties, so each thread needs its own copy.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as thread_pool:
        futures = [
            thread_pool.submit(copy_context().run, target) for target in thread_targets
        ]
    return [future.result() for future in futures]
