"""Helpers for submitting independent Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run tasks in threads that inherit the caller's job group, and return their results in order.

    A failing task does not cancel the others. The first failure in task order is raised after all tasks finish.
    """
    tasks = list(tasks)
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def once(method: Callable[..., T]) -> Callable[..., T]:
    """Memoize a method per instance and arguments. Concurrent callers share a single invocation."""

    @functools.wraps(method)
    def wrapper(self, *args):
        cache_entry = (
            vars(self)
            .setdefault("_calls", {})
            .setdefault((method, args), {"lock": threading.Lock()})
        )
        with cache_entry["lock"]:
            if "result" not in cache_entry:
                cache_entry["result"] = method(self, *args)
        return cache_entry["result"]

    return wrapper
