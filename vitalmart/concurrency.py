"""Helpers for running independent Spark jobs concurrently."""

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run jobs in a thread pool so that small jobs do not leave the cluster idle.

    Each job inherits the caller's job group and scratch scope. All jobs run to completion before
    the first failure is raised.
    """
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def once(job: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``job``. Concurrent callers block until the first call ends and share its result."""
    lock, cached_job = threading.Lock(), cache(job)

    def wrapper() -> Result:
        with lock:
            return cached_job()

    return wrapper
