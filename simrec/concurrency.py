"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Higher concurrency only adds memory contention.
MAX_CONCURRENT_STEPS = 3


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool and return their results in order.

    While one step is being planned or waits for its last task, the others keep the executors busy.
    The steps inherit the caller's job group, so cancelling the group cancels them all.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]
