"""Submit independent Spark jobs concurrently so that small jobs can use idle executors."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on a small number of items in a thread pool and return the results in order.

    Threads inherit the caller's Spark job group. If any jobs fail, the exception from the first
    failed item in input order is raised after all jobs have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(job), item) for item in items]
    return [future.result() for future in futures]
