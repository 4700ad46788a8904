"""Submit independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``job`` for each item and return the results keyed by item. A failure is raised after all jobs finish."""

    def run_job(item: Item) -> Result:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return job(item)

    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(run_job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
