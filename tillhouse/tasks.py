"""Run a job's independent tasks concurrently and retry failed tasks."""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed task and the delay before each retry."""

    count: int = 2
    delay_seconds: float = 300

    def run(self, name: str, task: Callable[[], T]) -> T:
        for attempt in range(1, self.count + 1):
            try:
                return task()
            except Exception:
                log.warning("attempt %d at %s failed", attempt, name, exc_info=True)
                time.sleep(self.delay_seconds)
        return task()


NO_RETRIES = RetryPolicy(count=0)


def run_concurrently(
    spark: SparkSession,
    tasks: Mapping[str, Callable[[], T]],
    retries: RetryPolicy = NO_RETRIES,
) -> dict[str, T]:
    """Run the tasks as concurrent Spark jobs and return their results by name.

    A failure does not cancel the other tasks. Its exception is raised once all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(retries.run), name, task)
            for name, task in tasks.items()
        }
    for name, future in futures.items():
        if future.exception():
            log.error("%s failed: %s", name, future.exception())
    return {name: future.result() for name, future in futures.items()}
