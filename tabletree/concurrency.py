"""Helpers for running Spark jobs concurrently and enforcing timeouts."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_CANCEL_INTERVAL_SECONDS = 0.2


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> list[Result]:
    """Apply `func` to each item in a pool of `at_once` threads, so the resulting Spark jobs share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each thread needs its own copy of the caller's job properties, because Spark mutates them per query.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs concurrently and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs, len(jobs))


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise `TimeoutError` if it runs longer than `seconds`."""
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(tag)
        if timed_out.is_set():
            raise TimeoutError(f"not finished after {seconds:g} seconds")
