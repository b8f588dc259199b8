"""Concurrent execution of independent writes, so the cluster is not idle while one of them finishes."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_WRITES = 8


class ConcurrentWrites:
    """Runs writes in a thread pool. Exiting the ``with`` block waits for them all and raises the first failure."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._threads = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._writes: list[Future] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._threads.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            for future in self._writes:
                future.result()

    def submit(self, write_fn: Callable[..., None], *args: Any) -> None:
        """Submit ``write_fn`` in the caller's job group, so that stopping the query also cancels the write."""
        self._writes.append(
            self._threads.submit(
                inheritable_thread_target(self._spark)(write_fn), *args
            )
        )
