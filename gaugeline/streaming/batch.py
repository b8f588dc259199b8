"""The micro-batch context passed to a job's batch handler."""

from contextlib import ExitStack
from typing import Protocol

from pyspark.sql import DataFrame

from gaugeline.storage.tables import cached
from gaugeline.storage.writes import ConcurrentWrites


class BatchTarget(Protocol):
    """A sink or table whose writes are idempotent per batch id."""

    def write(self, rows: DataFrame, batch_id: int, /) -> None: ...


class MicroBatch(ConcurrentWrites):
    """A micro-batch with its ``rows``, ``id``, ``delivery`` number and ``ends_input`` flag.

    A batch is complete once all its writes finish. After a restart, Spark replays an incomplete batch with
    the same id and rows, and completed writes are skipped. Writes submitted here run concurrently,
    so they must not read each other's output.
    """

    def __init__(
        self, rows: DataFrame, batch_id: int, delivery: int | None, ends_input: bool
    ):
        super().__init__(rows.sparkSession)
        self.rows = rows
        self.id = batch_id
        self.delivery = delivery
        self.ends_input = ends_input
        self._caches = ExitStack()

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        with self._caches:
            super().__exit__(exc_type, exc_value, traceback)

    def cache(self, rows: DataFrame, filled: bool = True) -> DataFrame:
        """Persist ``rows`` for reuse until the batch completes; see ``cached``."""
        return self._caches.enter_context(cached(rows, filled))

    def write(self, target: BatchTarget, rows: DataFrame) -> None:
        """Write ``rows`` to ``target`` asynchronously."""
        self.submit(target.write, rows, self.id)
