"""Watermark tracking for batch handlers, which need state that Spark's built-in operators do not expose.

As in Spark, the watermark is the maximum event time across all keys in all previous micro-batches, minus
a delay. Times are in epoch seconds. A handler that buffers rows must be started with ``flushes``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.merging import aggregate_merge
from gaugeline.operators.windows import WINDOW_COUNT_SCHEMA, TimeWindow, window_counts
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import SnapshotTable, VersionedValue
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.ending import FINAL_EVENT_TIME

# Initial value of the maximum event time, before any rows have arrived.
INITIAL_WATERMARK = -(2**62)


@dataclass(frozen=True)
class Watermarks:
    """The watermarks ``before`` and ``after`` a batch, and the maximum event time so far (``newest``)."""

    before: int
    after: int
    newest: int


class WatermarkTracker:
    """Tracks the watermark of a stream whose event time is the SQL expression ``time``."""

    def __init__(self, folder: Location, delay: int, time: str = "ts"):
        self._newest = VersionedValue(folder)
        self._delay = delay
        self._time = time

    def advance(self, batch: MicroBatch, df: DataFrame) -> Watermarks:
        return self.move_to(batch, df.agg(F.max(F.expr(self._time))).first()[0])

    def move_to(self, batch: MicroBatch, batch_max_time: int | None) -> Watermarks:
        """Advance the watermark using a precomputed maximum event time for the batch."""
        prev_max_time = self._newest.read(before=batch.id, default=INITIAL_WATERMARK)
        max_time = (
            prev_max_time
            if batch_max_time is None
            else max(prev_max_time, batch_max_time)
        )
        batch.submit(self._newest.write, max_time, batch.id)
        return Watermarks(prev_max_time - self._delay, max_time - self._delay, max_time)


class WatermarkBuffer:
    """Buffers rows until the watermark reaches the SQL expression ``due_time_expr`` or the input ends."""

    def __init__(self, folder: Location, due_time_expr: str = "ts"):
        self._folder = folder
        self._due = due_time_expr
        self._waiting: SnapshotTable | None = None

    def with_waiting(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows buffered by previous batches."""
        self._waiting = self._waiting or SnapshotTable(self._folder, df.schema)
        return df.unionByName(self._waiting.read(before=batch.id))

    def release(self, batch: MicroBatch, df: DataFrame, watermark: int) -> DataFrame:
        """Add ``df`` to the buffer, then evict and return the rows that are due."""
        buffered_df = self.with_waiting(batch, df)
        is_due = F.lit(True) if batch.ends_input else F.expr(self._due) <= watermark
        batch.write(self._waiting, buffered_df.where(~is_due))
        return buffered_df.where(is_due)


class WindowCounter:
    """Counts rows per window using a handler's watermark, for jobs whose outputs must treat late data consistently."""

    def __init__(
        self,
        folder: Location,
        window: TimeWindow,
        count: Callable[[DataFrame, TimeWindow], DataFrame] = window_counts,
    ):
        self._open = SnapshotTable(folder, WINDOW_COUNT_SCHEMA)
        self._window = window
        self._count = count

    def close(
        self, batch: MicroBatch, readings_df: DataFrame, watermarks: Watermarks
    ) -> DataFrame:
        """Add readings to the open window counts and return the windows that close. ``ts`` must be a timestamp."""
        state_df = self._open.read(before=batch.id)
        window_end = F.unix_seconds("window_end")
        cutoff = FINAL_EVENT_TIME if batch.ends_input else watermarks.after

        def merge_counts(df: DataFrame) -> DataFrame:
            counts_df = self._count(df, self._window).where(
                window_end > watermarks.before
            )
            return aggregate_merge(["id", "window_end"], cnt=F.sum)(
                state_df, counts_df
            ).select(*state_df.columns)

        recent_df = readings_df.where(F.unix_seconds("ts") > cutoff - self._window.size)
        batch.write(self._open, merge_counts(recent_df).where(window_end > cutoff))
        return merge_counts(readings_df).where(window_end <= cutoff)
