"""Streaming jobs: one or more Structured Streaming queries that share a feed and an output directory.

Alongside the results, the directory contains ``_progress`` (Spark's checkpoints) and ``_state``. Rerunning
a job with the same directory resumes it.
"""

import math
import time as clock
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.errors import UpdatingResultError
from gaugeline.session import lent_settings
from gaugeline.sinks.base import Sink
from gaugeline.sources.feeds import Feed, Until
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import MergeTable, VersionedValue
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.ending import FINAL_EVENT_TIME, EndOfInput
from gaugeline.streaming.settings import preferred_settings, required_settings

# Trigger interval for jobs that run until they are stopped.
BATCH_INTERVAL_SETTING = "spark.gaugeline.batchInterval"

BatchHandler = Callable[[MicroBatch], None]


class StreamJob:
    """Manages the queries that read a feed's ``rows`` and write under ``output``. Use it through ``stream_job``."""

    def __init__(self, feed: Feed, output: str):
        self.spark = feed.spark
        self.output = Location(feed.spark, output)
        self._until = feed.until
        self._feeds: list[Feed] = []
        self._queries: list[StreamingQuery] = []
        self._checkpoints = self.output / "_progress"
        self._has_watermark = False
        self._tick_seconds: int | None = None
        self._end = EndOfInput(self.state("ending"))
        self.rows = self.add_feed("input", feed)

    def state(self, name: str) -> Location:
        """Return the storage location of the named state."""
        return self.output / "_state" / name

    def add_feed(self, name: str, feed: Feed) -> DataFrame:
        """Register a feed and return its streaming DataFrame. Add all feeds before starting any query."""
        if feed.stepwise and self._until is Until.STOPPED:
            raise ValueError(
                "a stored table cannot be followed without end; run the job again for new deliveries"
            )
        self._feeds.append(feed)
        return self._end.guard(feed.open(self.state(name)))

    def with_watermark(
        self, df: DataFrame, delay: int, time_col: str = "ts"
    ) -> DataFrame:
        """Add a watermark of ``delay`` seconds on ``time_col``, and close all windows at end of input.

        End of input is a sentinel row so far in the future that its own window never closes. Apply filters
        before calling this, as a downstream filter would drop the sentinel.
        """
        self._has_watermark = True
        return self._end.add_to(df, time_col).withWatermark(
            time_col, f"{delay} seconds"
        )

    def with_shielded_watermark(
        self, df: DataFrame, delay: int, time_col: str = "ts"
    ) -> DataFrame:
        """Like ``with_watermark``, but block predicate pushdown past the watermark and drop the sentinel after it."""
        watermarked_df = self.with_watermark(df, delay, time_col)
        # Spark does not push event-time filters below a watermark, or filters on generated columns below the generator.
        payload = F.struct(
            F.lit(0).alias("_filler"),
            *(f"`{name}`" for name in df.drop(time_col).columns),
        )
        barrier_df = watermarked_df.where(
            F.unix_seconds(time_col) < FINAL_EVENT_TIME
        ).select(time_col, F.inline(F.array(payload)))
        return barrier_df.select(*(f"`{name}`" for name in df.columns))

    def with_clock(
        self, df: DataFrame, tick_seconds: int, time_col: str = "pt"
    ) -> DataFrame:
        """Add a processing-time column and a watermark that closes ``tick_seconds`` windows even when idle.

        A tick is a heartbeat row with only ``time_col`` set, sent on each start and after each window that had input.
        """
        self._has_watermark = True
        self._tick_seconds = tick_seconds
        self._end.nudge()
        timestamped_df = self._end.add_to(
            df.withColumn(time_col, F.current_timestamp()), time_col, clock=True
        )
        return timestamped_df.withWatermark(time_col, "0 seconds")

    def insert_into(self, sink: Sink, df: DataFrame, chained: bool = False) -> None:
        """Append a streaming result to ``sink``, rejecting an incompatible result before writing anything."""
        self.on_batch(
            sink.name,
            sink.bind(df),
            lambda batch: sink.write(batch.rows, batch.id),
            chained=chained,
        )

    def insert_closed_windows(
        self, sink: Sink, windows_df: DataFrame, chained: bool = False
    ) -> None:
        """Append each window with an extra column: the delivery that closed it, or null if closed by end of input."""
        last_delivery = VersionedValue(self.state("last_input"))

        def write_windows(batch: MicroBatch) -> None:
            # Each batch emits the windows closed by the previous batch's input.
            closed_by = F.lit(last_delivery.read(before=batch.id)).cast("int")
            last_delivery.write(
                None if self._end.is_sent() else batch.delivery, batch.id
            )
            batch.write(sink, batch.rows.select("*", closed_by))

        self.on_batch(sink.name, windows_df, write_windows, chained=chained)

    def insert_into_all(self, name: str, sinks: Sequence[Sink], df: DataFrame) -> None:
        """Like ``insert_into`` for several sinks, computing the result once in the query ``name``."""
        for sink in sinks:
            sink.bind(df)

        def write_all(batch: MicroBatch) -> None:
            cached_df = batch.cache(batch.rows)
            for sink in sinks:
                batch.write(sink, cached_df)

        self.on_batch(name, df, write_all)

    def merge_into(
        self, table: MergeTable, df: DataFrame, mode: str = "append"
    ) -> None:
        """Merge each micro-batch of ``df`` into ``table``, using the given output ``mode``."""

        def merge_batch(batch: MicroBatch) -> None:
            table.write(batch.cache(batch.rows, filled=False), batch.id)

        self.on_batch(table.folder.name, df, merge_batch, mode=mode)

    def on_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        *,
        mode: str = "append",
        flushes: bool = False,
        chained: bool = False,
    ) -> None:
        """Start a query that calls ``handler`` on each micro-batch of ``df``, using the given output ``mode``.

        Set ``flushes`` if the handler buffers rows, so that it is notified at end of input.
        Set ``chained`` if the query has more than one stateful operator.
        """
        checkpoint = self._checkpoints / name
        is_stateful = (checkpoint / "state").exists()
        started_batch_ids = {
            entry.name for entry in (checkpoint / "offsets").children()
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_stateful and str(batch_id) in started_batch_ids:
                # Force evaluation: Spark commits state as rows are computed, and a replay may skip all its writes.
                batch_df.write.save(format="noop", mode="append")
            batch_df, ends_input = (
                self._end.take_from(batch_df) if flushes else (batch_df, False)
            )
            with MicroBatch(
                batch_df, batch_id, self._feeds[0].delivery(batch_id), ends_input
            ) as batch:
                handler(batch)

        writer = (
            (self._end.add_to(df) if flushes else df)
            .writeStream.outputMode(mode)
            .foreachBatch(process_batch)
        )
        try:
            self._start(writer.option("checkpointLocation", checkpoint.path), chained)
        except AnalysisException as error:
            if mode == "append" and (error.getCondition() or "").startswith(
                "STREAMING_OUTPUT_MODE"
            ):
                raise UpdatingResultError(
                    f"'{name}' only appends, but rows of this result change later; "
                    "group by a window with a watermark, or write a changelog"
                ) from error
            raise

    def run(self) -> None:
        """Wait until the queries have processed the feeds, then stop them and clean up."""
        if self._until is Until.STOPPED:
            self._await_interruption()
            return
        if self._needs_no_steering():
            for query in self._queries:
                query.awaitTermination()
        else:
            self._steer()
        self.stop()
        if self._end.is_sent() and all(query.lastProgress for query in self._queries):
            self._end.mark_flushed()
        for feed in self._feeds:
            feed.close()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, chained: bool) -> None:
        no_data_batches = True
        if self._until is Until.STOPPED:
            writer = writer.trigger(
                processingTime=self.spark.conf.get(BATCH_INTERVAL_SETTING, "1 second")
            )
        elif self._needs_no_steering():
            writer = writer.trigger(availableNow=True)
            self._send_end_if_due()
        else:
            # Inputs arrive back to back, so the windows closed by one are emitted with the next.
            no_data_batches = not self._has_watermark
        with lent_settings(
            self.spark,
            required_settings(chained, no_data_batches),
            preferred_settings(self.output),
        ):
            self._queries.append(writer.start())

    def _needs_no_steering(self) -> bool:
        """Return whether all input, including any end-of-input signal, can be available at startup."""
        if any(feed.stepwise for feed in self._feeds):
            return False
        return self._until is Until.CAUGHT_UP or all(
            feed.all_at_once for feed in self._feeds
        )

    def _await_interruption(self) -> None:
        """Block until any query stops, sending heartbeat ticks when due. Raise if a query fails."""
        last_offsets, next_tick = None, math.inf
        while self._queries:
            if any(query.awaitTermination(timeout=1) for query in self._queries):
                return
            if clock.time() >= next_tick:
                self._end.nudge()
                next_tick = math.inf
            if (
                self._tick_seconds
                and (offsets := self._input_positions()) != last_offsets
            ):
                last_offsets = offsets
                next_tick = (
                    clock.time() // self._tick_seconds + 1
                ) * self._tick_seconds

    def _input_positions(self) -> list[str]:
        """Return the latest end offset of each query's first source."""
        return [
            progress.sources[0].endOffset
            for query in self._queries
            if (progress := query.lastProgress)
        ]

    def _steer(self) -> None:
        """Deliver each input, then any end-of-input signal, waiting for the queries to catch up between steps."""
        self._catch_up()
        for feed in self._feeds:
            for _ in feed.arrivals():
                self._catch_up()
        self._send_end_if_due()
        self._catch_up()
        if self._has_watermark:
            self._end.nudge()
            self._catch_up()

    def _send_end_if_due(self) -> None:
        if self._until is Until.ENDED and self._end.is_awaited:
            self._end.send()

    def _catch_up(self) -> None:
        for query in self._queries:
            query.processAllAvailable()
            if not query.isActive:
                raise InterruptedError(
                    f"the job on {self.output.path} was stopped early; run it again to resume"
                )


@contextmanager
def stream_job(feed: Feed, output: str) -> Iterator[StreamJob]:
    """Yield a job for declaring queries. On exit, run them until the feed's stop condition is met."""
    job = StreamJob(feed, output)
    try:
        yield job
        job.run()
    finally:
        job.stop()
