"""Feeds: streaming input sources and their stop conditions."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sources.files import stream_files
from gaugeline.storage.locations import Location, OwnedLocation
from gaugeline.storage.tables import Schema

# Split each delivery into several files so that all tasks can read it in parallel.
FILES_PER_TASK = 8
MIN_FILE_ROWS = 25_000


class Until(StrEnum):
    """Determines when a streaming job stops."""

    CAUGHT_UP = "caught-up"
    """Stop after processing the available input. Open windows are preserved for a later run to resume."""

    ENDED = "ended"
    """Stop after processing the available input, treating it as complete. Open windows are flushed."""

    STOPPED = "stopped"
    """Run until interrupted."""


class Feed(ABC):
    """A resumable streaming source. A restarted job continues after the rows it has already processed."""

    # Whether all input available at startup arrives in the first micro-batch.
    all_at_once = True
    # Whether the feed delivers input incrementally through ``arrivals``.
    stepwise = False

    def __init__(self, spark: SparkSession, until: Until):
        self.spark = spark
        self.until = Until(until)

    @abstractmethod
    def open(self, state_folder: Location) -> DataFrame:
        """Open the stream. ``state_folder`` is private to the feed and is persisted with the job's progress."""

    def arrivals(self) -> Iterator[None]:
        """Deliver more input on each iteration. The job finishes each step before requesting the next."""
        return iter(())

    def delivery(self, batch_id: int) -> int | None:
        """Return the current delivery number. By default, each micro-batch is one delivery."""
        return batch_id + 1

    def close(self) -> None:
        """Clean up after the job has processed all input and stopped."""


class TableFeed(Feed):
    """Streams a Parquet file, or a folder that receives new Parquet files.

    Jobs that depend on ``seq`` order require files to arrive in that order. If ``where`` is given, only
    matching rows are streamed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        until: Until = Until.CAUGHT_UP,
        files_per_batch: int | None = None,
        schema: Schema | None = None,
        where: Column | None = None,
    ):
        super().__init__(spark, until)
        self.all_at_once = not files_per_batch
        self.source = Location(spark, path)
        self._files_per_batch = files_per_batch
        self._schema = schema
        self._where = where

    def open(self, state_folder):
        schema = self._schema or self.spark.read.parquet(self.source.path).schema
        df = stream_files(
            self.spark.readStream.format("parquet").schema(schema),
            self.source,
            self._files_per_batch,
        )
        return df if self._where is None else df.where(self._where)


class TextFeed(Feed):
    """Streams a text file, or a folder that receives new text files, as ``file_name`` and ``line``.

    The ``split`` column identifies each line's file split and sorts in arrival order. Jobs use it to
    assign line numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        until: Until = Until.CAUGHT_UP,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, until)
        self.all_at_once = not files_per_batch
        self._source = Location(spark, path)
        self._files_per_batch = files_per_batch

    def open(self, state_folder):
        reader = self.spark.readStream.format("text").option(
            "recursiveFileLookup", True
        )
        split = F.struct(
            "_metadata.file_modification_time",
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        text_df = stream_files(reader, self._source, self._files_per_batch)
        return text_df.select(
            "_metadata.file_name", F.col("value").alias("line"), split.alias("split")
        )


class DeliveryFeed(Feed):
    """Replays a stored table one ``delivery`` value at a time, in ascending order.

    A single pass partitions the rows into one staging folder per delivery. Each folder is then atomically
    renamed into the watched inbox, so each delivery becomes one micro-batch that is read in parallel.
    A later run resumes after the last delivery in the inbox.
    """

    all_at_once = False
    stepwise = True

    def __init__(self, table: DataFrame, until: Until = Until.CAUGHT_UP):
        super().__init__(table.sparkSession, until)
        self._table = table
        self._folder: Location | None = None
        self._current: int | None = None
        self._handed_over: list[OwnedLocation] = []

    def open(self, state_folder):
        self._folder = state_folder
        inbox = (state_folder / "inbox").create()
        self._current = max(inbox.numbered("number"), default=None)
        reader = self.spark.readStream.format("parquet").schema(self._table.schema)
        return stream_files(reader.option("recursiveFileLookup", True), inbox)

    def arrivals(self):
        pending_df = (
            self._table
            if self._current is None
            else self._table.where(F.col("delivery") > self._current)
        )
        num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        max_records = max(
            MIN_FILE_ROWS, pending_df.count() // (FILES_PER_TASK * num_tasks)
        )
        with self._folder.draft() as staging:
            writer = pending_df.withColumn("number", F.col("delivery")).write.option(
                "maxRecordsPerFile", max_records
            )
            writer.partitionBy("number").parquet(staging.path)
            for delivery_number, folder in staging.numbered("number").items():
                self._current = delivery_number
                self._handed_over.append(
                    folder.move_to(self._folder / "inbox" / folder.name)
                )
                yield

    def delivery(self, batch_id):
        return self._current

    def close(self):
        # Keep the empty folders as markers of completed deliveries.
        while self._handed_over:
            for copied_file in self._handed_over.pop().children():
                copied_file.remove()
