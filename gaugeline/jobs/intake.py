"""Shared ingestion steps for raw input: assign sequence numbers, decode and quarantine invalid records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.parsing import (
    ERROR,
    filter_invalid_rows,
    decode_csv,
    decode_messages,
    filter_valid_rows,
    parse_lines,
)
from gaugeline.operators.running import Totals, with_running_aggregate
from gaugeline.readings import READING_SCHEMA
from gaugeline.sinks.base import TableSink
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import VersionedValue
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.job import StreamJob

BAD_LINE_SCHEMA = "seq bigint, file_name string, line string, error string"
BAD_MESSAGE_SCHEMA = (
    "partition_no bigint, offset_no bigint, payload binary, error string"
)
READING_FIELDS = ("id", "ts", "temperature")

ReadingsHandler = Callable[[MicroBatch, DataFrame], None]


class Quarantine(TableSink):
    """Sink that filters decoded rows and writes the invalid ones to an output folder's ``quarantine`` table."""

    def __init__(self, output: Location, schema: str):
        super().__init__(output / "quarantine", schema)

    def bind(self, rows):
        return super().bind(filter_invalid_rows(rows).select(*self.schema.names))


def on_line_readings(
    job: StreamJob,
    handler: ReadingsHandler,
    *,
    strict: bool,
    csv: bool = False,
    flushes: bool = False,
    needed: Column | None = None,
) -> None:
    """Parse each micro-batch of lines and call ``handler`` with the valid readings, including ``seq``.

    Invalid lines are quarantined, or fail the job if ``strict`` is set. With ``csv``, lines are parsed as CSV.
    Lines are decoded once and cached; pass a ``needed`` predicate if the handler uses only some readings.
    """
    quarantine = Quarantine(job.output, BAD_LINE_SCHEMA)
    lines_read = VersionedValue(job.state("lines_read"))

    def process_batch(batch: MicroBatch) -> None:
        lines_df = add_line_numbers(batch, batch.rows, lines_read)
        decoded_df = (
            decode_csv(lines_df, READING_SCHEMA, strict)
            if csv
            else parse_lines(lines_df, strict)
        )
        decoded_df = batch.cache(
            prune_for_cache(decoded_df, needed, "file_name", "line")
        )
        batch.write(quarantine, decoded_df)
        handler(batch, filter_valid_rows(decoded_df).drop("file_name", "line"))

    job.on_batch("lines", job.rows, process_batch, flushes=flushes)


def on_message_readings(
    job: StreamJob,
    handler: ReadingsHandler,
    *,
    strict: bool,
    needed: Column | None = None,
    once: bool = False,
) -> None:
    """Call ``handler`` with the valid readings in each micro-batch of messages, including partition and offset.

    Invalid messages are quarantined, or fail the job if ``strict`` is set. See ``on_line_readings`` for ``needed``.
    ``once`` deduplicates redelivered messages, which keeps every partition and offset in Spark's state.
    """
    quarantine = Quarantine(job.output, BAD_MESSAGE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        decoded_df = batch.cache(batch.rows)
        batch.write(quarantine, decoded_df)
        handler(batch, filter_valid_rows(decoded_df).drop("payload"))

    messages_df = job.rows.drop("msg_key")
    if once:
        messages_df = messages_df.dropDuplicates(["partition_no", "offset_no"])
    decoded_df = decode_messages(messages_df, READING_SCHEMA, strict)
    job.on_batch(
        "messages", prune_for_cache(decoded_df, needed, "payload"), process_batch
    )


def is_raw(df: DataFrame) -> bool:
    """Return whether ``df`` holds raw messages or lines rather than typed rows."""
    return bool({"payload", "line"} & set(df.columns))


def decode_valid_readings(df: DataFrame, strict: bool) -> DataFrame:
    """Decode messages or lines and return the valid readings. Typed rows are returned unchanged."""
    if "payload" in df.columns:
        return filter_valid_rows(decode_messages(df, READING_SCHEMA, strict)).select(
            *READING_FIELDS
        )
    return (
        filter_valid_rows(parse_lines(df, strict)).select(*READING_FIELDS)
        if is_raw(df)
        else df
    )


def on_readings(
    job: StreamJob,
    handler: ReadingsHandler,
    *,
    strict: bool,
    needed: Column | None = None,
) -> None:
    """Call ``handler`` with each micro-batch's readings (see ``decode_valid_readings``); quarantine invalid rows."""
    register_handler = (
        on_message_readings if "payload" in job.rows.columns else on_line_readings
    )
    register_handler(
        job,
        lambda batch, df: handler(batch, df.select(*READING_FIELDS)),
        strict=strict,
        needed=needed,
    )


def add_line_numbers(
    batch: MicroBatch, lines_df: DataFrame, lines_read: VersionedValue
) -> DataFrame:
    """Add ``seq`` if it is missing. ``TextFeed`` lines are numbered from 1 by file age, file name and position.

    Each task reads its input split sequentially, so only the splits need sorting, not the lines.
    """
    if "seq" in lines_df.columns:
        return lines_df.select("seq", "file_name", "line")
    indexed_df = lines_df.withColumn("_place", F.monotonically_increasing_id())
    splits_df = batch.cache(
        indexed_df.groupBy("split").agg(
            F.max("_place").alias("last"), F.count("*").alias("lines")
        )
    )
    previous_count = lines_read.read(before=batch.id, default=0)
    lines_read.write(
        previous_count + (splits_df.agg(F.sum("lines")).first()[0] or 0), batch.id
    )
    cumulative_df = with_running_aggregate(
        splits_df, [], ["split"], Totals(through=(F.sum, F.col("lines")))
    )
    offsets_df = cumulative_df.select(
        "split", (previous_count + F.col("through") - F.col("last")).alias("_shift")
    )
    return indexed_df.join(offsets_df, "split").select(
        (F.col("_place") + F.col("_shift")).alias("seq"), "file_name", "line"
    )


def prune_for_cache(
    decoded_df: DataFrame, needed: Column | None, *raw_columns: str
) -> DataFrame:
    """Keep invalid rows intact; filter valid rows by ``needed`` and set their ``raw_columns`` to null."""
    is_invalid = F.isnotnull(ERROR)
    filtered_df = (
        decoded_df if needed is None else decoded_df.where(is_invalid | needed)
    )
    return filtered_df.withColumns(
        {name: F.when(is_invalid, F.col(name)) for name in raw_columns}
    )
