"""Event-time stream-stream join of the topic and the file feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.jobs.intake import (
    BAD_LINE_SCHEMA,
    BAD_MESSAGE_SCHEMA,
    Quarantine,
    add_line_numbers,
    prune_for_cache,
)
from gaugeline.operators.parsing import decode_csv, decode_messages, filter_valid_rows
from gaugeline.operators.relational import run_sql
from gaugeline.operators.running import Totals, with_running_aggregate, summarise
from gaugeline.readings import READING_SCHEMA, has_event_time, is_measurement
from gaugeline.sinks.base import TableSink
from gaugeline.sources.feeds import Feed
from gaugeline.storage.tables import SnapshotTable, VersionedValue
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.event_time import WatermarkBuffer, WatermarkTracker
from gaugeline.streaming.job import stream_job

COMPARISON_SCHEMA = f"partition_no bigint, offset_no bigint, {READING_SCHEMA}, line_seq bigint, difference double"
_LATEST_LINE_SCHEMA = (
    "id string, line struct<ts: bigint, number: bigint, temperature: double>"
)
_UNION_FEEDS_SQL = """
    SELECT id, ts, temperature, true AS is_message, partition_no, offset_no AS number FROM topic_readings
    UNION ALL SELECT id, ts, temperature, false, 0, seq FROM file_readings
"""


def compare_feeds(
    messages: Feed,
    output: str,
    *,
    lines: Feed,
    look_back_seconds: int = 10,
    delay_seconds: int = 1,
) -> DataFrame:
    """As-of join topic readings to ``lines`` by sensor, and append each with its temperature difference.

    Both feeds hold CSV records. Invalid records are quarantined, only measurements with an event time are used,
    and redelivered messages are deduplicated. Each message matches its sensor's latest line at or up to
    ``look_back_seconds`` before it. The watermark follows the slower feed, so either feed may run ahead.
    Readings are buffered until the watermark reaches them, and dropped if they arrive at or behind it.

    The feeds are unioned and ordered per sensor, and the latest line is carried forward to each message. This
    avoids generating candidate pairs, regardless of how many readings a sensor sends per second.
    """
    is_usable = is_measurement() & has_event_time()
    line_struct = F.when(~F.col("is_message"), F.struct("ts", "number", "temperature"))
    latest_line_agg = Totals(line=(F.max, line_struct))
    order_by = ["ts", "is_message", "partition_no", "number"]
    with stream_job(messages, output) as job:
        line_stream = job.add_feed("lines", lines)
        comparisons_sink = TableSink(job.output / "comparisons", COMPARISON_SCHEMA)
        message_quarantine = Quarantine(job.output / "messages", BAD_MESSAGE_SCHEMA)
        line_quarantine = Quarantine(job.output / "lines", BAD_LINE_SCHEMA)
        lines_read = VersionedValue(job.state("lines_read"))
        trackers = [
            WatermarkTracker(job.state(f"newest_{name}"), delay_seconds)
            for name in ("message", "line")
        ]
        buffer = WatermarkBuffer(job.state("waiting"))
        latest_lines_table = SnapshotTable(job.state("partners"), _LATEST_LINE_SCHEMA)

        def decode_feeds(batch: MicroBatch) -> dict[str, DataFrame]:
            messages_df, lines_df = (
                batch.rows.where(F.isnotnull(name)).select(f"{name}.*")
                for name in ("message", "line")
            )
            messages_df = batch.cache(
                prune_for_cache(
                    decode_messages(messages_df, READING_SCHEMA), is_usable, "payload"
                )
            )
            lines_df = decode_csv(
                add_line_numbers(batch, lines_df, lines_read), READING_SCHEMA
            )
            lines_df = batch.cache(
                prune_for_cache(lines_df, is_usable, "file_name", "line")
            )
            batch.write(message_quarantine, messages_df)
            batch.write(line_quarantine, lines_df)
            return {
                "topic_readings": filter_valid_rows(messages_df),
                "file_readings": filter_valid_rows(lines_df),
            }

        def process_batch(batch: MicroBatch) -> None:
            tables = decode_feeds(batch)
            watermarks = [
                tracker.advance(batch, df)
                for tracker, df in zip(trackers, tables.values())
            ]
            previous_watermark = min(wm.before for wm in watermarks)
            current_watermark = min(wm.after for wm in watermarks)
            on_time_df = run_sql(_UNION_FEEDS_SQL, tables).where(
                F.col("ts") > previous_watermark
            )
            ready_df = batch.cache(
                buffer.release(batch, on_time_df, current_watermark).distinct()
            )
            state_df = latest_lines_table.read(batch.id)
            latest_lines_df = summarise(
                ready_df, ["id"], order_by, latest_line_agg, state_df
            )
            batch.write(
                latest_lines_table,
                latest_lines_df.where(
                    F.col("line.ts") > current_watermark - look_back_seconds
                ),
            )

            is_recent = F.col("line.ts") >= F.col("ts") - look_back_seconds
            match_columns = [
                F.when(is_recent, F.expr(expr))
                for expr in ("line.number", "temperature - line.temperature")
            ]
            joined_df = with_running_aggregate(
                ready_df, ["id"], order_by, latest_line_agg, state_df
            ).where("is_message")
            batch.write(
                comparisons_sink,
                joined_df.select(
                    "partition_no", "number", "id", "ts", "temperature", *match_columns
                ),
            )

        message_stream = job.rows.select(
            F.struct("partition_no", "offset_no", "payload").alias("message")
        )
        combined_stream = message_stream.unionByName(
            line_stream.select(F.struct("*").alias("line")), allowMissingColumns=True
        )
        job.on_batch("comparisons", combined_stream, process_batch, flushes=True)
    return comparisons_sink.read()
