"""Streaming jobs that consume from or publish to topics of CSV-encoded messages.

``target`` is a ``kafka://host:port/topic`` URI or a directory that emulates a topic; it defaults to a
directory under ``output``. Malformed messages are written to the ``quarantine`` table with their partition
and offset, or fail the job if ``strict`` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.jobs.intake import (
    BAD_MESSAGE_SCHEMA,
    Quarantine,
    on_message_readings,
    on_readings,
)
from gaugeline.operators.parsing import ERROR, decode_messages, filter_valid_rows
from gaugeline.operators.relational import run_sql
from gaugeline.operators.windows import (
    TimeWindow,
    aggregate_windows,
    temperature_summary,
)
from gaugeline.readings import (
    DAY_SECONDS,
    NUMBERED_READING_SCHEMA,
    READING_SCHEMA,
    is_measurement,
    with_event_time,
)
from gaugeline.sinks.base import DailySink, Sink, TableSink
from gaugeline.sinks.topics import create_topic_sink
from gaugeline.sources.feeds import Feed
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.job import StreamJob, stream_job

POSITION_SCHEMA = "partition_no bigint, offset_no bigint"


def filter_topic(
    messages: Feed,
    output: str,
    *,
    sensor_id: str,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish one sensor's readings to another topic, as ``id,temp``."""
    with stream_job(messages, output) as job:
        sink = create_topic_sink(
            job.spark, target or f"{output}/filter_sensor", "id string, temp double"
        )
        _publish_sensor(job, sink, "id, temperature", sensor_id, strict)
    return sink.read()


def relay_topic(
    messages: Feed,
    output: str,
    *,
    sensor_id: str,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Like ``filter_topic``, but intended as a continuous relay between brokers.

    Delivery is at-least-once: the last batch may be resent to Kafka after a crash. Every message carries its
    source partition and offset as headers so that consumers can deduplicate.
    """
    with stream_job(messages, output) as job:
        schema = f"id string, temp double, {POSITION_SCHEMA}"
        sink = create_topic_sink(
            job.spark,
            target or f"{output}/filter_sensor",
            schema,
            ["partition_no", "offset_no"],
        )
        _publish_sensor(
            job, sink, "id, temperature, partition_no, offset_no", sensor_id, strict
        )
    return sink.read()


def _publish_sensor(
    job: StreamJob, sink: Sink, select_list: str, sensor_id: str, strict: bool
) -> None:
    def publish_batch(batch: MicroBatch, readings: DataFrame) -> None:
        sql = f"SELECT {select_list} FROM topic_readings WHERE id = :sensor_id"
        batch.write(
            sink, run_sql(sql, {"topic_readings": readings}, sensor_id=sensor_id)
        )

    on_message_readings(
        job, publish_batch, strict=strict, needed=F.col("id") == sensor_id
    )


def store_topic(messages: Feed, output: str, *, strict: bool = False) -> DataFrame:
    """Decode each message and append it to the typed ``readings`` table."""
    with stream_job(messages, output) as job:
        sink = TableSink(job.output / "readings", READING_SCHEMA)
        on_readings(
            job, lambda batch, readings: batch.write(sink, readings), strict=strict
        )
    return sink.read()


def decode_topic(messages: Feed, output: str) -> DataFrame:
    """Decode every message into a typed reading, with a ``status`` of 'ok' or the failure reason."""
    with stream_job(messages, output) as job:
        sink = TableSink(
            job.output / "decoded",
            f"{POSITION_SCHEMA}, status string, {READING_SCHEMA}",
        )
        quarantine = Quarantine(job.output, BAD_MESSAGE_SCHEMA)

        def write_batch(batch: MicroBatch) -> None:
            decoded_df = batch.cache(batch.rows)
            batch.write(quarantine, decoded_df)
            batch.write(
                sink,
                decoded_df.withColumn("status", F.coalesce(ERROR, F.lit("ok"))).select(
                    *sink.schema.names
                ),
            )

        job.on_batch(
            "messages",
            decode_messages(job.rows.drop("msg_key", "appended_at"), READING_SCHEMA),
            write_batch,
        )
    return sink.read()


def publish_readings(
    readings: Feed, output: str, *, target: str | None = None
) -> DataFrame:
    """Publish every reading as an unkeyed ``id,ts,temperature`` message, with its ``seq`` as a header."""
    with stream_job(readings, output) as job:
        sink = create_topic_sink(
            job.spark,
            target or f"{output}/sensor",
            NUMBERED_READING_SCHEMA,
            headers=["seq"],
        )
        job.insert_into(sink, job.rows.select("seq", "id", "ts", "temperature"))
    return sink.payloads()


def summarise_topic(
    messages: Feed,
    output: str,
    *,
    target: str | None = None,
    window_seconds: int = 10,
    delay_seconds: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Publish a summary of each sensor's temperatures per tumbling window, when the window closes."""
    schema = """id string, window_end timestamp, cnt bigint,
        min_temperature double, max_temperature double, avg_temperature double"""
    with stream_job(messages, output) as job:
        sink = create_topic_sink(
            job.spark, target or f"{output}/sensor_summary", schema
        )
        decoded_df = decode_messages(job.rows, READING_SCHEMA, strict)
        job.insert_into(Quarantine(job.output, BAD_MESSAGE_SCHEMA), decoded_df)
        valid_df = (
            filter_valid_rows(decoded_df)
            .where(is_measurement())
            .select("id", "ts", "temperature")
        )
        watermarked_df = job.with_watermark(with_event_time(valid_df), delay_seconds)
        summary_df = aggregate_windows(
            watermarked_df, ["id"], TimeWindow(window_seconds), *temperature_summary()
        )
        job.insert_into(sink, summary_df.select(*sink.schema.names))
    return sink.read()


def archive_topic(messages: Feed, output: str, *, strict: bool = False) -> DataFrame:
    """Write each message's reading once to the ``archive`` table, partitioned by UTC date."""
    with stream_job(messages, output) as job:
        schema = f"{POSITION_SCHEMA}, {READING_SCHEMA}, appended_on date"
        sink = DailySink(job.output / "archive", schema, F.col("appended_on"))
        utc_date = F.date_from_unix_date(
            F.floor(F.unix_seconds("appended_at") / DAY_SECONDS).cast("int")
        )

        def write_batch(batch: MicroBatch, readings: DataFrame) -> None:
            batch.write(
                sink,
                readings.withColumn("appended_on", utc_date).select(*sink.schema.names),
            )

        on_message_readings(job, write_batch, strict=strict, once=True)
    return sink.read()
