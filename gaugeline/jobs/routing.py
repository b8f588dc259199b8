"""Streaming jobs that route typed readings to tables, with filtering, upserts or deduplication."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.errors import UpdatingResultError
from gaugeline.operators.merging import keep_latest_merge
from gaugeline.operators.relational import (
    select_and_rename,
    count_per_key,
    sensor_temperatures,
    union_labelled,
)
from gaugeline.operators.windows import TimeWindow, window_counts
from gaugeline.readings import (
    NUMBERED_READING_SCHEMA,
    READING_SCHEMA,
    has_id,
    with_event_time,
    with_processing_time,
)
from gaugeline.sinks.base import TableSink
from gaugeline.sinks.text import TextSink
from gaugeline.sinks.topics import StoredTopicSink
from gaugeline.sources.feeds import Feed
from gaugeline.storage.tables import MergeTable, key_bucket
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.job import stream_job

LOG = logging.getLogger(__name__)


def fan_out(readings: Feed, output: str, *, sensor_id: str) -> DataFrame:
    """Write to the ``archive`` (all rows), ``selected`` (one sensor) and ``incomplete`` (rows with nulls) tables.

    A single query reads the input once for all three tables, so they always converge after a restart.
    """
    with stream_job(readings, output) as job:
        sinks = [
            TableSink(job.output / name, NUMBERED_READING_SCHEMA)
            for name in ("archive", "selected", "incomplete")
        ]
        archive_sink, selected_sink, incomplete_sink = sinks

        def route_batch(batch: MicroBatch) -> None:
            # Reading the archived Parquet back with a filter is cheaper than caching the batch.
            archive_sink.write(batch.rows, batch.id)
            archived_df = archive_sink.read_batch(batch.id)
            batch.write(selected_sink, archived_df.where(F.col("id") == sensor_id))
            batch.write(
                incomplete_sink,
                archived_df.where(
                    F.isnull("id") | F.isnull("ts") | F.isnull("temperature")
                ),
            )

        job.on_batch(
            "routes", job.rows.select("seq", "id", "ts", "temperature"), route_batch
        )
    return union_labelled("sink_name", {sink.name: sink.read() for sink in sinks})


def stamp_processing_time(readings: Feed, output: str) -> DataFrame:
    """Append every reading with its processing time in the ``pt`` column."""
    with stream_job(readings, output) as job:
        sink = TableSink(
            job.output / "stamped",
            "seq bigint, id string, temperature double, ts bigint, pt timestamp",
        )
        job.insert_into(
            sink,
            with_processing_time(
                select_and_rename(job.rows, "seq", "id", "temperature", "ts")
            ),
        )
    return sink.read()


def keep_latest(readings: Feed, output: str) -> DataFrame:
    """Upsert each sensor's latest reading by event time. A late reading never overwrites a newer one."""
    with stream_job(readings, output) as job:
        schema = "id string, seq bigint, event_time timestamp, temperature double"
        merge = keep_latest_merge(["id"], ["event_time", "seq"])
        latest_table = MergeTable(
            job.output / "latest", schema, merge, key_bucket("id")
        )
        events_df = select_and_rename(
            with_event_time(job.rows.where(has_id())),
            "id",
            "seq",
            "temperature",
            event_time="ts",
        )
        job.merge_into(latest_table, events_df)
    return latest_table.read()


def drop_resent(readings: Feed, output: str) -> DataFrame:
    """Deduplicate readings and append each one once, no matter how late a duplicate arrives."""
    with stream_job(readings, output) as job:
        sink = TableSink(job.output / "readings", READING_SCHEMA)
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. pt is the batch timestamp.
        first_seen = F.min("pt").alias("first_seen")
        grouped = with_processing_time(job.rows).groupBy(
            "id", "ts", F.col("temperature").alias("value")
        )
        new_df = grouped.agg(F.min("temperature"), first_seen).where(
            F.col("first_seen") == F.current_timestamp()
        )

        def append_batch(batch: MicroBatch) -> None:
            batch.write(sink, batch.rows.drop("value", "first_seen"))

        job.on_batch("readings", new_df, append_batch, mode="update")
    return sink.read()


def offer_to_sinks(
    readings: Feed, output: str, *, sensor_id: str, window_seconds: int = 10
) -> DataFrame:
    """Try writing a filter, a windowed count and a running count to table, text and topic sinks.

    These sinks are append-only, so they reject the running count, which updates its rows. Returns one row
    per result and sink, with an ``accepted`` flag and the ``rows_written`` count.
    """
    attempts = []
    with stream_job(readings, output) as job:
        watermarked_df = job.with_watermark(
            with_event_time(job.rows).select("id", "ts"), delay=1
        )
        results = {
            "filter": sensor_temperatures(job.rows, sensor_id),
            "tumble": window_counts(watermarked_df, TimeWindow(window_seconds)),
            "count": count_per_key(job.rows, "id"),
        }
        for name, result_df in results.items():
            result_dir = job.output / name
            sinks = [
                TableSink(result_dir / "append_stream", result_df.schema),
                TextSink(result_dir / "file", result_df.schema),
                StoredTopicSink(result_dir / "topic", result_df.schema),
            ]
            try:
                job.insert_into_all(name, sinks, result_df)
                accepted = True
            except UpdatingResultError as exc:
                LOG.warning("%s", exc)
                accepted = False
            attempts += [(name, sink, accepted) for sink in sinks]
    summary_dfs = (
        sink.read().agg(F.lit(name), F.lit(sink.name), F.lit(accepted), F.count("*"))
        for name, sink, accepted in attempts
    )
    return reduce(lambda left, right: left.union(right), summary_dfs).toDF(
        "result_name", "sink_name", "accepted", "rows_written"
    )
