"""Streaming jobs on lines of text such as ``sensor_1,1709100033,21.6``.

Every job writes invalid lines to the ``quarantine`` table, or fails on the first one if ``strict`` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.strings import ScaledHash, SplitWords
from gaugeline.jobs.intake import on_line_readings
from gaugeline.operators.changelog import (
    MESSAGE_HEADER_SCHEMA,
    average_messages,
    count_messages,
    top_two_messages,
)
from gaugeline.operators.moving import (
    moving_average,
    moving_average_by_sql,
    sensor_window,
)
from gaugeline.operators.relational import (
    select_and_rename,
    lateral_join,
    run_sql,
    sensor_temperatures,
    union_labelled,
)
from gaugeline.operators.running import Count, TopTwo
from gaugeline.operators.windows import (
    WINDOW_COUNT_SCHEMA,
    TimeWindow,
    window_counts_by_sql,
)
from gaugeline.readings import TEMPERATURE_SCHEMA, rankable_temperature, with_event_time
from gaugeline.sinks.text import CsvSink, PrintedTable
from gaugeline.sources.feeds import Feed
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.event_time import WindowCounter
from gaugeline.streaming.job import stream_job
from gaugeline.streaming.state import AverageState, EventTimeRowWindow, RunningState


def filter_sensor(
    lines: Feed, output: str, *, sensor_id: str, strict: bool = False
) -> DataFrame:
    """Print one sensor's temperatures, selected by a SQL query."""
    with stream_job(lines, output) as job:
        sink = PrintedTable(job.output / "temperatures", TEMPERATURE_SCHEMA)

        def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
            query = "SELECT id, temperature FROM readings WHERE id = :sensor_id"
            batch.write(
                sink, run_sql(query, {"readings": readings}, sensor_id=sensor_id)
            )

        on_line_readings(
            job, process_batch, strict=strict, needed=F.col("id") == sensor_id
        )
    return sink.read()


def filter_and_count(
    lines: Feed, output: str, *, sensor_id: str, strict: bool = False
) -> DataFrame:
    """Read CSV records and print one sensor's temperatures and the changelog of per-sensor counts."""
    with stream_job(lines, output) as job:
        temperatures_sink = PrintedTable(
            job.output / "temperatures", TEMPERATURE_SCHEMA, "simple result"
        )
        schema = "id string, change_seq bigint, is_add boolean, cnt bigint"
        counts_sink = PrintedTable(
            job.output / "counts", schema, "agg result", changelog=True
        )
        count_state = RunningState(job.state("counts"), ["id"], ["seq"], Count())

        def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
            readings.createOrReplaceTempView("csv_readings")
            view_df = readings.sparkSession.table("csv_readings")
            batch.write(temperatures_sink, sensor_temperatures(view_df, sensor_id))
            batch.write(
                counts_sink,
                count_messages(
                    count_state.advance(batch, view_df.select("id", "seq"))
                ).drop("seq"),
            )

        on_line_readings(job, process_batch, strict=strict, csv=True)
    results_df = _union_tagged_results(temperatures_sink, counts_sink).fillna(
        True, "is_add"
    )
    return results_df.select("tag", "id", "temperature", "change_seq", "is_add", "cnt")


def export_sensor(
    lines: Feed, output: str, *, sensor_id: str, strict: bool = False
) -> DataFrame:
    """Export one sensor's temperatures to the CSV folder ``export``."""
    with stream_job(lines, output) as job:
        sink = CsvSink(job.output / "export", TEMPERATURE_SCHEMA)

        def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
            batch.write(
                sink,
                sensor_temperatures(
                    select_and_rename(readings, "id", "temperature", "ts"), sensor_id
                ),
            )

        on_line_readings(
            job, process_batch, strict=strict, needed=F.col("id") == sensor_id
        )
    return sink.lines_with_values()


def event_time_windows(
    lines: Feed,
    output: str,
    *,
    window_seconds: int = 10,
    slide_seconds: int = 4,
    frame_rows: int = 3,
    delay_seconds: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Print tumbling counts, hopping counts and moving averages per sensor, in event time.

    Each line is parsed once, and all four outputs follow one watermark.
    """
    with stream_job(lines, output) as job:
        tumbling_sink = PrintedTable(
            job.output / "tumbling", WINDOW_COUNT_SCHEMA, "agg result"
        )
        hopping_sink = PrintedTable(
            job.output / "hopping", WINDOW_COUNT_SCHEMA, "agg sql"
        )
        average_schema = "cnt bigint, avg_temperature double"
        moving_sink = PrintedTable(
            job.output / "moving",
            f"seq bigint, id string, ts timestamp, {average_schema}",
            "over result",
        )
        moving_sql_sink = PrintedTable(
            job.output / "moving_sql",
            f"seq bigint, id string, {average_schema}",
            "over sql",
        )

        window = sensor_window(frame_rows)
        window_state = EventTimeRowWindow(job.state("recent"), window, delay_seconds)
        tumbling_counter = WindowCounter(
            job.state("tumbling"), TimeWindow(window_seconds)
        )
        hopping_counter = WindowCounter(
            job.state("hopping"),
            TimeWindow(window_seconds, slide_seconds),
            window_counts_by_sql,
        )

        def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
            events_df = with_event_time(readings)
            prepared_df, watermarks = window_state.prepare(batch, events_df)
            batch.write(
                tumbling_sink, tumbling_counter.close(batch, events_df, watermarks)
            )
            batch.write(
                hopping_sink, hopping_counter.close(batch, events_df, watermarks)
            )
            batch.write(moving_sink, moving_average(window, prepared_df))
            batch.write(
                moving_sql_sink, moving_average_by_sql(window, prepared_df).drop("ts")
            )

        on_line_readings(job, process_batch, strict=strict, flushes=True)
    results_df = _union_tagged_results(
        tumbling_sink, hopping_sink, moving_sink, moving_sql_sink
    )
    return results_df.select(
        "tag", "id", "window_end", "seq", "ts", "cnt", "avg_temperature"
    )


def hash_ids(
    lines: Feed, output: str, *, factor: float = 1.23, strict: bool = False
) -> DataFrame:
    """Print each reading with the scaled hash of its id, once via the DataFrame API and once via SQL."""
    scaled_hash = ScaledHash(factor)
    scaled_hash.register(lines.spark, "scaled_hash")
    with stream_job(lines, output) as job:
        schema = "seq bigint, id string, ts timestamp, hash_code int"
        expression_sink = PrintedTable(job.output / "by_expression", schema, "table")
        sql_sink = PrintedTable(job.output / "by_sql", schema, "sql")

        def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
            events_df = with_event_time(readings)
            batch.write(
                expression_sink, events_df.select("seq", "id", "ts", scaled_hash("id"))
            )
            batch.write(
                sql_sink,
                run_sql(
                    "SELECT seq, id, ts, scaled_hash(id) FROM readings",
                    {"readings": events_df},
                ),
            )

        on_line_readings(job, process_batch, strict=strict)
    return _union_tagged_results(expression_sink, sql_sink)


def split_ids(
    lines: Feed, output: str, *, separator: str = "_", strict: bool = False
) -> DataFrame:
    """Print a row for each word in a reading's id, once via the DataFrame API and once via SQL."""
    split_words = SplitWords(separator)
    split_words.register(lines.spark, "split_words")
    with stream_job(lines, output) as job:
        schema = "id string, ts timestamp, word string, length int"
        expression_sink = PrintedTable(job.output / "by_expression", schema, "result")
        sql_sink = PrintedTable(job.output / "by_sql", schema, "sql result")

        def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
            events_df = with_event_time(readings).select("id", "ts")
            query = (
                "SELECT id, ts, words.* FROM readings, LATERAL split_words(id) AS words"
            )
            batch.write(expression_sink, lateral_join(events_df, split_words("id")))
            batch.write(sql_sink, run_sql(query, {"readings": events_df}))

        on_line_readings(job, process_batch, strict=strict)
    return _union_tagged_results(expression_sink, sql_sink)


def running_average(lines: Feed, output: str, *, strict: bool = False) -> DataFrame:
    """Print the changelog of each sensor's all-time average temperature."""
    with stream_job(lines, output) as job:
        schema = f"{MESSAGE_HEADER_SCHEMA}, avg_temperature double"
        changelog_sink = PrintedTable(
            job.output / "averages", schema, "avg result", changelog=True
        )
        average_state = AverageState(
            job.state("averages"), ["id"], ["seq"], F.col("temperature")
        )

        def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
            batch.write(
                changelog_sink, average_messages(average_state.advance(batch, readings))
            )

        on_line_readings(job, process_batch, strict=strict)
    return changelog_sink.read()


def running_top_two(lines: Feed, output: str, *, strict: bool = False) -> DataFrame:
    """Print the changelog of each sensor's two highest temperatures."""
    with stream_job(lines, output) as job:
        schema = f"{MESSAGE_HEADER_SCHEMA}, temperature double, rank int"
        changelog_sink = PrintedTable(
            job.output / "top_two", schema, "result", changelog=True
        )
        top_two_state = RunningState(
            job.state("top_two"), ["id"], ["seq"], TopTwo(rankable_temperature())
        )

        def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
            batch.write(
                changelog_sink, top_two_messages(top_two_state.advance(batch, readings))
            )

        on_line_readings(job, process_batch, strict=strict)
    return changelog_sink.read()


def _union_tagged_results(*sinks: PrintedTable) -> DataFrame:
    return union_labelled("tag", {sink.tag: sink.read() for sink in sinks})
