"""Jobs for order-dependent user SQL that Spark does not support on streams: row windows and accumulators.

These jobs buffer rows until the watermark passes them, run the SQL on the rows each batch releases, and then
evict those rows. Only rows with a valid event time are processed, and SQL sees that time as a timestamp. Rows
that the SQL filters out still advance the watermark.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.errors import UnsupportedQueryError
from gaugeline.functions.accumulators import Accumulator, TimeWeightedMean
from gaugeline.operators.moving import RowWindow
from gaugeline.operators.relational import run_sql
from gaugeline.operators.slicing import CARRIED, SLICE
from gaugeline.readings import with_event_time
from gaugeline.sinks.base import TableSink, deduplicate_column_names
from gaugeline.sources.feeds import Feed
from gaugeline.storage.tables import create_empty_df
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.event_time import WatermarkBuffer, WatermarkTracker
from gaugeline.streaming.job import stream_job
from gaugeline.streaming.state import EventTimeRowWindow

ROW_WINDOW_SYNTAX = "SELECT ... FROM ... [WHERE ...] WINDOW w AS (PARTITION BY keys ORDER BY time ROWS n PRECEDING)"
_ROW_WINDOW_QUERY_PATTERN = re.compile(
    r"""\s* SELECT \s (?P<body> (?: (?! \b(?:SELECT|JOIN|GROUP)\b | \bOVER\s*\( | \b(?:lag|lead)\s*\( ) . )+ )
        \s WINDOW \s+ (?P<name>\w+) \s+ AS \s* \(
            \s* PARTITION \s+ BY \s (?P<keys>[\w\s,]+) \s ORDER \s+ BY \s+ (?P<time>\w+) (?: \s*,\s* seq )?
            \s+ ROWS \s+ (?: BETWEEN \s+ )? (?P<preceding>\d+) \s+ PRECEDING (?: \s+ AND \s+ CURRENT \s+ ROW )?
        \s* \) [\s;]*""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_INPUT = "_input"


def is_row_window_query(text: str) -> bool:
    return bool(_ROW_WINDOW_QUERY_PATTERN.fullmatch(text))


def run_row_window_query(
    readings: Feed,
    output: str,
    *,
    sql: str,
    view: str = "readings",
    time_column: str = "ts",
    delay_seconds: int = 1,
) -> DataFrame:
    """Run a row-window SQL query and append each output row to the ``result`` table once, in event-time order.

    The query must end with a single named window, such as 'WINDOW w AS (PARTITION BY id ORDER BY ts ROWS 2
    PRECEDING)'; ``seq`` breaks timestamp ties. Rows arriving at or behind the watermark are dropped. The job adds
    ``released_by``: the delivery that released the row, or null if it was flushed at the end of the input.
    """
    query = _RowWindowQuery(sql, view, time_column)
    with stream_job(readings, output) as job:
        events_df = with_event_time(job.rows, time_column)
        result_schema = (
            query.on_unsliced(create_empty_df(job.spark, events_df.schema))
            .drop(_INPUT)
            .schema
        )
        sink = TableSink(
            job.output / "result",
            deduplicate_column_names(result_schema, after="released_by int"),
        )
        window_state = EventTimeRowWindow(
            job.state("recent"), query.window, delay_seconds
        )

        def process_batch(batch: MicroBatch) -> None:
            prepared_df, watermarks = window_state.prepare(
                batch, batch.cache(batch.rows, filled=False), query.selected
            )
            released_by = F.when(
                F.unix_seconds(f"{_INPUT}.{time_column}") <= watermarks.after,
                batch.delivery,
            ).cast("int")
            batch.write(
                sink,
                query.on_prepared(prepared_df).select("*", released_by).drop(_INPUT),
            )

        job.on_batch("result", events_df, process_batch, flushes=True)
    return sink.read()


def run_accumulator_query(
    readings: Feed,
    output: str,
    accumulators: Mapping[str, Accumulator] | None = None,
    *,
    sql: str,
    view: str = "readings",
    time_column: str = "ts",
    window_seconds: int = 10,
    delay_seconds: int = 1,
) -> DataFrame:
    """Run a SQL query with accumulators on each tumbling window as it closes, and append the results.

    The query receives the rows of closed windows with their ``window_end`` and must group by that column. It may
    call ``time_weighted_mean`` and the given ``accumulators`` (see ``Accumulator.register``). Rows that arrive
    after their window has closed are dropped.
    """
    for name, accumulator in {
        "time_weighted_mean": TimeWeightedMean(),
        **(accumulators or {}),
    }.items():
        accumulator.register(readings.spark, name)
    event_time_sql = f"unix_seconds({time_column})"
    window_end_sql = "unix_seconds(window_end)"
    with stream_job(readings, output) as job:
        window_end = F.expr(
            f"timestamp_seconds(({event_time_sql} DIV {window_seconds} + 1) * {window_seconds})"
        )
        events_df = with_event_time(job.rows, time_column).withColumn(
            "window_end", window_end
        )
        result_schema = run_sql(
            sql, {view: create_empty_df(job.spark, events_df.schema)}
        ).schema
        sink = TableSink(job.output / "result", deduplicate_column_names(result_schema))
        tracker = WatermarkTracker(job.state("newest"), delay_seconds, event_time_sql)
        window_buffer = WatermarkBuffer(job.state("open_windows"), window_end_sql)

        def process_batch(batch: MicroBatch) -> None:
            batch_df = batch.cache(batch.rows, filled=False)
            watermarks = tracker.advance(batch, batch_df)
            closed_windows_df = window_buffer.release(
                batch,
                batch_df.where(f"{window_end_sql} > {watermarks.before}"),
                watermarks.after,
            )
            batch.write(sink, run_sql(sql, {view: closed_windows_df}))

        job.on_batch("result", events_df, process_batch, flushes=True)
    return sink.read()


class _RowWindowQuery:
    """A query whose trailing WINDOW clause is rewritten so that a skewed key can be split across tasks."""

    def __init__(self, text: str, view: str, time_column: str):
        match = _ROW_WINDOW_QUERY_PATTERN.fullmatch(text)
        if not match or match["time"].lower() != time_column.lower():
            raise UnsupportedQueryError(
                f"expected aggregates over one window by {time_column}: {ROW_WINDOW_SYNTAX}"
            )
        self.window = RowWindow(
            re.findall(r"\w+", match["keys"]),
            [time_column, "seq"],
            int(match["preceding"]),
        )
        self._view = view
        self._rest = (
            f"{match['body']}\nWINDOW {match['name']} AS ({self.window.definition})"
        )

    def on_prepared(self, prepared_df: DataFrame) -> DataFrame:
        """Run the query on prepared rows, attaching each result's source row as the ``_INPUT`` struct."""
        fields = ", ".join(f"`{name}`" for name in prepared_df.columns)
        result_df = run_sql(
            f"SELECT struct({fields}) AS {_INPUT}, {self._rest}",
            {self._view: prepared_df},
        )
        return result_df.where(f"NOT {_INPUT}.{CARRIED}").drop(CARRIED, SLICE)

    def on_unsliced(self, df: DataFrame) -> DataFrame:
        return self.on_prepared(self.window.prepare(df, quiet=True))

    def selected(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the query's filter. Spark prunes the unused window, avoiding its shuffle."""
        return self.on_unsliced(df).select(f"{_INPUT}.*").drop(CARRIED, SLICE)
