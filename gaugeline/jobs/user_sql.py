"""Run arbitrary Spark SQL queries continuously over named streams.

The execution strategy depends on which output mode Spark accepts for the query. In order of preference:

1. Append-only results are written as they are produced. This includes windows if an event time is declared.
2. Aggregations are maintained by Spark and emitted as a changelog of additions and retractions. If each
   group yields one row that includes its keys, a batch processes only the changed groups. With ``HAVING`` or
   ``LIMIT``, Spark does not report removed rows, so the full result is diffed.
3. Queries that Spark cannot stream, such as nested aggregations or ``count(DISTINCT)``, are rejected unless
   ``reevaluate`` allows recomputing them over the full history. The cost of this grows with every batch.

For row windows and accumulators, see ``gaugeline.jobs.ordered_sql``.
"""

import re
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gaugeline.errors import UnsupportedQueryError, UpdatingResultError
from gaugeline.functions.user import UserFunction
from gaugeline.jobs.intake import decode_valid_readings, is_raw, on_readings
from gaugeline.jobs.ordered_sql import (
    ROW_WINDOW_SYNTAX,
    is_row_window_query,
    run_row_window_query,
)
from gaugeline.operators.changelog import diff_tables
from gaugeline.operators.merging import upsert_merge, semi_join_on_keys
from gaugeline.operators.relational import run_sql
from gaugeline.readings import with_event_time
from gaugeline.sinks.base import TableSink, deduplicate_column_names
from gaugeline.sinks.text import CsvSink
from gaugeline.sinks.topics import create_topic_sink
from gaugeline.sources.feeds import Feed
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import (
    MergeTable,
    SnapshotTable,
    key_bucket,
    create_empty_df,
    read_folders,
)
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.job import StreamJob, stream_job

CHANGELOG_PREFIX_SCHEMA = "batch_no bigint, is_add boolean"
# Logical plan operators that span multiple rows: those that keep streaming state, and those that depend on order.
_STATEFUL_OPERATORS = {
    "Aggregate",
    "Deduplicate",
    "Distinct",
    "Except",
    "GlobalLimit",
    "Intersect",
    "Join",
}
_ORDERING_OPERATORS = {"Offset", "Sort", "Window"}


class SinkKind(StrEnum):
    CSV = "csv"
    TOPIC = "topic"


@dataclass(frozen=True)
class NamedStream:
    """A feed exposed as a SQL view, with its rows decoded by ``prepare``.

    If ``time_column`` is set, rows without a valid event time are dropped and the column becomes a timestamp.
    Windows then close on a watermark ``delay_seconds`` behind the maximum event time, and at end of input,
    regardless of any filters in the query.
    """

    name: str
    feed: Feed
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows
    time_column: str | None = None
    delay_seconds: int = 1

    def view(self, job: StreamJob, rows: DataFrame) -> DataFrame:
        rows = self.prepare(rows)
        if self.time_column is None:
            return rows
        events_df = with_event_time(rows, self.time_column)
        return job.with_shielded_watermark(
            events_df, self.delay_seconds, self.time_column
        )


def run_query(
    readings: Feed,
    output: str,
    *,
    sql: str,
    view: str = "readings",
    time_column: str | None = None,
    delay_seconds: int = 1,
    reevaluate: bool = False,
) -> DataFrame:
    """Run a SQL query continuously over a stream named ``view``, writing to the ``result`` table.

    If ``time_column`` is set, the results of time windows and of a final row window are appended in event time.
    """
    if time_column and is_row_window_query(sql):
        options = {
            "view": view,
            "time_column": time_column,
            "delay_seconds": delay_seconds,
        }
        return run_row_window_query(readings, output, sql=sql, **options)
    stream = NamedStream(
        view, readings, time_column=time_column, delay_seconds=delay_seconds
    )
    return run_queries([stream], {"result": sql}, output, reevaluate=reevaluate)[
        "result"
    ]


def run_window_query(
    readings: Feed,
    output: str,
    *,
    sql: str,
    view: str = "readings",
    time_column: str = "ts",
    delay_seconds: int = 1,
) -> DataFrame:
    """Run a windowed SQL query and append each window to the ``result`` table once, when it closes.

    The query must group by ``window(<time_column>, ...)``. The job adds ``closed_by``, the delivery that closed
    the window, or null if it closed at end of input.
    """
    with stream_job(readings, output) as job:
        stream = NamedStream(
            view, readings, time_column=time_column, delay_seconds=delay_seconds
        )
        windows_df = run_sql(sql, {view: stream.view(job, job.rows)})
        result_sink = TableSink(
            job.output / "result",
            deduplicate_column_names(windows_df.schema, after="closed_by int"),
        )
        job.insert_closed_windows(
            result_sink,
            windows_df,
            chained=_has_multiple_stateful_operators(windows_df),
        )
    return result_sink.read()


def insert_query(
    records: Feed,
    output: str,
    *,
    sql: str,
    columns: str,
    sink: SinkKind = SinkKind.CSV,
    target: str | None = None,
    view: str = "readings",
    time_column: str | None = None,
    delay_seconds: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Run a SQL query over text lines, a topic or typed rows, writing to a CSV directory or a topic.

    Lines and messages are parsed into ``id``, ``ts`` and ``temperature``. Malformed records are quarantined, or
    fail the job if ``strict`` is set. The result is mapped by position to the ``columns`` schema, such as
    'id string, temp double'. A mismatched or updating result is rejected before anything is written.
    ``target`` is a directory or a ``kafka://`` URI, and defaults to the ``result`` directory under ``output``.
    """
    with stream_job(records, output) as job:
        target_uri = target or f"{output}/result"
        if SinkKind(sink) is SinkKind.TOPIC:
            result_sink = create_topic_sink(job.spark, target_uri, columns)
        else:
            result_sink = CsvSink(
                Location(job.spark, target_uri), columns, line_breaks=True
            )
        stream = NamedStream(
            view,
            records,
            lambda rows: decode_valid_readings(rows, strict),
            time_column,
            delay_seconds,
        )
        result_df = result_sink.bind(run_sql(sql, {view: stream.view(job, job.rows)}))

        def insert_batch(batch: MicroBatch, readings: DataFrame) -> None:
            input_df = (
                with_event_time(readings, time_column) if time_column else readings
            )
            batch.write(result_sink, run_sql(sql, {view: input_df}))

        if is_raw(job.rows) and _is_stateless(result_df):
            on_readings(job, insert_batch, strict=strict)
        else:
            job.insert_into(
                result_sink,
                result_df,
                chained=_has_multiple_stateful_operators(result_df),
            )
            if is_raw(job.rows) and not strict:
                on_readings(
                    job, lambda batch, readings: None, strict=False, needed=F.lit(False)
                )
    return result_sink.read().select(*result_sink.schema.names)


def run_queries(
    streams: list[NamedStream],
    queries: Mapping[str, str],
    output: str,
    functions: Mapping[str, UserFunction] | None = None,
    reevaluate: bool = False,
) -> dict[str, DataFrame]:
    """Run named SQL ``queries``, writing each result to a table of the same name.

    The first feed determines how long the job runs. Tables for updating results start with the ``batch_no``
    and ``is_add`` columns. Duplicate column names get a numeric suffix, as in ``id_2``.
    """
    primary, *other_streams = streams
    for name, function in (functions or {}).items():
        function.register(primary.feed.spark, name)
    with stream_job(primary.feed, output) as job:
        views = {primary.name: primary.view(job, job.rows)}
        views |= {
            stream.name: stream.view(
                job, job.add_feed(f"input_{stream.name}", stream.feed)
            )
            for stream in other_streams
        }
        # Analyse the queries against empty tables to surface errors before any query starts.
        for sql in queries.values():
            _run_on_empty_tables(sql, views)
        sinks = {
            name: _start(job, name, sql, views)
            or _recompute_each_batch(job, name, sql, views, reevaluate)
            for name, sql in queries.items()
        }
    return {name: sink.read() for name, sink in sinks.items()}


def _get_plan_operators(rows: DataFrame) -> list[str]:
    """Return the operator names in the analysed logical plan, root first, including subqueries."""
    return re.findall(
        r"^[ :+~-]*(\w+)",
        rows._jdf.queryExecution().analyzed().treeString(),
        re.MULTILINE,
    )


def _has_multiple_stateful_operators(rows: DataFrame) -> bool:
    return (
        sum(operator in _STATEFUL_OPERATORS for operator in _get_plan_operators(rows))
        > 1
    )


def _is_stateless(rows: DataFrame) -> bool:
    """Return whether the query has no cross-row operators, so it can run on each micro-batch independently."""
    operators = _get_plan_operators(rows)
    return operators.count("View") == 1 and (
        _STATEFUL_OPERATORS | _ORDERING_OPERATORS
    ).isdisjoint(operators)


def _get_grouping_key_indices(rows: DataFrame) -> list[int]:
    """Return the grouping keys' column indices if the plan root is an aggregate that outputs them all, else []."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() != "Aggregate":
        return []
    grouping_keys, output_exprs = (
        [scala_seq.apply(i) for i in range(scala_seq.size())]
        for scala_seq in (plan.groupingExpressions(), plan.aggregateExpressions())
    )
    unaliased_exprs = [
        expr.child() if expr.nodeName() == "Alias" else expr for expr in output_exprs
    ]
    matches = [
        [i for i, expr in enumerate(unaliased_exprs) if expr.semanticEquals(key)]
        for key in grouping_keys
    ]
    return [indices[0] for indices in matches] if all(matches) else []


def _run_on_empty_tables(sql: str, views: Mapping[str, DataFrame]) -> DataFrame:
    return run_sql(
        sql,
        {
            view: create_empty_df(df.sparkSession, df.schema)
            for view, df in views.items()
        },
    )


def _start(
    job: StreamJob, name: str, sql: str, views: Mapping[str, DataFrame]
) -> TableSink | None:
    """Start the query in the cheapest supported output mode. Return its sink, or None if no mode is supported."""
    try:
        result_df = run_sql(sql, views)
    except AnalysisException:
        return None
    with suppress(UpdatingResultError, AnalysisException):
        append_sink = TableSink(
            job.output / name,
            deduplicate_column_names(result_df.schema),
            changelog=True,
        )
        job.insert_into(
            append_sink, result_df, chained=_has_multiple_stateful_operators(result_df)
        )
        return append_sink
    changelog = _ChangelogResult(job, name, result_df)
    if changelog.keys:
        with suppress(AnalysisException):
            job.on_batch(
                name,
                result_df,
                lambda batch: changelog.update_groups(batch, batch.rows),
                mode="update",
            )
            return changelog.log
    with suppress(AnalysisException):
        job.on_batch(
            name,
            result_df,
            lambda batch: changelog.update_whole(batch, batch.rows),
            mode="complete",
        )
        return changelog.log
    return None


class _ChangelogResult:
    """A query result published as a per-batch changelog. Its state tables use positional column names."""

    def __init__(self, job: StreamJob, name: str, rows: DataFrame):
        self.log = TableSink(
            job.output / name,
            deduplicate_column_names(rows.schema, before=CHANGELOG_PREFIX_SCHEMA),
            changelog=True,
        )
        self.keys = [f"c{i}" for i in _get_grouping_key_indices(rows)]
        schema = StructType(
            [
                StructField(f"c{i}", field.dataType)
                for i, field in enumerate(rows.schema)
            ]
        )
        self._whole = SnapshotTable(job.state(f"{name}_current"), schema)
        self._groups = MergeTable(
            job.state(f"{name}_groups"),
            schema,
            upsert_merge(self.keys),
            key_bucket(*self.keys),
        )

    def update_whole(self, batch: MicroBatch, rows: DataFrame) -> None:
        self._whole.write(rows.toDF(*self._whole.schema.names), batch.id)
        self._publish(
            batch,
            self._whole.read(before=batch.id),
            self._whole.read(before=batch.id + 1),
        )

    def update_groups(self, batch: MicroBatch, rows: DataFrame) -> None:
        changed_df = batch.cache(rows.toDF(*self._groups.schema.names))
        buckets = self._groups.partitions_of(changed_df)
        batch.submit(self._groups.write, changed_df, batch.id, buckets)
        self._publish(
            batch,
            semi_join_on_keys(
                self._groups.read(batch.id, buckets), changed_df, self.keys
            ),
            changed_df,
        )

    def _publish(self, batch: MicroBatch, old_df: DataFrame, new_df: DataFrame) -> None:
        batch.write(
            self.log,
            diff_tables(old_df, new_df).select(F.lit(batch.id).cast("bigint"), "*"),
        )


def _recompute_each_batch(
    job: StreamJob,
    name: str,
    sql: str,
    views: Mapping[str, DataFrame],
    reevaluate: bool,
) -> TableSink:
    """Store all input streams using a single query, and rerun ``sql`` over the full history after each batch."""
    if not reevaluate:
        raise UnsupportedQueryError(
            f"Spark cannot run '{name}' on a stream. Set reevaluate to store all rows and run it anew after every "
            f"batch. A row window runs without that, given a time column and the form {ROW_WINDOW_SYNTAX}"
        )
    changelog = _ChangelogResult(job, name, _run_on_empty_tables(sql, views))
    struct_dfs = (df.select(F.struct("*").alias(view)) for view, df in views.items())
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        struct_dfs,
    )
    history = TableSink(job.state(f"{name}_history"), combined_df.schema)

    def recompute_result(batch: MicroBatch) -> None:
        history.write(batch.rows, batch.id)
        # The batch has its own SparkSession, so the streams' view names can be reused for static tables.
        history_df = read_folders(
            batch.rows.sparkSession,
            history.batch_folders(before=batch.id + 1),
            history.schema,
        )
        tables = {
            view: history_df.where(F.col(view).isNotNull()).select(f"{view}.*")
            for view in views
        }
        changelog.update_whole(batch, run_sql(sql, tables))

    job.on_batch(name, combined_df, recompute_result)
    return changelog.log
