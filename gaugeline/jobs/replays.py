"""Jobs that publish counts as windows close and merge in late readings afterwards.

Both jobs run sequentially against the ``counts`` table in the same output folder. Each sets its own column to
a total rather than incrementing it, so writes are idempotent, even after an interrupted run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.merging import aggregate_merge
from gaugeline.operators.windows import TimeWindow, tumble_end
from gaugeline.readings import has_event_time, has_id, with_event_time
from gaugeline.sinks.base import TableSink
from gaugeline.sources.feeds import Feed
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import MergeTable, cached, hourly_bucket
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.event_time import WatermarkTracker, WindowCounter
from gaugeline.streaming.job import stream_job

LATE_READING_SCHEMA = (
    "seq bigint, id string, ts bigint, temperature double, window_end timestamp"
)


def publish_window_counts(
    readings: Feed, output: str, *, window_seconds: int = 10, delay_seconds: int = 1
) -> DataFrame:
    """Publish each window's count to ``counts`` when it closes, and write late readings to the ``late`` table.

    Return the late readings, to be passed to ``replay_late_readings``.
    """
    with stream_job(readings, output) as job:
        counts_table = _counts_table(job.output)
        late_sink = TableSink(job.output / "late", LATE_READING_SCHEMA)
        tracker = WatermarkTracker(job.state("newest"), delay_seconds)
        counter = WindowCounter(job.state("open_windows"), TimeWindow(window_seconds))
        window_end = tumble_end(F.col("ts"), window_seconds)

        def process_batch(batch: MicroBatch) -> None:
            batch_df = batch.cache(batch.rows, filled=False)
            watermarks = tracker.advance(batch, batch_df)
            batch.write(
                late_sink,
                batch_df.where(window_end <= watermarks.before).select(
                    "*", F.timestamp_seconds(window_end)
                ),
            )
            closed_windows_df = counter.close(
                batch, with_event_time(batch_df), watermarks
            )
            _merge(
                counts_table,
                closed_windows_df.selectExpr(
                    "id", "window_end", "cnt AS published_cnt", "0L AS late_rows"
                ),
            )

        events_df = job.rows.where(has_event_time()).select(
            "seq", "id", "ts", "temperature"
        )
        job.on_batch("counts", events_df, process_batch, flushes=True)
    return late_sink.read()


def replay_late_readings(late: DataFrame, output: str) -> DataFrame:
    """Merge the entire ``late`` table into ``counts`` in ``output``, so the counts match a batch computation.

    ``published_cnt`` is unchanged, and is null for windows that contain only late readings.
    """
    counts_table = _counts_table(Location(late.sparkSession, output))
    late_counts_df = late.groupBy("id", "window_end").agg(
        F.count("*").alias("late_rows")
    )
    _merge(
        counts_table,
        late_counts_df.withColumn("published_cnt", F.lit(None).cast("bigint")),
    )
    return counts_table.read()


def _counts_table(output: Location) -> MergeTable:
    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        merged_df = aggregate_merge(
            ["id", "window_end"], published_cnt=F.max, late_rows=F.max
        )(existing_df.drop("cnt"), updates_df)
        total = F.coalesce("published_cnt", F.lit(0)) + F.col("late_rows")
        return merged_df.withColumn("cnt", F.when(has_id(), total).otherwise(0))

    schema = "id string, window_end timestamp, published_cnt bigint, late_rows bigint, cnt bigint"
    return MergeTable(
        output / "counts",
        schema,
        merge_counts,
        hourly_bucket(F.unix_seconds("window_end") - 1, "id"),
    )


def _merge(counts_table: MergeTable, updates_df: DataFrame) -> None:
    with cached(updates_df, filled=False) as cached_df:
        counts_table.write(cached_df, (counts_table.last_version() or 0) + 1)
