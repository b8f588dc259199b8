"""Streaming jobs that aggregate typed readings over time-based or row-based windows.

Event-time jobs only use readings with a valid event time. The watermark is the maximum event time of all
previous micro-batches minus ``delay_seconds``. A window closes when the watermark reaches its end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.changelog import IS_ADD
from gaugeline.operators.merging import aggregate_merge
from gaugeline.operators.moving import moving_average, sensor_window
from gaugeline.operators.ranking import UNFILLED_RANK, top_k_values
from gaugeline.operators.relational import union_labelled
from gaugeline.operators.windows import (
    WINDOW_COUNT_SCHEMA,
    TimeWindow,
    aggregate_windows,
    tumble_end,
    window_counts,
)
from gaugeline.readings import (
    DAY_SECONDS,
    NUMBERED_READING_SCHEMA,
    has_event_time,
    has_id,
    is_measurement,
    rankable_temperature,
    with_event_time,
)
from gaugeline.sinks.base import TableSink
from gaugeline.sources.feeds import Feed
from gaugeline.storage.tables import MergeTable, hourly_bucket
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.event_time import INITIAL_WATERMARK, WatermarkTracker
from gaugeline.streaming.job import stream_job
from gaugeline.streaming.state import EventTimeRowWindow

# A theta sketch with 2^14 entries is exact up to that many sensors, with a 0.8% standard error above that.
SKETCH_BITS = 14


def count_windows(
    readings: Feed,
    output: str,
    *,
    window_seconds: int = 10,
    slide_seconds: int | None = None,
    delay_seconds: int = 1,
) -> DataFrame:
    """Append each sensor's count per tumbling or hopping window once, when the window closes.

    A late reading is only counted in windows that are still open. ``closed_by`` is the delivery
    that closed the window, or null if it closed at end of input.
    """
    with stream_job(readings, output) as job:
        sink = TableSink(job.output / "counts", f"{WINDOW_COUNT_SCHEMA}, closed_by int")
        watermarked_df = job.with_watermark(
            with_event_time(job.rows).select("id", "ts"), delay_seconds
        )
        job.insert_closed_windows(
            sink,
            window_counts(watermarked_df, TimeWindow(window_seconds, slide_seconds)),
        )
    return sink.read()


def count_by_wall_clock(
    readings: Feed, output: str, *, window_seconds: int = 10
) -> DataFrame:
    """Count readings per sensor and processing-time window, for feeds with unreliable timestamps.

    Readings are never late. A window is appended once processing time passes its end, or at end of input.
    """
    with stream_job(readings, output) as job:
        sink = TableSink(job.output / "counts", WINDOW_COUNT_SCHEMA)
        timestamped_df = job.with_clock(
            job.rows.select("id", F.lit(True).alias("is_reading")), window_seconds
        )
        count_expr = F.count("is_reading").alias("cnt")
        windows_df = aggregate_windows(
            timestamped_df, ["id"], TimeWindow(window_seconds), count_expr, time="pt"
        )
        job.insert_into(sink, windows_df.where("cnt > 0"))
    return sink.read()


def top_two_per_window(
    readings: Feed, output: str, *, window_seconds: int = 10, delay_seconds: int = 1
) -> DataFrame:
    """Append each sensor's top two temperatures per tumbling window when it closes, padding missing ranks."""
    with stream_job(readings, output) as job:
        sink = TableSink(
            job.output / "ranks",
            "id string, window_end timestamp, temperature double, rank int",
        )

        def rank_batch(batch: MicroBatch) -> None:
            top_two_df = top_k_values(
                batch.rows,
                ["id", "window_end"],
                "temperature",
                2,
                "copies",
                UNFILLED_RANK,
            )
            batch.write(sink, top_two_df)

        # Spark has no top-k aggregate, so each open window stores a count per distinct temperature.
        events_df = with_event_time(job.rows).select(
            "id", "ts", rankable_temperature().alias("temperature")
        )
        events_df = job.with_watermark(events_df, delay_seconds)
        count_expr = F.count("*").alias("copies")
        job.on_batch(
            "ranks",
            aggregate_windows(
                events_df, ["id", "temperature"], TimeWindow(window_seconds), count_expr
            ),
            rank_batch,
        )
    return sink.read()


def estimate_active_sensors(
    readings: Feed,
    output: str,
    *,
    window_seconds: int = 3600,
    slide_seconds: int = 900,
    delay_seconds: int = 1,
) -> DataFrame:
    """Append the exact reading count and approximate distinct sensor count per hopping window.

    Readings are pre-aggregated into one sketch per slide interval. Closed slides are then merged into windows.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window_seconds must be a multiple of slide_seconds")
    with stream_job(readings, output) as job:
        sink = TableSink(
            job.output / "activity",
            "window_end timestamp, readings bigint, sensors bigint",
        )
        # Hash the id because sketches ignore empty strings.
        hashed_df = with_event_time(job.rows.where(has_id())).select(
            "ts", F.xxhash64("id").alias("sensor")
        )
        slides_df = (
            job.with_watermark(hashed_df, delay_seconds)
            .groupBy(TimeWindow(slide_seconds).over("ts"))
            .agg(
                F.count("*").alias("readings"),
                F.theta_sketch_agg("sensor", SKETCH_BITS).alias("sketch"),
            )
        )
        sensor_count = F.theta_sketch_estimate(
            F.theta_union_agg("sketch", SKETCH_BITS)
        ).alias("sensors")
        window = TimeWindow(window_seconds, slide_seconds)
        windows_df = aggregate_windows(
            slides_df,
            [],
            window,
            F.sum("readings").alias("readings"),
            sensor_count,
            time="window",
        )
        job.insert_into(
            sink, windows_df.select("window_end", "readings", "sensors"), chained=True
        )
    return sink.read()


def moving_averages(
    readings: Feed, output: str, *, frame_rows: int = 3, delay_seconds: int = 1
) -> DataFrame:
    """Append each reading's moving count and average once the watermark reaches it. Late readings are dropped."""
    with stream_job(readings, output) as job:
        schema = (
            "seq bigint, id string, ts timestamp, cnt bigint, avg_temperature double"
        )
        sink = TableSink(job.output / "averages", schema)
        window = sensor_window(frame_rows)
        window_state = EventTimeRowWindow(job.state("recent"), window, delay_seconds)

        def write_averages(batch: MicroBatch) -> None:
            prepared_df, _ = window_state.prepare(
                batch, batch.cache(batch.rows, filled=False)
            )
            batch.write(sink, moving_average(window, prepared_df))

        job.on_batch(
            "averages",
            with_event_time(_filter_valid_event_times(job.rows)),
            write_averages,
            flushes=True,
        )
    return sink.read()


def split_late_readings(
    readings: Feed, output: str, *, window_seconds: int = 10, delay_seconds: int = 1
) -> DataFrame:
    """Route readings whose window has closed to ``late`` for replay, and the rest to ``on_time``."""
    with stream_job(readings, output) as job:
        on_time_sink = TableSink(
            job.output / "on_time", f"{NUMBERED_READING_SCHEMA}, delivery int"
        )
        late_sink = TableSink(
            job.output / "late",
            f"{NUMBERED_READING_SCHEMA}, delivery int, seconds_late bigint",
        )
        tracker = WatermarkTracker(job.state("newest"), delay_seconds)

        def split_batch(batch: MicroBatch) -> None:
            batch_df = batch.rows.withColumn("delivery", F.lit(batch.delivery))
            seconds_late = tracker.advance(batch, batch_df).before - tumble_end(
                F.col("ts"), window_seconds
            )
            batch.write(
                late_sink,
                batch_df.where(seconds_late >= 0).withColumn(
                    "seconds_late", seconds_late
                ),
            )
            batch.write(on_time_sink, batch_df.where(seconds_late < 0))

        job.on_batch("split", _filter_valid_event_times(job.rows), split_batch)
    return late_sink.read()


def watch_watermark(
    readings: Feed, output: str, *, delay_seconds: int = 1
) -> DataFrame:
    """Report the watermark at the start of each delivery and the number of readings that arrived behind it."""
    with stream_job(readings, output) as job:
        schema = "delivery int, watermark timestamp, readings bigint, behind bigint"
        sink = TableSink(job.output / "watermarks", schema)
        tracker = WatermarkTracker(job.state("newest"), delay_seconds)

        def record_watermark(batch: MicroBatch) -> None:
            watermark_seconds = tracker.advance(batch, batch.rows).before
            watermark = F.timestamp_seconds(
                F.lit(
                    watermark_seconds if watermark_seconds > INITIAL_WATERMARK else None
                ).cast("bigint")
            )
            late_count = F.count_if(F.col("ts") < watermark_seconds)
            batch.write(
                sink,
                batch.rows.agg(
                    F.lit(batch.delivery), watermark, F.count("*"), late_count
                ),
            )

        job.on_batch(
            "watermarks",
            job.rows.where(has_event_time()).select("ts"),
            record_watermark,
        )
    return sink.read()


def correct_window_counts(
    readings: Feed, output: str, *, window_seconds: int = 10
) -> DataFrame:
    """Publish window counts after every delivery, correcting them with retractions for arbitrarily late rows.

    The changelog is written to the ``corrections`` table and the current counts to ``counts``.
    """
    keys = ["id", "window_end"]
    with stream_job(readings, output) as job:
        schema = (
            "delivery int, id string, window_end timestamp, is_add boolean, cnt bigint"
        )
        corrections_sink = TableSink(job.output / "corrections", schema, changelog=True)
        counts_table = MergeTable(
            job.output / "counts",
            WINDOW_COUNT_SCHEMA,
            aggregate_merge(keys, cnt=F.sum),
            _window_bucket(),
        )
        retraction = F.struct(
            F.lit(False).alias(IS_ADD), F.col("published").alias("cnt")
        )
        addition = F.struct(
            F.lit(True).alias(IS_ADD),
            (F.coalesce("published", F.lit(0)) + F.col("cnt")).alias("cnt"),
        )

        def update_counts(batch: MicroBatch) -> None:
            increments_df = batch.cache(
                window_counts(batch.rows, TimeWindow(window_seconds)), filled=False
            )
            affected_partitions = counts_table.partitions_of(increments_df)
            batch.submit(
                counts_table.write, increments_df, batch.id, affected_partitions
            )
            published_df = counts_table.read(
                batch.id, affected_partitions
            ).withColumnRenamed("cnt", "published")
            changelog_df = increments_df.join(published_df, keys, "left").select(
                F.lit(batch.delivery), *keys, F.inline(F.array(retraction, addition))
            )
            batch.write(corrections_sink, changelog_df.where(F.col("cnt").isNotNull()))

        job.on_batch(
            "corrections",
            with_event_time(job.rows.where(has_id())).select("id", "ts"),
            update_counts,
        )
    return corrections_sink.read()


def maintain_rollups(
    readings: Feed,
    output: str,
    *,
    window_seconds: Sequence[int] = (10, 60, 3600, 86_400),
) -> DataFrame:
    """Incrementally maintain one temperature rollup table per window size, including late readings.

    Each delivery is aggregated once, at the smallest window size. The tables store sums rather than means,
    so these partial aggregates can be merged into every level with all readings weighted equally.
    """
    min_size = min(window_seconds)
    if any(size % min_size or DAY_SECONDS % size for size in window_seconds):
        raise ValueError(
            "window sizes must be multiples of the smallest one, and divide a day"
        )
    schema = """id string, window_end timestamp, cnt bigint,
        min_temperature double, max_temperature double, sum_temperature double"""
    agg_funcs = {
        "min_temperature": F.min,
        "max_temperature": F.max,
        "sum_temperature": F.sum,
    }
    merge = aggregate_merge(["id", "window_end"], cnt=F.sum, **agg_funcs)
    agg_exprs = [
        F.count("*").alias("cnt"),
        *(func("temperature").alias(name) for name, func in agg_funcs.items()),
    ]

    with stream_job(readings, output) as job:
        rollup_tables = {
            size: MergeTable(
                job.output / f"per_{size}s", schema, merge, _window_bucket()
            )
            for size in window_seconds
        }

        def update_rollups(batch: MicroBatch) -> None:
            partial_agg_df = batch.cache(
                aggregate_windows(batch.rows, ["id"], TimeWindow(min_size), *agg_exprs)
            )
            for size, table in rollup_tables.items():
                window_end = F.timestamp_seconds(
                    tumble_end(F.unix_seconds("window_end") - 1, size)
                )
                batch.submit(
                    table.write,
                    partial_agg_df.withColumn("window_end", window_end),
                    batch.id,
                )

        valid_df = job.rows.where(is_measurement())
        job.on_batch(
            "rollups",
            with_event_time(valid_df).select("id", "ts", "temperature"),
            update_rollups,
        )
    rollups_df = union_labelled(
        "window_seconds", {size: table.read() for size, table in rollup_tables.items()}
    )
    return rollups_df.withColumn(
        "avg_temperature", F.col("sum_temperature") / F.col("cnt")
    ).drop("sum_temperature")


def _filter_valid_event_times(readings: DataFrame) -> DataFrame:
    return readings.where(has_event_time()).select("seq", "id", "ts", "temperature")


def _window_bucket() -> Column:
    return hourly_bucket(F.unix_seconds("window_end") - 1, "id")
