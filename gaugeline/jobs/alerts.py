"""Streaming jobs that monitor each sensor for temperature jumps, inactivity, limit violations and anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.analytics.anomalies import (
    SCORES_SCHEMA,
    anomaly_window,
    classify_anomalies,
    long_term_stats,
    score_recent,
    get_unusable_readings,
)
from gaugeline.analytics.forecast import ForecastModel, build_features, history_window
from gaugeline.operators.moving import RowWindow
from gaugeline.operators.running import Totals, previous
from gaugeline.operators.slicing import skew_aware_join
from gaugeline.readings import (
    NUMBERED_READING_SCHEMA,
    has_event_time,
    has_id,
    is_measurement,
)
from gaugeline.sinks.base import TableSink
from gaugeline.sources.feeds import Feed
from gaugeline.storage.locations import Location
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.event_time import WatermarkBuffer, WatermarkTracker
from gaugeline.streaming.job import stream_job
from gaugeline.streaming.state import RowWindowState, RunningState


def alert_on_jumps(readings: Feed, output: str, *, degrees: float = 10.0) -> DataFrame:
    """Append every reading that differs from its sensor's previous one by more than ``degrees``."""
    with stream_job(readings, output) as job:
        sink = TableSink(
            job.output / "alerts",
            f"{NUMBERED_READING_SCHEMA}, previous_temperature double",
        )
        window = RowWindow(["id"], ["seq"], 1)
        window_state = RowWindowState(job.state("last_readings"), window)
        columns = ["seq", "id", "ts", "temperature"]

        def process_batch(batch: MicroBatch) -> None:
            prev_temperature = (
                F.lag("temperature").over(window.ordering).alias("before")
            )
            lagged_df = window.select(
                window_state.prepare(batch, batch.rows), *columns, prev_temperature
            )
            batch.write(
                sink,
                lagged_df.where(
                    F.abs(F.col("temperature") - F.col("before")) > degrees
                ),
            )

        job.on_batch(
            "alerts", job.rows.where(is_measurement()).select(*columns), process_batch
        )
    return sink.read()


def alert_on_silence(
    readings: Feed, output: str, *, seconds: int = 60, delay_seconds: int = 1
) -> DataFrame:
    """Alert on sensors that are inactive for more than ``seconds`` of event time.

    A row with a null ``resumed_at`` is appended to ``alerts`` once other sensors advance the watermark to the
    timeout, and another with ``resumed_at`` set when the sensor resumes. Each records its ``delivery``. Readings
    at or behind the watermark are dropped. Returns one row per gap, with ``raised_by`` and ``cleared_by``.
    """
    with stream_job(readings, output) as job:
        sink = TableSink(
            job.output / "alerts",
            "id string, last_seen timestamp, resumed_at timestamp, delivery int",
        )
        tracker = WatermarkTracker(job.state("newest"), delay_seconds)
        # A reading one second ahead of the watermark is safe to release: any earlier one would be dropped as late.
        buffer = WatermarkBuffer(job.state("waiting"), "ts - 1")
        last_seen_state = RunningState(
            job.state("last_seen"),
            ["id"],
            ["first"],
            Totals(last_seen=(F.max, F.col("last"))),
        )

        def process_batch(batch: MicroBatch) -> None:
            watermarks = tracker.advance(batch, batch.rows)
            ready_df = buffer.release(
                batch,
                batch.rows.where(F.col("ts") > watermarks.before),
                watermarks.after,
            )
            # A gap within one bucket cannot exceed the timeout, so only its first and last timestamps are needed.
            time_buckets = ready_df.groupBy(
                "id", F.floor(F.col("ts") / seconds).alias("stretch")
            )
            bounds_df = batch.cache(
                time_buckets.agg(F.min("ts").alias("first"), F.max("ts").alias("last")),
                filled=False,
            )
            resumed_df = last_seen_state.advance(batch, bounds_df).where(
                F.col("first") - previous("last_seen") > seconds
            )
            resumed_df = resumed_df.select(
                "id", previous("last_seen").alias("last_seen"), "first"
            )

            is_unreported = F.col("last_seen") > watermarks.before - seconds
            is_timed_out = (
                F.col("last_seen")
                <= (watermarks.newest - 1 if batch.ends_input else watermarks.after)
                - seconds
            )
            inactive_df = last_seen_state.summary_after(
                batch, bounds_df, among=is_unreported
            ).where(is_timed_out)
            new_alerts_df = inactive_df.unionByName(resumed_df.drop("first")).where(
                is_unreported
            )
            messages_df = resumed_df.unionByName(
                new_alerts_df, allowMissingColumns=True
            )
            timestamps = map(F.timestamp_seconds, ("last_seen", "first"))
            batch.write(
                sink,
                messages_df.select(
                    "id", *timestamps, F.lit(batch.delivery).cast("int")
                ),
            )

        job.on_batch(
            "alerts",
            job.rows.where(has_id() & has_event_time()).select("id", "ts"),
            process_batch,
            flushes=True,
        )
    return (
        sink.read()
        .groupBy("id", "last_seen")
        .agg(
            F.max("resumed_at").alias("resumed_at"),
            F.expr("max(delivery) FILTER (WHERE resumed_at IS NULL) AS raised_by"),
            F.expr("max(delivery) FILTER (WHERE resumed_at IS NOT NULL) AS cleared_by"),
        )
    )


def alert_outside_limits(
    readings: Feed, output: str, *, limits: DataFrame
) -> DataFrame:
    """Append every reading below its sensor's ``low_limit`` or above its ``high_limit``; see ``learn_limits``."""
    with stream_job(readings, output) as job:
        schema = "seq bigint, id string, temperature double, low_limit double, high_limit double"
        sink = TableSink(job.output / "alerts", schema)
        within_limits = F.col("temperature").between(
            F.col("low_limit"), F.col("high_limit")
        )

        def process_batch(batch: MicroBatch) -> None:
            batch.write(
                sink,
                skew_aware_join(batch.rows, limits, ["id"])
                .where(~within_limits)
                .select(*sink.schema.names),
            )

        job.on_batch(
            "alerts",
            job.rows.where(is_measurement()).select("seq", "id", "temperature"),
            process_batch,
        )
    return sink.read()


def forecast_readings(
    readings: Feed,
    output: str,
    *,
    model: str,
    history: DataFrame | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Append each reading with a prediction from the previous three, using the ``model`` saved by ``train_forecast``.

    ``history`` supplies the readings that precede the stream. If ``delivery`` is set, only that delivery is
    scored, and other streamed rows are used only to build lag features.
    """
    forecast_model = ForecastModel.load(Location(readings.spark, model))
    with stream_job(readings, output) as job:
        schema = "seq bigint, id string, temperature double, baseline double, predicted double"
        sink = TableSink(job.output / "forecasts", schema)
        window_state = RowWindowState(job.state("recent"), history_window())
        columns = ["seq", "id", "temperature"]
        should_score = (
            F.lit(True) if delivery is None else F.col("delivery") == delivery
        ).alias("wanted")
        if history is not None:
            window_state.start_from(
                history.where(is_measurement()).select(*columns, should_score)
            )

        def process_batch(batch: MicroBatch) -> None:
            features_df = build_features(
                window_state.prepare(batch, batch.rows), *columns, "wanted"
            ).where("wanted")
            batch.write(
                sink,
                features_df.select(*columns, "baseline", forecast_model.prediction()),
            )

        job.on_batch(
            "forecasts",
            job.rows.where(is_measurement()).select(*columns, should_score),
            process_batch,
        )
    return sink.read()


def score_readings(readings: Feed, output: str, *, memory: int = 30) -> DataFrame:
    """Append every reading with scores for spikes, drift and stuck values, and an anomaly classification.

    Each sensor's model consists of its last ``memory`` measurements and its long-term level and noise. It is
    updated incrementally and persists across restarts.
    """
    with stream_job(readings, output) as job:
        sink = TableSink(
            job.output / "scores",
            f"seq bigint, id string, temperature double, {SCORES_SCHEMA}",
        )
        window = anomaly_window(memory)
        window_state = RowWindowState(job.state("recent"), window)
        long_term_state = RunningState(
            job.state("all_time"), ["id"], ["seq"], long_term_stats()
        )

        def process_batch(batch: MicroBatch) -> None:
            recent_scores_df = score_recent(
                window, window_state.prepare(batch, batch.rows.where(is_measurement()))
            )
            classified_df = classify_anomalies(
                long_term_state.advance(
                    batch, batch.cache(recent_scores_df, filled=False)
                )
            )
            batch.write(
                sink,
                classified_df.unionByName(
                    get_unusable_readings(batch.rows), allowMissingColumns=True
                ),
            )

        job.on_batch(
            "scores", job.rows.select("seq", "id", "temperature"), process_batch
        )
    return sink.read()
