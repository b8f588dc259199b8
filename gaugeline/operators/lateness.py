"""Replay a stored feed in arrival order to simulate how a watermark would affect each reading.

The watermark is the maximum event time seen so far across all sensors, minus a delay. A window closes
when the watermark reaches its end. These functions take readings with ``ts`` in epoch seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.running import Totals, previous, with_running_aggregate
from gaugeline.operators.windows import tumble_end
from gaugeline.readings import has_event_time, has_id


def with_prior_max_event_time(
    readings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``newest_before``, the maximum valid ``ts`` among earlier arrivals, per key if ``keys`` are given."""
    max_event_time = Totals(newest=(F.max, F.when(has_event_time(), F.col("ts"))))
    return with_running_aggregate(readings, keys, ["seq"], max_event_time).select(
        *readings.columns, previous("newest").alias("newest_before")
    )


def trace_watermark(readings: DataFrame, delay: int) -> DataFrame:
    """Return the ``watermark`` at each reading's arrival and the reading's lateness as ``seconds_behind``."""
    watermark = F.col("newest_before") - delay
    return _replay_readings(readings).select(
        "seq",
        "id",
        F.timestamp_seconds("ts").alias("event_time"),
        F.timestamp_seconds(watermark).alias("watermark"),
        F.greatest(watermark - F.col("ts"), F.lit(0)).alias("seconds_behind"),
    )


def count_dropped(readings: DataFrame, window_seconds: int, delay: int) -> DataFrame:
    """Per sensor and tumbling window, count the readings ``kept`` and those ``dropped`` for arriving after it closed."""
    window_end = tumble_end(F.col("ts"), window_seconds)
    dropped_count = F.count_if(window_end <= F.col("newest_before") - delay)
    return (
        _replay_readings(readings)
        .groupBy("id", F.timestamp_seconds(window_end).alias("window_end"))
        .agg(
            (F.count("*") - dropped_count).alias("kept"), dropped_count.alias("dropped")
        )
    )


def compare_delays(
    readings: DataFrame, window_seconds: int, delays: Sequence[int]
) -> DataFrame:
    """Count the dropped readings and affected sensors for each candidate delay in a single replay."""
    seconds_past_end = F.col("newest_before") - tumble_end(F.col("ts"), window_seconds)
    dropped_cols = {delay: f"lost_{index}" for index, delay in enumerate(delays)}
    per_sensor_df = (
        _replay_readings(readings)
        .groupBy("id")
        .agg(
            F.count("*").alias("readings"),
            *(
                F.count_if(seconds_past_end >= delay).alias(name)
                for delay, name in dropped_cols.items()
            ),
        )
    )
    delay_stats = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
            F.coalesce(F.sum(name), F.lit(0)).alias("dropped"),
            F.count_if(has_id() & (F.col(name) > 0)).alias("sensors_hit"),
        )
        for delay, name in dropped_cols.items()
    ]
    return per_sensor_df.agg(F.array(*delay_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _replay_readings(readings: DataFrame) -> DataFrame:
    return with_prior_max_event_time(
        readings.where(has_event_time()).select("seq", "id", "ts")
    )
