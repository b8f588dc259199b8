"""Event-time window aggregations for both batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.relational import run_sql

WINDOW_COUNT_SCHEMA = "id string, cnt bigint, window_end timestamp"


@dataclass(frozen=True)
class TimeWindow:
    """Half-open windows of ``size`` seconds, aligned to the epoch.

    Windows are tumbling by default. Sliding windows start every ``slide`` seconds, so a row can fall into several.
    """

    size: int
    slide: int | None = None

    @property
    def durations(self) -> tuple[str, str]:
        return f"{self.size} seconds", f"{self.slide or self.size} seconds"

    def over(self, time: str) -> Column:
        return F.window(time, *self.durations)


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    window: TimeWindow,
    *aggregates: Column,
    time: str = "ts",
) -> DataFrame:
    """Aggregate per key and window. The last column, ``window_end``, is the window's exclusive end time."""
    aggregated_df = df.groupBy(*keys, window.over(time)).agg(*aggregates)
    return aggregated_df.withColumn("window_end", F.col("window.end")).drop("window")


def window_counts(
    readings: DataFrame, window: TimeWindow, time: str = "ts"
) -> DataFrame:
    """Count the readings per sensor and window as ``cnt``. Readings with a null id form windows with a count of 0."""
    return aggregate_windows(
        readings, ["id"], window, F.count("id").alias("cnt"), time=time
    )


def window_counts_by_sql(readings: DataFrame, window: TimeWindow) -> DataFrame:
    """Compute ``window_counts`` in SQL using a temporary view."""
    size, slide = window.durations
    sql_text = f"""
        SELECT id, count(id) AS cnt, window.end AS window_end
        FROM timed_readings
        GROUP BY id, window(ts, '{size}', '{slide}')
    """
    return run_sql(sql_text, {"timed_readings": readings})


def temperature_summary() -> list[Column]:
    """Return the standard window aggregates: row count and minimum, maximum and mean temperature."""
    return [
        F.count("*").alias("cnt"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
    ]


def tumble_end(epoch_seconds: Column, size: int) -> Column:
    """Return the exclusive end of the tumbling window containing ``epoch_seconds``, also in epoch seconds."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(size)) + size
