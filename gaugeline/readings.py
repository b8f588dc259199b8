"""Schemas and validation rules for sensor readings.

A reading has a sensor ``id``, an event time ``ts`` in epoch seconds and a ``temperature``. Feeds add
``seq``, a unique sequence number that increases in arrival order.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_SCHEMA = "id string, ts bigint, temperature double"
NUMBERED_READING_SCHEMA = f"seq bigint, {READING_SCHEMA}"
TEMPERATURE_SCHEMA = "id string, temperature double"

# Sensor clocks use 32-bit epoch seconds; larger values are either in milliseconds or corrupt.
EVENT_TIME_LIMIT = 2**32
DAY_SECONDS = 86_400


def has_id() -> Column:
    """Return true where the sensor id is not null."""
    return F.col("id").isNotNull()


def has_event_time(time_col: str = "ts") -> Column:
    """Return true where ``time_col`` is in the valid range of epoch seconds, or null where it is null."""
    return (F.col(time_col) > 0) & (F.col(time_col) < EVENT_TIME_LIMIT)


def has_finite_temperature() -> Column:
    """Return true where the temperature is neither NaN nor infinite, or null where it is null."""
    return F.abs("temperature") < math.inf


def is_measurement() -> Column:
    """Return true where a reading has a sensor id and a finite temperature, as models and alerts require."""
    return has_id() & has_finite_temperature()


def rankable_temperature() -> Column:
    """Return the temperature, replacing NaN and -Infinity with null so they cannot rank as a sensor's highest."""
    temperature = F.col("temperature")
    return F.when(~F.isnan(temperature) & (temperature > -math.inf), temperature)


def layout_time() -> Column:
    """Return ``ts`` for use in table layout, mapping invalid or missing event times to -1."""
    return F.when(has_event_time(), F.col("ts")).otherwise(-1)


def with_event_time(readings: DataFrame, time_col: str = "ts") -> DataFrame:
    """Filter to readings with a valid ``time_col``, converting it to a timestamp if needed."""
    if dict(readings.dtypes).get(time_col) == "timestamp":
        return readings.where(F.unix_seconds(time_col).between(1, EVENT_TIME_LIMIT - 1))
    return readings.where(has_event_time(time_col)).withColumn(
        time_col, F.timestamp_seconds(time_col)
    )


def with_processing_time(df: DataFrame, output_col: str = "pt") -> DataFrame:
    """Add a processing-time column. Streams use the micro-batch timestamp, which is preserved on replay."""
    return df.withColumn(output_col, F.current_timestamp())
