"""Batch and streaming readers for the five sensor tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.readings import NUMBERED_READING_SCHEMA, READING_SCHEMA
from gaugeline.sources.feeds import DeliveryFeed, Feed, TableFeed, Until
from gaugeline.sources.topics import MESSAGE_SCHEMA, create_topic_feed

READINGS = "sensor_readings"
LINES = "sensor_lines"
MESSAGES = "sensor_messages"
FILES = "sensor_files"
CHANGES = "sensor_changes"

SCHEMAS = {
    READINGS: f"{NUMBERED_READING_SCHEMA}, delivery int",
    LINES: "seq bigint, file_name string, line string",
    MESSAGES: MESSAGE_SCHEMA,
    FILES: "file_id bigint, file_name string, body string",
    CHANGES: f"seq bigint, is_add boolean, {READING_SCHEMA}",
}

# Sensor id that the single-sensor queries filter on.
SENSOR = "sensor_1"


def table_path(tables: str, name: str) -> str:
    return f"{tables}/{name}.parquet"


def table(spark: SparkSession, tables: str, name: str = READINGS) -> DataFrame:
    """Read a Parquet table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))


def open_table_feed(
    spark: SparkSession, tables: str, name: str = READINGS, where: Column | None = None
) -> Feed:
    """Open a table as a bounded stream whose rows arrive in a single batch."""
    return TableFeed(
        spark, table_path(tables, name), Until.ENDED, schema=SCHEMAS[name], where=where
    )


def open_delivery_feed(spark: SparkSession, tables: str, *columns: str) -> Feed:
    """Open the readings as a bounded stream with one batch per delivery, optionally selecting ``columns``."""
    readings = table(spark, tables)
    return DeliveryFeed(
        readings.select(*columns, "delivery") if columns else readings, Until.ENDED
    )


def open_topic_feed(spark: SparkSession, tables: str) -> Feed:
    """Open the stored messages as a topic, consumed from the earliest offset to the latest."""
    return create_topic_feed(spark, table_path(tables, MESSAGES), until=Until.ENDED)


def get_last_delivery(readings: DataFrame) -> tuple[int, int]:
    """Return the highest delivery number and its first ``seq``, or ``(0, 0)`` if there are no readings."""
    delivery_starts = readings.groupBy("delivery").agg(F.min("seq"))
    return tuple(delivery_starts.orderBy(F.desc("delivery")).first() or (0, 0))
