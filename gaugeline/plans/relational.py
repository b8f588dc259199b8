"""Projections, filters, views and basic aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.analytics import fleet
from gaugeline.functions.strings import SplitWords
from gaugeline.operators import relational
from gaugeline.operators.parsing import filter_valid_rows, parse_lines
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import (
    LINES,
    READINGS,
    SENSOR,
    open_table_feed,
    table,
    table_path,
)
from gaugeline.readings import READING_SCHEMA, with_event_time, with_processing_time
from gaugeline.sinks.base import TableSink
from gaugeline.sources.files import register_table
from gaugeline.storage.locations import create_work_folder
from gaugeline.streaming.job import stream_job


def stream_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """Parse a stream of raw lines into a table of valid readings, with one column per field."""
    with stream_job(
        open_table_feed(spark, tables, LINES), create_work_folder(spark)
    ) as job:
        sink = TableSink(job.output / "readings", READING_SCHEMA)
        job.insert_into(
            sink, filter_valid_rows(parse_lines(job.rows.select("line"))).drop("line")
        )
    return sink.read()


STREAM_TO_TABLE_SQL = f"SELECT id, ts, temperature FROM {sql.LINE_READINGS}"


def bound_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Select the reading columns by name, reordering and renaming them."""
    return relational.select_and_rename(
        table(spark, tables), "id", "temperature", epoch_seconds="ts"
    )


BOUND_FIELDS_SQL = "SELECT id, temperature, ts AS epoch_seconds FROM sensor_readings"


def event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings that have a valid event time, with ``ts`` converted to a timestamp."""
    return with_event_time(table(spark, tables)).select("id", "temperature", "ts")


EVENT_TIME_SQL = f"SELECT id, temperature, {sql.epoch_to_timestamp('ts')} AS ts FROM {sql.TIMED_READINGS}"


def processing_time(spark: SparkSession, tables: str) -> DataFrame:
    """Add the processing-time column ``pt`` to the stored readings."""
    return with_processing_time(table(spark, tables).select("id", "temperature", "ts"))


def named_table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Register external files as a table with an explicit schema and read it by name."""
    register_table(
        spark,
        "stored_readings",
        table_path(tables, READINGS),
        READING_SCHEMA,
        "parquet",
    )
    return spark.table("stored_readings")


NAMED_TABLE_SCAN_SQL = "SELECT id, ts, temperature FROM sensor_readings"


def temperatures(spark: SparkSession, tables: str) -> DataFrame:
    """Select the id and temperature of every reading."""
    return relational.select_and_filter(table(spark, tables), "id, temperature")


TEMPERATURES_SQL = "SELECT id, temperature FROM sensor_readings"


def sensor_temperatures(spark: SparkSession, tables: str) -> DataFrame:
    """Select one sensor's temperatures using column expressions."""
    return relational.sensor_temperatures(table(spark, tables), SENSOR)


SENSOR_TEMPERATURES_SQL = f"{TEMPERATURES_SQL} WHERE id = '{SENSOR}'"


def expr_select_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Select one sensor's temperatures using string expressions for the projection and filter."""
    return relational.select_and_filter(
        table(spark, tables), "id, temperature", f"id == '{SENSOR}'"
    )


EXPR_SELECT_FILTER_SQL = SENSOR_TEMPERATURES_SQL


def sql_select_where(spark: SparkSession, tables: str) -> DataFrame:
    """Select one sensor's temperatures using a parameterised SQL query."""
    query = "SELECT id, temperature FROM readings WHERE id = :sensor_id"
    return relational.run_sql(
        query, {"readings": table(spark, tables)}, sensor_id=SENSOR
    )


SQL_SELECT_WHERE_SQL = SENSOR_TEMPERATURES_SQL


def time_spans_from_view(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's first and last event time using SQL over a named view."""
    query = "SELECT id, min(ts) AS first_time, max(ts) AS last_time FROM timed_readings GROUP BY id"
    return relational.run_sql(
        query, {"timed_readings": with_event_time(table(spark, tables))}
    )


TIME_SPANS_FROM_VIEW_SQL = f"""
    SELECT id, {sql.epoch_to_timestamp("min(ts)")} AS first_time, {sql.epoch_to_timestamp("max(ts)")} AS last_time
    FROM {sql.TIMED_READINGS} GROUP BY id
"""


def renamed_results(spark: SparkSession, tables: str) -> DataFrame:
    """Count each sensor's readings and explode its id into words, aliasing every output column."""
    counts = (
        table(spark, tables)
        .groupBy(F.col("id").alias("sensor"))
        .agg(F.count("*").alias("readings"))
    )
    return relational.lateral_join(
        counts, SplitWords("_")("sensor"), ["part", "part_length"]
    )


RENAMED_RESULTS_SQL = f"""
    SELECT id AS sensor, readings, word AS part, length AS part_length
    FROM {sql.words("(SELECT id, count(*) AS readings FROM sensor_readings GROUP BY id)", "id", "_")}
"""


def group_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the stored readings per sensor."""
    return relational.count_per_key(table(spark, tables), "id")


GROUP_COUNT_SQL = "SELECT id, count(id) AS cnt FROM sensor_readings GROUP BY id"


def avg_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's average temperature over all stored readings."""
    return fleet.average_temperatures(table(spark, tables))


AVG_TEMPERATURE_SQL = (
    "SELECT id, avg(temperature) AS avg_temperature FROM sensor_readings GROUP BY id"
)


def top_two_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's top two temperatures over all stored readings, padding missing ranks with a sentinel."""
    return fleet.highest_temperatures(table(spark, tables), 2)


TOP_TWO_TEMPERATURE_SQL = f"""
    SELECT id, coalesce(best[rank], {sql.UNFILLED}) AS temperature, rank
    FROM (SELECT id, max({sql.RANKABLE}, 2) AS best, unnest([1, 2]) AS rank FROM sensor_readings GROUP BY id)
"""
