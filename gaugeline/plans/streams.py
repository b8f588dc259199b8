"""Streaming plans for routing, aggregation and alerting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.jobs import aggregates, alerts, routing
from gaugeline.operators.merging import upsert_merge
from gaugeline.operators.relational import (
    count_per_key,
    sensor_temperatures,
    union_labelled,
)
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import (
    SENSOR,
    open_delivery_feed,
    get_last_delivery,
    open_table_feed,
    table,
)
from gaugeline.sinks.base import TableSink
from gaugeline.storage.locations import create_work_folder
from gaugeline.storage.tables import MergeTable, key_bucket
from gaugeline.streaming.job import stream_job


def append_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream one sensor's temperatures into an append-only table."""
    with stream_job(open_table_feed(spark, tables), create_work_folder(spark)) as job:
        selected_sink = TableSink(
            job.output / "selected", "id string, temperature double"
        )
        job.insert_into(selected_sink, sensor_temperatures(job.rows, SENSOR))
    return selected_sink.read()


APPEND_STREAM_SQL = f"SELECT id, temperature FROM sensor_readings WHERE id = '{SENSOR}'"


def appended_and_updated(spark: SparkSession, tables: str) -> DataFrame:
    """Write append-mode and update-mode results from the same stream in one job."""
    with stream_job(open_table_feed(spark, tables), create_work_folder(spark)) as job:
        selected_sink = TableSink(
            job.output / "selected", "id string, temperature double"
        )
        counts_table = MergeTable(
            job.output / "counts",
            "id string, cnt bigint",
            upsert_merge(["id"]),
            key_bucket("id"),
        )
        job.insert_into(selected_sink, sensor_temperatures(job.rows, SENSOR))
        job.merge_into(counts_table, count_per_key(job.rows, "id"), mode="update")
    return union_labelled(
        "sink_name", {"selected": selected_sink.read(), "counts": counts_table.read()}
    )


APPENDED_AND_UPDATED_SQL = f"""
    SELECT 'selected' AS sink_name, * FROM ({APPEND_STREAM_SQL})
    UNION ALL BY NAME SELECT 'counts' AS sink_name, id, count(id) AS cnt FROM sensor_readings GROUP BY id
"""


def stream_fan_out(spark: SparkSession, tables: str) -> DataFrame:
    """Fan out one stream to three tables and return their contents."""
    return routing.fan_out(
        open_table_feed(spark, tables), create_work_folder(spark), sensor_id=SENSOR
    )


STREAM_FAN_OUT_SQL = f"""
    WITH readings AS (SELECT seq, id, ts, temperature FROM sensor_readings)
    SELECT 'archive' AS sink_name, * FROM readings
    UNION ALL SELECT 'selected', * FROM readings WHERE id = '{SENSOR}'
    UNION ALL SELECT 'incomplete', * FROM readings WHERE id IS NULL OR ts IS NULL OR temperature IS NULL
"""


def processing_time_column(spark: SparkSession, tables: str) -> DataFrame:
    """Add a processing-time column to each streamed reading."""
    return routing.stamp_processing_time(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


def stream_latest_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each sensor's latest reading and return the table after the last delivery."""
    return routing.keep_latest(
        open_delivery_feed(spark, tables), create_work_folder(spark)
    )


STREAM_LATEST_UPSERT_SQL = f"""
    SELECT id, seq, {sql.epoch_to_timestamp("ts")} AS event_time, temperature FROM {sql.TIMED_READINGS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
"""


def stream_drop_resent(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate streamed readings that were sent more than once."""
    return routing.drop_resent(
        open_delivery_feed(spark, tables, "id", "ts", "temperature"),
        create_work_folder(spark),
    )


STREAM_DROP_RESENT_SQL = "SELECT DISTINCT id, ts, temperature FROM sensor_readings"


def sql_group_count(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final count per sensor from a SQL query over a named stream."""
    return aggregates.count_per_sensor(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


SQL_GROUP_COUNT_SQL = "SELECT id, count(id) AS cnt FROM sensor_readings GROUP BY id"


def count_of_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distribution of per-sensor reading counts after each delivery."""
    return aggregates.count_distribution(
        open_delivery_feed(spark, tables, "id"), create_work_folder(spark)
    )


COUNT_OF_COUNTS_SQL = """
    WITH gained AS (SELECT delivery AS since, id, count(*) AS n FROM sensor_readings WHERE id IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT delivery, id, sum(n)::BIGINT AS cnt
        FROM (SELECT DISTINCT delivery FROM sensor_readings) JOIN gained ON since <= delivery GROUP BY ALL)
    SELECT delivery, cnt, count(*) AS sensors FROM counts GROUP BY ALL
"""


def warm_start_average(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a running average over the last delivery, bootstrapping state from earlier deliveries."""
    readings = table(spark, tables)
    is_last_delivery = F.col("delivery") == get_last_delivery(readings)[0]
    return aggregates.continue_average(
        open_table_feed(spark, tables, where=is_last_delivery),
        create_work_folder(spark),
        history=readings.where(~is_last_delivery),
    )


WARM_START_AVERAGE_SQL = """
    SELECT seq, id, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
    FROM (SELECT *, delivery = max(delivery) OVER () AS streamed FROM sensor_readings)
    WHERE isfinite(temperature) WINDOW w AS (PARTITION BY id ORDER BY streamed, seq) QUALIFY streamed
"""


def approx_busiest_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters (sensors that send at least 0.5% of the stream) using fixed memory."""
    return aggregates.find_busiest_sensors(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


def stream_jump_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert on readings that differ from the sensor's previous reading by more than ten degrees."""
    return alerts.alert_on_jumps(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


STREAM_JUMP_ALERTS_SQL = f"""
    SELECT seq, id, ts, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous_temperature
    FROM {sql.MEASUREMENTS} QUALIFY abs(temperature - previous_temperature) > 10
"""


def stream_silence_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert on sensors inactive for more than a minute, including those that never resume."""
    return alerts.alert_on_silence(
        open_table_feed(spark, tables), create_work_folder(spark)
    ).drop("raised_by", "cleared_by")


STREAM_SILENCE_ALERTS_SQL = f"""
    SELECT id, {sql.epoch_to_timestamp("ts")} AS last_seen, {sql.epoch_to_timestamp("next")} AS resumed_at
    FROM (
        SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next, max(ts) OVER () AS newest
        FROM (SELECT DISTINCT id, ts FROM {sql.TIMED_READINGS} WHERE id IS NOT NULL))
    WHERE coalesce(next, newest) - ts > 60
"""


def delivery_silence_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert on inactivity over a minute, ignoring late data, and record which deliveries raise and clear each alert."""
    return alerts.alert_on_silence(
        open_delivery_feed(spark, tables, "id", "ts"), create_work_folder(spark)
    )


_SIGHTINGS = f"(SELECT * FROM {sql.TIMED_READINGS} WHERE id IS NOT NULL)"
DELIVERY_SILENCE_ALERTS_SQL = f"""
    SELECT id, {sql.epoch_to_timestamp("seen")} AS last_seen, {sql.epoch_to_timestamp("next")} AS resumed_at,
        {sql.first_delivery_above("seen + 60", _SIGHTINGS)} AS raised_by, cleared_by
    FROM (
        SELECT id, ts AS seen, lead(ts) OVER w AS next, lead(min(delivery)) OVER w AS cleared_by,
            max(ts) OVER () AS last
        FROM {sql.with_delivery_watermark(_SIGHTINGS)} WHERE ts > watermark GROUP BY id, ts
        WINDOW w AS (PARTITION BY id ORDER BY ts))
    WHERE coalesce(next, last) - seen > 60
"""
