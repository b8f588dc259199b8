"""Plans for consuming, publishing to and auditing topics."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics import quality
from gaugeline.jobs import joins, topics
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import (
    LINES,
    MESSAGES,
    SENSOR,
    open_table_feed,
    table,
    open_topic_feed,
)
from gaugeline.sinks.topics import create_topic_sink
from gaugeline.storage.locations import create_work_folder


def topic_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the messages that contain a valid record into a typed table."""
    return topics.store_topic(open_topic_feed(spark, tables), create_work_folder(spark))


TOPIC_READINGS_SQL = f"SELECT id, ts, temperature FROM {sql.MESSAGE_READINGS}"


def topic_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each streamed message into a typed reading, or report why decoding failed."""
    return topics.decode_topic(
        open_topic_feed(spark, tables), create_work_folder(spark)
    )


TOPIC_DECODE_SQL = f"""
    SELECT partition_no, offset_no,
        CASE WHEN payload IS NULL THEN 'no_payload' WHEN line IS NULL THEN 'bad_encoding'
             WHEN ok THEN 'ok' ELSE 'bad_record' END AS status,
        if(ok, id, NULL) AS id, if(ok, ts, NULL) AS ts, if(ok, temperature, NULL) AS temperature
    FROM {sql.DECODED_MESSAGES}
"""


def topic_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each streamed reading and return its encoded payload."""
    return topics.publish_readings(
        open_table_feed(spark, tables), create_work_folder(spark)
    ).select("seq", "payload")


TOPIC_ENCODE_SQL = f"""
    SELECT seq, concat({sql.quote_csv_field("id")}, ',', ts, ',', {sql.format_double("temperature")}) AS payload
    FROM sensor_readings
"""


def published_temperatures(spark: SparkSession, tables: str) -> DataFrame:
    """Publish all stored temperatures to a topic and return its messages."""
    sink = create_topic_sink(
        spark, f"{create_work_folder(spark)}/temperatures", "id string, temp double"
    )
    sink.write(table(spark, tables).select("id", "temperature"))
    return sink.payloads()


PUBLISHED_TEMPERATURES_SQL = f"""
    SELECT 'temperatures' AS topic, concat({sql.quote_csv_field("id")}, ',', {sql.format_double("temperature")}) AS payload
    FROM sensor_readings
"""


def topic_filter_job(spark: SparkSession, tables: str) -> DataFrame:
    """Filter one sensor's readings from one topic into another and return the published messages."""
    return topics.filter_topic(
        open_topic_feed(spark, tables), create_work_folder(spark), sensor_id=SENSOR
    )


def live_topic_relay(spark: SparkSession, tables: str) -> DataFrame:
    """Relay one sensor's messages from the stored topic, with the source partition and offset in their headers."""
    return topics.relay_topic(
        open_topic_feed(spark, tables), create_work_folder(spark), sensor_id=SENSOR
    )


LIVE_TOPIC_RELAY_SQL = f"""
    SELECT 'filter_sensor' AS topic, concat(id, ',', {sql.format_double("temperature")}) AS payload,
        id, temperature AS "temp", partition_no, offset_no
    FROM {sql.MESSAGE_READINGS} WHERE id = '{SENSOR}'
"""
TOPIC_FILTER_JOB_SQL = (
    f"SELECT * EXCLUDE (partition_no, offset_no) FROM ({LIVE_TOPIC_RELAY_SQL})"
)


def topic_window_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return temperature summaries per sensor and ten-second window."""
    return topics.summarise_topic(
        open_topic_feed(spark, tables), create_work_folder(spark)
    ).drop("topic", "payload")


TOPIC_WINDOW_SUMMARY_SQL = f"""
    SELECT id, {sql.WINDOW_END}, {sql.SUMMARY}
    FROM {sql.MESSAGE_READINGS} WHERE {sql.HAS_TIME} AND {sql.IS_MEASUREMENT} GROUP BY ALL
"""


def topic_archive_once(spark: SparkSession, tables: str) -> DataFrame:
    """Archive each topic message exactly once, even if it is redelivered."""
    return topics.archive_topic(
        open_topic_feed(spark, tables), create_work_folder(spark)
    )


TOPIC_ARCHIVE_ONCE_SQL = f"""
    SELECT DISTINCT partition_no, offset_no, id, ts, temperature,
        make_timestamp(epoch_us(appended_at))::DATE AS appended_on
    FROM {sql.MESSAGE_READINGS}
"""


def two_feed_join_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compare topic and text-file readings using an as-of join per sensor with a ten-second lookback."""
    return joins.compare_feeds(
        open_topic_feed(spark, tables),
        create_work_folder(spark),
        lines=open_table_feed(spark, tables, LINES),
    )


TWO_FEED_JOIN_JOB_SQL = f"""
    WITH messages AS (
        SELECT DISTINCT partition_no, offset_no, id, ts, temperature
        FROM {sql.MESSAGE_READINGS} WHERE {sql.HAS_TIME} AND {sql.IS_MEASUREMENT}),
    lines AS (
        SELECT id, ts, max(seq) AS seq, arg_max(temperature, seq) AS temperature
        FROM {sql.csv_records("sensor_lines")} WHERE ok AND {sql.HAS_TIME} AND {sql.IS_MEASUREMENT} GROUP BY ALL)
    SELECT m.*, if(l.ts >= m.ts - 10, l.seq, NULL) AS line_seq,
        if(l.ts >= m.ts - 10, m.temperature - l.temperature, NULL) AS difference
    FROM messages m ASOF LEFT JOIN lines l ON m.id = l.id AND m.ts >= l.ts
"""


def topic_offset_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report gaps and duplicates in the offsets fetched from each partition."""
    return quality.audit_offsets(table(spark, tables, MESSAGES))


TOPIC_OFFSET_AUDIT_SQL = """
    SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) AS messages,
        sum(fetches - 1)::BIGINT AS refetched, count(*) FILTER (step > 1) AS gaps,
        coalesce(sum(step - 1), 0)::BIGINT AS missing
    FROM (
        SELECT partition_no, offset_no, count(*) AS fetches,
            offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) AS step
        FROM sensor_messages GROUP BY partition_no, offset_no)
    GROUP BY partition_no
"""


def approx_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate hourly quantiles of the topic's ingestion latency."""
    return quality.estimate_delivery_delays(table(spark, tables, MESSAGES))
