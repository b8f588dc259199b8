"""Streaming jobs that process raw text lines."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import lines
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import LINES, SENSOR, open_table_feed
from gaugeline.storage.locations import create_work_folder


def filter_sensor_job(spark: SparkSession, tables: str) -> DataFrame:
    """Select one sensor's temperatures from parsed lines using SQL."""
    return lines.filter_sensor(
        open_table_feed(spark, tables, LINES),
        create_work_folder(spark),
        sensor_id=SENSOR,
    )


FILTER_SENSOR_JOB_SQL = (
    f"SELECT id, temperature FROM {sql.LINE_READINGS} WHERE id = '{SENSOR}'"
)


def csv_filter_and_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return one sensor's temperatures and the changelog of per-sensor counts from the same CSV table."""
    return lines.filter_and_count(
        open_table_feed(spark, tables, LINES),
        create_work_folder(spark),
        sensor_id=SENSOR,
    )


CSV_FILTER_AND_COUNT_JOB_SQL = f"""
    WITH records AS (SELECT * FROM {sql.csv_records("sensor_lines")} WHERE ok)
    SELECT 'simple result' AS tag, id, temperature, NULL::BIGINT AS change_seq, true AS is_add, NULL::BIGINT AS cnt
    FROM records WHERE id = '{SENSOR}'
    UNION ALL
    SELECT 'agg result', id, NULL, change_seq, is_add, cnt FROM ({sql.count_messages("records")})
"""


def file_export_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream one sensor's temperatures to a CSV sink and return the output lines."""
    return lines.export_sensor(
        open_table_feed(spark, tables, LINES),
        create_work_folder(spark),
        sensor_id=SENSOR,
    )


FILE_EXPORT_JOB_SQL = f"SELECT id || ',' || {sql.format_double('temperature')} AS line, * FROM ({FILTER_SENSOR_JOB_SQL})"


def event_time_windows_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tumbling counts, hopping counts and three-row moving averages, all from one stream."""
    return lines.event_time_windows(
        open_table_feed(spark, tables, LINES), create_work_folder(spark)
    )


EVENT_TIME_WINDOWS_JOB_SQL = f"""
    WITH timed AS {sql.TIMED_LINE_READINGS}, moving AS ({sql.moving_averages("timed")})
    SELECT tag, id, window_end, seq, ts, cnt, avg_temperature FROM (
        SELECT 'agg result' AS tag, id, {sql.WINDOW_END}, count(*) AS cnt FROM timed GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'agg sql' AS tag, id, {sql.epoch_to_timestamp("hop_end")} AS window_end, count(*) AS cnt
        FROM {sql.explode_hopping_windows("timed")} GROUP BY ALL
        UNION ALL BY NAME SELECT 'over result' AS tag, * FROM moving
        UNION ALL BY NAME SELECT 'over sql' AS tag, * EXCLUDE (ts) FROM moving)
"""


def id_hash_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the scaled hash of each reading's id using both a column expression and SQL."""
    return lines.hash_ids(
        open_table_feed(spark, tables, LINES), create_work_folder(spark)
    )


ID_HASH_JOB_SQL = f"""
    SELECT unnest(['table', 'sql']) AS tag, seq, id, {sql.epoch_to_timestamp("ts")} AS ts, hash_code
    FROM {sql.with_hash_code(sql.TIMED_LINE_READINGS)}
"""


def id_split_job(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each reading's id into words using both a column expression and SQL."""
    return lines.split_ids(
        open_table_feed(spark, tables, LINES), create_work_folder(spark)
    )


ID_SPLIT_JOB_SQL = f"""
    SELECT unnest(['result', 'sql result']) AS tag, id, {sql.epoch_to_timestamp("ts")} AS ts, word, length
    FROM {sql.words(sql.TIMED_LINE_READINGS, "id", "_")}
"""


def running_average_job(spark: SparkSession, tables: str) -> DataFrame:
    """Build the changelog of each sensor's cumulative average temperature."""
    return lines.running_average(
        open_table_feed(spark, tables, LINES), create_work_folder(spark)
    )


RUNNING_AVERAGE_JOB_SQL = sql.average_messages(sql.LINE_READINGS)


def running_top_two_job(spark: SparkSession, tables: str) -> DataFrame:
    """Build the changelog of each sensor's top two temperatures."""
    return lines.running_top_two(
        open_table_feed(spark, tables, LINES), create_work_folder(spark)
    )


RUNNING_TOP_TWO_JOB_SQL = sql.top_two_messages(sql.LINE_READINGS)
