"""Plans that run user-submitted SQL on event-time streams and between connectors."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import ordered_sql, user_sql
from gaugeline.operators.relational import union_labelled
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import (
    LINES,
    open_delivery_feed,
    open_table_feed,
    open_topic_feed,
)
from gaugeline.storage.locations import create_work_folder

# Example queries, written as a user would submit them.
_MEASURED = "id IS NOT NULL AND abs(temperature) < double('Infinity')"
HOPPING_SUMMARY = f"""
    SELECT id, window.end AS window_end, count(*) AS cnt,
        avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
    FROM readings WHERE {_MEASURED}
    GROUP BY id, window(ts, '10 seconds', '4 seconds')
"""
LAST_THREE = f"""
    SELECT seq, id, count(*) OVER recent AS cnt, avg(temperature) OVER recent AS avg_temperature,
        max(temperature) OVER recent - min(temperature) OVER recent AS spread
    FROM readings WHERE {_MEASURED}
    WINDOW recent AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
WEIGHTED_MEANS = f"""
    WITH accumulated AS (
        SELECT id, window_end,
            time_weighted_mean(
                row_number() OVER in_time, lead(false, 1, true) OVER in_time,
                unix_seconds(window_end) - unix_seconds(ts), temperature) AS report
        FROM readings WHERE {_MEASURED}
        WINDOW in_time AS (PARTITION BY id, window_end ORDER BY ts, seq))
    SELECT id, window_end, count(*) AS cnt, max(report.weighted_mean) AS weighted_temperature
    FROM accumulated
    GROUP BY id, window_end
"""


def user_sql_event_time_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run a user's hopping-window aggregation, recording the delivery that closed each window."""
    feed = open_delivery_feed(spark, tables, "id", "ts", "temperature")
    return user_sql.run_window_query(
        feed, create_work_folder(spark), sql=HOPPING_SUMMARY
    )


USER_SQL_EVENT_TIME_JOB_SQL = f"""
    SELECT id, {sql.epoch_to_timestamp("hop_end")} AS window_end, cnt, avg_temperature, max_temperature,
        {sql.first_delivery_above("hop_end")} AS closed_by
    FROM (
        SELECT id, hop_end, {sql.SUMMARY}
        FROM {sql.explode_hopping_windows(sql.WATERMARKED_READINGS)} WHERE hop_end > watermark AND {sql.IS_MEASUREMENT} GROUP BY ALL)
"""


def user_sql_row_window_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run a user's aggregation over a trailing three-row window, recording the delivery that emitted each row."""
    return ordered_sql.run_row_window_query(
        open_delivery_feed(spark, tables), create_work_folder(spark), sql=LAST_THREE
    )


USER_SQL_ROW_WINDOW_JOB_SQL = f"""
    SELECT * EXCLUDE (own_ts), {sql.first_delivery_above("own_ts")} AS released_by
    FROM (
        SELECT seq, id, ts AS own_ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature,
            max(temperature) OVER w - min(temperature) OVER w AS spread
        FROM {sql.WATERMARKED_READINGS} WHERE ts > watermark AND {sql.IS_MEASUREMENT}
        WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS 2 PRECEDING))
"""


def sql_accumulator_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ten-second time-weighted means in SQL, using a registered Python accumulator that has no ``merge``."""
    return ordered_sql.run_accumulator_query(
        open_delivery_feed(spark, tables), create_work_folder(spark), sql=WEIGHTED_MEANS
    )


SQL_ACCUMULATOR_JOB_SQL = f"""
    SELECT id, window_end, count(*) AS cnt, sum(held * temperature) / sum(held) AS weighted_temperature
    FROM (
        SELECT id, {sql.WINDOW_END}, temperature,
            coalesce(lead(ts) OVER (PARTITION BY id, ts // 10 ORDER BY ts, seq), {sql.TUMBLE_END}) - ts AS held
        FROM {sql.WATERMARKED_READINGS} WHERE {sql.TUMBLE_END} > watermark AND {sql.IS_MEASUREMENT})
    GROUP BY ALL
"""


def user_sql_connector_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run a user's conversion query on the text-to-topic and topic-to-CSV routes and return both outputs."""
    settings = {
        "sql": "SELECT id, ts, temperature * 1.8 + 32 FROM readings WHERE id <> ''",
        "columns": "id string, ts bigint, temp double",
    }
    routes = {
        "text_to_topic": (
            open_table_feed(spark, tables, LINES),
            user_sql.SinkKind.TOPIC,
        ),
        "topic_to_csv": (open_topic_feed(spark, tables), user_sql.SinkKind.CSV),
    }
    results_by_route = {
        route: user_sql.insert_query(
            feed, create_work_folder(spark), sink=sink_kind, **settings
        )
        for route, (feed, sink_kind) in routes.items()
    }
    return union_labelled("route", results_by_route)


USER_SQL_CONNECTOR_JOB_SQL = f"""
    SELECT route, id, ts, temperature * 1.8::DOUBLE + 32 AS "temp"
    FROM (
        SELECT 'text_to_topic' AS route, id, ts, temperature FROM {sql.LINE_READINGS}
        UNION ALL SELECT 'topic_to_csv', id, ts, temperature FROM {sql.MESSAGE_READINGS})
    WHERE id <> ''
"""
