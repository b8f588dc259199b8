"""Batch plans for time windows, row windows and watermark analysis over historical readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.analytics import fleet, series
from gaugeline.operators import lateness
from gaugeline.operators.moving import (
    moving_average,
    moving_average_by_sql,
    sensor_window,
)
from gaugeline.operators.windows import (
    TimeWindow,
    aggregate_windows,
    window_counts,
    window_counts_by_sql,
)
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import table
from gaugeline.readings import with_event_time

TUMBLE = TimeWindow(10)
HOP = TimeWindow(10, slide=4)
CANDIDATE_DELAYS = [0, 1, 2, 5, 10, 30, 60, 300, 3600]


def tumble_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count readings per sensor in ten-second tumbling windows."""
    return window_counts(with_event_time(table(spark, tables)), TUMBLE)


TUMBLE_COUNT_SQL = f"SELECT id, count(id) AS cnt, {sql.WINDOW_END} FROM {sql.TIMED_READINGS} GROUP BY ALL"


def hop_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count readings per sensor in ten-second hopping windows with a four-second slide, using SQL."""
    return window_counts_by_sql(with_event_time(table(spark, tables)), HOP)


HOP_COUNT_SQL = f"""
    SELECT id, count(id) AS cnt, {sql.epoch_to_timestamp("hop_end")} AS window_end FROM {sql.explode_hopping_windows(sql.TIMED_READINGS)} GROUP BY ALL
"""


def window_ends(spark: SparkSession, tables: str) -> DataFrame:
    """Return the end time and reading count across all sensors for each non-empty hopping window."""
    return aggregate_windows(
        with_event_time(table(spark, tables)), [], HOP, F.count("*").alias("readings")
    )


WINDOW_ENDS_SQL = f"""
    SELECT count(*) AS readings, {sql.epoch_to_timestamp("hop_end")} AS window_end FROM {sql.explode_hopping_windows(sql.TIMED_READINGS)} GROUP BY ALL
"""


def window_hottest_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top two sensors by peak temperature in each hopping window."""
    return fleet.hottest_sensors(table(spark, tables), HOP, 2)


WINDOW_HOTTEST_SENSORS_SQL = f"""
    SELECT {sql.epoch_to_timestamp("hop_end")} AS window_end,
        (row_number() OVER (PARTITION BY hop_end ORDER BY max(temperature) DESC, id))::INT AS rank,
        id, max(temperature) AS peak
    FROM {sql.explode_hopping_windows(sql.TIMED_MEASUREMENTS)} GROUP BY hop_end, id QUALIFY rank <= 2
"""


def over_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's moving count and average over the current and two preceding readings."""
    window = sensor_window(3)
    return moving_average(window, window.prepare(with_event_time(table(spark, tables))))


OVER_ROWS_SQL = sql.moving_averages(sql.TIMED_READINGS)


def sql_over_named_window(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the same moving count and average as ``over_rows``, using a SQL named window."""
    window = sensor_window(3)
    return moving_average_by_sql(
        window, window.prepare(with_event_time(table(spark, tables)))
    ).drop("ts")


SQL_OVER_NAMED_WINDOW_SQL = f"SELECT * EXCLUDE (ts) FROM ({OVER_ROWS_SQL})"


def watermark_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return the watermark at each reading's arrival and the reading's lateness relative to it."""
    return lateness.trace_watermark(table(spark, tables), delay=1)


REPLAYED = f"""(
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM {sql.TIMED_READINGS})"""
WATERMARK_TRACE_SQL = f"""
    SELECT seq, id, {sql.epoch_to_timestamp("ts")} AS event_time, {sql.epoch_to_timestamp("newest - 1")} AS watermark,
        greatest(newest - 1 - ts, 0) AS seconds_behind
    FROM {REPLAYED}
"""


def late_data_drop(spark: SparkSession, tables: str) -> DataFrame:
    """Count accepted readings and those dropped for arriving after the window closed, per sensor and window."""
    return lateness.count_dropped(table(spark, tables), TUMBLE.size, delay=1)


LATE_DATA_DROP_SQL = f"""
    SELECT id, {sql.WINDOW_END}, count(*) FILTER (newest IS NULL OR {sql.TUMBLE_END} > newest - 1) AS kept,
        count(*) FILTER ({sql.TUMBLE_END} <= newest - 1) AS dropped
    FROM {REPLAYED} GROUP BY ALL
"""


def watermark_delay_tradeoff(spark: SparkSession, tables: str) -> DataFrame:
    """Count the readings that would be dropped under each candidate watermark delay."""
    return lateness.compare_delays(table(spark, tables), TUMBLE.size, CANDIDATE_DELAYS)


WATERMARK_DELAY_TRADEOFF_SQL = f"WITH replayed AS {REPLAYED} " + " UNION ALL ".join(
    f"""SELECT {delay} AS delay_seconds, count(*) AS readings, count(*) FILTER (lost) AS dropped,
        count(DISTINCT id) FILTER (lost) AS sensors_hit
    FROM (SELECT id, {sql.TUMBLE_END} <= newest - {delay} AS lost FROM replayed)"""
    for delay in CANDIDATE_DELAYS
)


def gap_filled_series(spark: SparkSession, tables: str) -> DataFrame:
    """Resample each sensor's readings to ten-second intervals, interpolating gaps of up to five windows."""
    return series.resample_readings(table(spark, tables), TUMBLE.size, longest_gap=5)


GAP_FILLED_SERIES_SQL = f"""
    WITH means AS (
        SELECT id, {sql.TUMBLE_END} AS e, count(*) AS cnt, avg(temperature) AS mean
        FROM {sql.TIMED_MEASUREMENTS} GROUP BY ALL),
    gaps AS (
        SELECT *, lead(e) OVER w AS next_e, lead(mean) OVER w AS next_mean FROM means
        WINDOW w AS (PARTITION BY id ORDER BY e) QUALIFY next_e - e <= 60)
    SELECT id, {sql.epoch_to_timestamp("e")} AS window_end, cnt, mean AS avg_temperature FROM means
    UNION ALL
    SELECT id, {sql.epoch_to_timestamp("empty_e")}, 0, mean + (next_mean - mean) * (empty_e - e) / (next_e - e)
    FROM (SELECT *, unnest(range(e + 10, next_e, 10)) AS empty_e FROM gaps)
"""


def overheat_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """The stretches in which a sensor's three-reading moving average stays above 40 degrees."""
    return series.find_overheating(table(spark, tables), limit=40.0)


OVERHEAT_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *, avg(temperature) OVER (PARTITION BY id ORDER BY ts, seq ROWS 2 PRECEDING) - 40 > 1e-9 AS hot
        FROM {sql.TIMED_MEASUREMENTS}),
    runs AS (SELECT *, count(*) FILTER (NOT hot) OVER (PARTITION BY id ORDER BY ts, seq) AS run FROM marked)
    SELECT first(seq ORDER BY ts, seq) AS first_seq, id, {sql.epoch_to_timestamp("min(ts)")} AS started_at,
        {sql.epoch_to_timestamp("max(ts)")} AS ended_at, count(*) AS cnt, max(temperature) AS peak
    FROM runs WHERE hot GROUP BY id, run
"""
