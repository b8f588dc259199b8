"""Streaming window aggregations, watermarks and late data handling."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import replays, windows
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import open_delivery_feed, open_table_feed
from gaugeline.storage.locations import create_work_folder


def stream_tumble_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count on-time readings per ten-second tumbling window and record the delivery that closed each window."""
    return windows.count_windows(
        open_delivery_feed(spark, tables, "id", "ts"), create_work_folder(spark)
    )


STREAM_TUMBLE_COUNT_SQL = f"""
    WITH newest AS (SELECT delivery, max(ts) AS ts FROM {sql.TIMED_READINGS} GROUP BY delivery)
    SELECT id, cnt, {sql.epoch_to_timestamp("e")} AS window_end, (SELECT min(delivery) FROM newest WHERE ts > e) AS closed_by
    FROM (SELECT id, count(id) AS cnt, {sql.TUMBLE_END} AS e FROM {sql.WATERMARKED_READINGS} WHERE e > watermark GROUP BY ALL)
"""


def stream_hop_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count readings per hopping window, including late readings only in windows that are still open."""
    feed = open_delivery_feed(spark, tables, "id", "ts")
    return windows.count_windows(feed, create_work_folder(spark), slide_seconds=4).drop(
        "closed_by"
    )


STREAM_HOP_COUNT_SQL = f"""
    SELECT id, count(id) AS cnt, {sql.epoch_to_timestamp("hop_end")} AS window_end
    FROM {sql.explode_hopping_windows(sql.WATERMARKED_READINGS)} WHERE hop_end > watermark GROUP BY ALL
"""


def end_of_input_flush(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily counts from a bounded stream, flushing the last day's window at the end of the input."""
    return windows.count_windows(
        open_table_feed(spark, tables), create_work_folder(spark), window_seconds=86_400
    ).drop("closed_by")


END_OF_INPUT_FLUSH_SQL = f"""
    SELECT id, count(id) AS cnt, {sql.epoch_to_timestamp("(ts // 86400 + 1) * 86400")} AS window_end FROM {sql.TIMED_READINGS} GROUP BY ALL
"""


def delivery_watermarks(spark: SparkSession, tables: str) -> DataFrame:
    """Report the watermark at the start of each delivery and the number of its readings behind that watermark."""
    return windows.watch_watermark(
        open_delivery_feed(spark, tables, "ts"), create_work_folder(spark)
    )


DELIVERY_WATERMARKS_SQL = f"""
    WITH met AS (
        SELECT delivery, max(max(ts) FILTER ({sql.HAS_TIME}))
            OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS mark
        FROM sensor_readings GROUP BY delivery)
    SELECT delivery, {sql.epoch_to_timestamp("mark")} AS watermark, count(ts) AS readings, count(*) FILTER (ts < mark) AS behind
    FROM met LEFT JOIN {sql.TIMED_READINGS} USING (delivery) GROUP BY ALL
"""


def stream_over_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute three-row moving counts and averages in event-time order, dropping late readings."""
    return windows.moving_averages(
        open_delivery_feed(spark, tables), create_work_folder(spark)
    )


STREAM_OVER_ROWS_SQL = sql.moving_averages(
    f"(SELECT * FROM {sql.WATERMARKED_READINGS} WHERE ts > watermark)"
)


def stream_late_side_output(spark: SparkSession, tables: str) -> DataFrame:
    """Return the late readings that arrived after their ten-second window had closed."""
    return windows.split_late_readings(
        open_delivery_feed(spark, tables), create_work_folder(spark)
    )


STREAM_LATE_SIDE_OUTPUT_SQL = f"""
    SELECT seq, id, ts, temperature, delivery, watermark - {sql.TUMBLE_END} AS seconds_late
    FROM {sql.WATERMARKED_READINGS} WHERE seconds_late >= 0
"""


def late_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Publish ten-second window counts, then merge the late readings into them."""
    output_dir = create_work_folder(spark)
    return replays.replay_late_readings(
        replays.publish_window_counts(open_delivery_feed(spark, tables), output_dir),
        output_dir,
    )


LATE_REPLAY_SQL = f"""
    SELECT id, window_end, if(bool_and(is_late), NULL, count(id) FILTER (NOT is_late)) AS published_cnt,
        count(*) FILTER (is_late) AS late_rows, count(id) AS cnt
    FROM (SELECT id, {sql.WINDOW_END}, {sql.TUMBLE_END} <= watermark AS is_late FROM {sql.WATERMARKED_READINGS}) GROUP BY ALL
"""


def stream_window_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Emit updated window counts after each delivery, retracting the counts they replace."""
    return windows.correct_window_counts(
        open_delivery_feed(spark, tables, "id", "ts"), create_work_folder(spark)
    )


STREAM_WINDOW_CORRECTIONS_SQL = f"""
    WITH gained AS (
        SELECT delivery, id, {sql.WINDOW_END}, count(*) AS n FROM {sql.TIMED_READINGS} WHERE id IS NOT NULL GROUP BY ALL),
    totals AS (SELECT *, (sum(n) OVER (PARTITION BY id, window_end ORDER BY delivery))::BIGINT AS cnt FROM gained)
    SELECT delivery, id, window_end, true AS is_add, cnt FROM totals
    UNION ALL SELECT delivery, id, window_end, false, cnt - n FROM totals WHERE cnt > n
"""


def window_top_two(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's top two temperatures per ten-second window, padding missing ranks with a sentinel."""
    return windows.top_two_per_window(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


WINDOW_TOP_TWO_SQL = f"""
    SELECT id, window_end, coalesce(best[rank], {sql.UNFILLED}) AS temperature, rank
    FROM (
        SELECT id, {sql.WINDOW_END}, max({sql.RANKABLE}, 2) AS best, unnest([1, 2]) AS rank
        FROM {sql.TIMED_READINGS} GROUP BY id, window_end)
"""


def rollup_cascade(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten-second, one-minute, hourly and daily temperature rollups after the last delivery."""
    return windows.maintain_rollups(
        open_delivery_feed(spark, tables, "id", "ts", "temperature"),
        create_work_folder(spark),
    )


ROLLUP_CASCADE_SQL = f"""
    SELECT window_seconds, id, {sql.epoch_to_timestamp("(ts // window_seconds + 1) * window_seconds")} AS window_end, {sql.SUMMARY}
    FROM (SELECT *, unnest([10, 60, 3600, 86400]) AS window_seconds FROM {sql.TIMED_MEASUREMENTS}) GROUP BY ALL
"""


def processing_time_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Count readings per sensor in ten-second processing-time windows."""
    return windows.count_by_wall_clock(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


def approx_active_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct sensors in one-hour windows that slide every 15 minutes."""
    return windows.estimate_active_sensors(
        open_table_feed(spark, tables), create_work_folder(spark)
    )
