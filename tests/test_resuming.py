"""Streaming job results are unaffected by micro-batch boundaries, restarts and mid-batch crashes."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeline.functions.accumulators import Mean
from gaugeline.jobs import (
    aggregates,
    alerts,
    changes,
    lines,
    loads,
    ordered_sql,
    routing,
    topics,
    user_sql,
    windows,
)
from gaugeline.operators.folds import Fold
from gaugeline.plans import user_queries
from gaugeline.plans.catalog import duckdb_sql
from gaugeline.plans.inputs import (
    CHANGES,
    FILES,
    LINES,
    MESSAGES,
    READINGS,
    SENSOR,
    table,
)
from gaugeline.sources.feeds import DeliveryFeed, TableFeed, Until
from gaugeline.streaming.folds import log_aggregate_changes
from gaugeline.streaming.job import stream_job
from tests.compare import assert_rows, to_sorted_rows, run_duckdb

DELIVERY_SOURCE = "deliveries"
# Long enough that no record is late regardless of batch boundaries, matching a single-batch run.
LONG_WATERMARK_DELAY = {"delay_seconds": 2_000_000_000}


def log_means(readings, output):
    with stream_job(readings, output) as job:
        changelog = log_aggregate_changes(
            job, "means", job.rows, Fold(Mean(), "temperature")
        )
    return changelog.read().withColumnRenamed("mean", "avg_temperature")


# Maps each query name to its (job, input source). The query's SQL defines the expected result.
JOBS = {
    "filter_sensor_job": (partial(lines.filter_sensor, sensor_id=SENSOR), LINES),
    "csv_filter_and_count_job": (
        partial(lines.filter_and_count, sensor_id=SENSOR),
        LINES,
    ),
    "file_export_job": (partial(lines.export_sensor, sensor_id=SENSOR), LINES),
    "event_time_windows_job": (
        partial(lines.event_time_windows, **LONG_WATERMARK_DELAY),
        LINES,
    ),
    "id_hash_job": (lines.hash_ids, LINES),
    "id_split_job": (lines.split_ids, LINES),
    "running_average_job": (lines.running_average, LINES),
    "running_top_two_job": (lines.running_top_two, LINES),
    "strict_file_load": (loads.load_files, FILES),
    "topic_filter_job": (partial(topics.filter_topic, sensor_id=SENSOR), MESSAGES),
    "topic_decode": (topics.decode_topic, MESSAGES),
    "topic_window_summary": (
        partial(topics.summarise_topic, **LONG_WATERMARK_DELAY),
        MESSAGES,
    ),
    "topic_archive_once": (topics.archive_topic, MESSAGES),
    "topic_encode": (topics.publish_readings, READINGS),
    "window_top_two": (
        partial(windows.top_two_per_window, **LONG_WATERMARK_DELAY),
        READINGS,
    ),
    "stream_fan_out": (partial(routing.fan_out, sensor_id=SENSOR), READINGS),
    "sql_group_count": (aggregates.count_per_sensor, READINGS),
    "count_changelog": (aggregates.log_count_changes, READINGS),
    "top_two_changes_only": (aggregates.log_top_two_changes, READINGS),
    "user_aggregate_smoothing": (aggregates.smooth_temperatures, READINGS),
    "user_table_aggregate_top_k": (aggregates.hottest_readings, READINGS),
    "user_aggregate_changelog": (log_means, READINGS),
    "stream_jump_alerts": (alerts.alert_on_jumps, READINGS),
    "stream_silence_alerts": (
        partial(alerts.alert_on_silence, **LONG_WATERMARK_DELAY),
        READINGS,
    ),
    "changelog_upsert_table": (changes.apply_log, CHANGES),
    "retractable_average": (changes.average_with_withdrawals, CHANGES),
    "retractable_top_two": (changes.top_two_with_withdrawals, CHANGES),
    "stream_tumble_count": (windows.count_windows, DELIVERY_SOURCE),
    "stream_hop_count": (
        partial(windows.count_windows, slide_seconds=4),
        DELIVERY_SOURCE,
    ),
    "stream_over_rows": (windows.moving_averages, DELIVERY_SOURCE),
    "stream_late_side_output": (windows.split_late_readings, DELIVERY_SOURCE),
    "delivery_silence_alerts": (alerts.alert_on_silence, DELIVERY_SOURCE),
    "user_sql_event_time_job": (
        partial(user_sql.run_window_query, sql=user_queries.HOPPING_SUMMARY),
        DELIVERY_SOURCE,
    ),
    "user_sql_row_window_job": (
        partial(ordered_sql.run_row_window_query, sql=user_queries.LAST_THREE),
        DELIVERY_SOURCE,
    ),
    "sql_accumulator_job": (
        partial(ordered_sql.run_accumulator_query, sql=user_queries.WEIGHTED_MEANS),
        DELIVERY_SOURCE,
    ),
    "stream_window_corrections": (windows.correct_window_counts, DELIVERY_SOURCE),
    "rollup_cascade": (windows.maintain_rollups, DELIVERY_SOURCE),
    "stream_latest_upsert": (routing.keep_latest, DELIVERY_SOURCE),
    "stream_drop_resent": (routing.drop_resent, DELIVERY_SOURCE),
    "count_of_counts": (aggregates.count_distribution, DELIVERY_SOURCE),
    "leaderboard_changelog": (aggregates.log_leaderboard, DELIVERY_SOURCE),
}


def simulate_last_batch_crash(output: Path) -> None:
    """Simulate a crash by deleting the last batch's commit files and every second one of its outputs."""
    batch_ids = set()
    for commits_dir in output.glob("_progress/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        batch_ids.add(last_batch_id)
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
    (last_batch_id,) = batch_ids
    batch_paths = sorted(
        [
            *output.rglob(f"batch={last_batch_id}"),
            *output.rglob(f"version={last_batch_id}"),
        ]
    )
    for path in batch_paths[::-2]:
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink()


def generate_file_feeds(spark, tables_dir: str, table_name: str, input_dir: Path):
    """Yield three feeds over the same directory, appending another third of the table before each."""
    arrow_table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    arrow_table = (
        arrow_table.sort_by("seq") if "seq" in arrow_table.column_names else arrow_table
    )
    chunk_size = len(arrow_table) // 3 + 1
    input_dir.mkdir()
    for part, stop_condition in enumerate(
        [Until.CAUGHT_UP, Until.CAUGHT_UP, Until.ENDED]
    ):
        pq.write_table(
            arrow_table.slice(part * chunk_size, chunk_size),
            input_dir / f"part-{part}.parquet",
        )
        yield TableFeed(spark, str(input_dir), stop_condition)


class CrashingDeliveryFeed(DeliveryFeed):
    def close(self):
        """Do nothing, simulating a job that crashes before closing its feed."""


def generate_delivery_feeds(spark, tables_dir: str):
    readings = table(spark, tables_dir)
    yield DeliveryFeed(readings.where(F.col("delivery") <= 2))
    yield CrashingDeliveryFeed(readings.where(F.col("delivery") <= 5))
    yield DeliveryFeed(readings, Until.ENDED)


@pytest.fixture(scope="module")
def outcomes(run_ahead, new_session, odd_tables, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("resumed")

    def check_recovery(name: str) -> None:
        job, source = JOBS[name]
        spark = new_session(slice_rows=10)
        output = root_dir / name
        if source == DELIVERY_SOURCE:
            feeds = generate_delivery_feeds(spark, odd_tables)
        else:
            feeds = generate_file_feeds(
                spark, odd_tables, source, root_dir / f"{name}-input"
            )
        job(next(feeds), str(output))
        job(next(feeds), str(output))
        simulate_last_batch_crash(output)
        result_df = job(next(feeds), str(output))
        expected = run_duckdb(odd_tables, duckdb_sql(name))
        assert_rows(result_df.select(*expected.column_names), to_sorted_rows(expected))

    return run_ahead(test_job_resumes_after_stop_and_crash, check_recovery)


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes_after_stop_and_crash(request, outcomes, name):
    outcomes[request.node.name].result()
