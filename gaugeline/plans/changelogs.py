"""Producing and consuming logs of add and withdraw messages."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import aggregates, changes
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import CHANGES, open_delivery_feed, open_table_feed, table
from gaugeline.storage.locations import create_work_folder


def count_changelog_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the full changelog of per-sensor counts from stored readings."""
    return changes.backfill_count_changelog(
        table(spark, tables), create_work_folder(spark)
    )


COUNT_CHANGELOG_BACKFILL_SQL = sql.count_messages("sensor_readings")


def average_changelog_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the full changelog of each sensor's average temperature from stored readings."""
    return changes.backfill_average_changelog(
        table(spark, tables), create_work_folder(spark)
    )


AVERAGE_CHANGELOG_BACKFILL_SQL = sql.average_messages("sensor_readings")


def top_two_changelog_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the full changelog of each sensor's top two temperatures from stored readings."""
    return changes.backfill_top_two_changelog(
        table(spark, tables), create_work_folder(spark)
    )


TOP_TWO_CHANGELOG_BACKFILL_SQL = sql.top_two_messages("sensor_readings")


def count_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Build the changelog of per-sensor counts from a stream."""
    return aggregates.log_count_changes(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


COUNT_CHANGELOG_SQL = COUNT_CHANGELOG_BACKFILL_SQL


def top_two_changes_only(spark: SparkSession, tables: str) -> DataFrame:
    """Build the changelog of each sensor's top two temperatures, emitting only the ranks that change."""
    return aggregates.log_top_two_changes(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


TOP_TWO_CHANGES_ONLY_SQL = f"""
    WITH ranks AS (
        SELECT seq, id, max({sql.RANKABLE}, 2) OVER (PARTITION BY id ORDER BY seq) AS best, unnest([1, 2]) AS rank
        FROM sensor_readings),
    steps AS (
        SELECT *, best[rank] AS fresh, lag(best[rank]) OVER (PARTITION BY id, rank ORDER BY seq) AS stale
        FROM ranks QUALIFY fresh IS DISTINCT FROM stale)
    SELECT seq, rank, true AS is_add, id, fresh AS temperature FROM steps
    UNION ALL SELECT seq, rank, false, id, stale FROM steps WHERE stale IS NOT NULL
"""


def leaderboard_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Build the per-delivery changelog of the top ten sensors by latest temperature."""
    return aggregates.log_leaderboard(
        open_delivery_feed(spark, tables, "seq", "id", "temperature"),
        create_work_folder(spark),
    )


LEADERBOARD_CHANGELOG_SQL = f"""
    WITH latest AS (
        SELECT steps.delivery, id, arg_max(temperature, seq) AS temperature
        FROM (SELECT DISTINCT delivery FROM sensor_readings) AS steps
        JOIN {sql.MEASUREMENTS} AS readings ON readings.delivery <= steps.delivery GROUP BY ALL),
    boards AS (
        SELECT *, (row_number() OVER (PARTITION BY delivery ORDER BY temperature DESC, id))::INT AS rank
        FROM latest QUALIFY rank <= 10),
    changed AS (
        SELECT *, lag(id) OVER w AS old_id, lag(temperature) OVER w AS old_temperature FROM boards
        WINDOW w AS (PARTITION BY rank ORDER BY delivery)
        QUALIFY id IS DISTINCT FROM old_id OR temperature != old_temperature)
    SELECT delivery, rank, true AS is_add, id, temperature FROM changed
    UNION ALL SELECT delivery, rank, false, old_id, old_temperature FROM changed WHERE old_id IS NOT NULL
"""


def changelog_fold(spark: SparkSession, tables: str) -> DataFrame:
    """Materialise the readings changelog as a snapshot table."""
    return changes.fold_log(table(spark, tables, CHANGES), create_work_folder(spark))


NET_COPIES = "sum(if(is_add, 1, -1))::BIGINT"
CHANGELOG_FOLD_SQL = f"""
    SELECT id, ts, temperature, {NET_COPIES} AS copies FROM sensor_changes GROUP BY ALL HAVING copies > 0
"""


def changelog_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Find retractions that had no matching row when they arrived."""
    return changes.validate_log(
        table(spark, tables, CHANGES), create_work_folder(spark)
    )


CHANGELOG_ORPHANS_SQL = """
    SELECT seq, id, ts, temperature
    FROM (
        SELECT *, list(if(is_add, 1, -1)) OVER (PARTITION BY id, ts, temperature ORDER BY seq) AS steps
        FROM sensor_changes)
    WHERE list_reduce(steps, lambda copies, step: greatest(copies, 0) + step) < 0
"""


def changelog_upsert_table(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the changelog stream as upserts and deletes to a table keyed by id and timestamp."""
    return changes.apply_log(
        open_table_feed(spark, tables, CHANGES), create_work_folder(spark)
    )


CHANGELOG_UPSERT_TABLE_SQL = """
    SELECT id, ts, temperature, seq FROM sensor_changes WHERE id IS NOT NULL AND ts IS NOT NULL
    QUALIFY is_add AND seq = max(seq) OVER (PARTITION BY id, ts)
"""


def retractable_average(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's average temperature from a stream of inserts and retractions."""
    return changes.average_with_withdrawals(
        open_table_feed(spark, tables, CHANGES), create_work_folder(spark)
    )


RETRACTABLE_AVERAGE_SQL = f"""
    SELECT id, {NET_COPIES} AS cnt, fsum(if(is_add, temperature, -temperature)) / cnt AS avg_temperature
    FROM sensor_changes WHERE isfinite(temperature) GROUP BY id HAVING cnt > 0
"""


def retractable_top_two(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's top two temperatures from a stream of inserts and retractions."""
    return changes.top_two_with_withdrawals(
        open_table_feed(spark, tables, CHANGES), create_work_folder(spark)
    )


RETRACTABLE_TOP_TWO_SQL = f"""
    SELECT id, temperature, (row_number() OVER (PARTITION BY id ORDER BY temperature DESC))::INT AS rank
    FROM (
        SELECT id, temperature, unnest(range({NET_COPIES})) FROM sensor_changes
        WHERE {sql.RANKABLE} IS NOT NULL GROUP BY id, temperature)
    QUALIFY rank <= 2
"""
