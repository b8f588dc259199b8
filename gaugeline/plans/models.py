"""Queries that train models on stored readings and score the last delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.analytics import grouping
from gaugeline.jobs import alerts, training
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import get_last_delivery, open_table_feed, table
from gaugeline.storage.locations import create_work_folder


def sensor_temperature_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the sensors into five groups by average temperature."""
    return grouping.cluster_sensors(table(spark, tables))


def daily_cycle_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Fit each sensor's daily cycle and return its expected temperature for each hour."""
    return training.learn_daily_cycles(table(spark, tables), create_work_folder(spark))


def next_reading_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the last delivery's temperatures with a model trained on the other deliveries."""
    readings = table(spark, tables)
    output_dir = create_work_folder(spark)
    last_delivery, first_seq = get_last_delivery(readings)
    model = training.train_forecast(readings, output_dir, held_out=last_delivery)
    is_streamed = F.col("seq") >= first_seq
    feed = open_table_feed(spark, tables, where=is_streamed)
    return alerts.forecast_readings(
        feed,
        output_dir,
        model=model,
        history=readings.where(~is_streamed),
        delivery=last_delivery,
    )


def learned_limit_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last delivery's readings that fall outside the thresholds learned from the other deliveries."""
    readings = table(spark, tables)
    output_dir = create_work_folder(spark)
    is_last_delivery = F.col("delivery") == get_last_delivery(readings)[0]
    limits = training.learn_limits(readings.where(~is_last_delivery), output_dir)
    return alerts.alert_outside_limits(
        open_table_feed(spark, tables, where=is_last_delivery),
        output_dir,
        limits=limits,
    )


LEARNED_LIMIT_ALERTS_SQL = f"""
    WITH readings AS (
        SELECT *, delivery = (SELECT max(delivery) FROM sensor_readings) AS streamed FROM {sql.MEASUREMENTS}),
    history AS (
        SELECT id, count(*) AS n, list_sort(list(temperature)) AS sorted FROM readings WHERE NOT streamed GROUP BY id),
    limits AS (
        SELECT id, sorted[(n + 99) // 100] AS low_limit, sorted[(99 * n + 99) // 100] AS high_limit
        FROM history WHERE n >= 30)
    SELECT seq, id, temperature, low_limit, high_limit FROM readings JOIN limits USING (id)
    WHERE streamed AND temperature NOT BETWEEN low_limit AND high_limit
"""


def online_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each streamed reading for spikes, drift and stuck values."""
    return alerts.score_readings(
        open_table_feed(spark, tables), create_work_folder(spark)
    )
