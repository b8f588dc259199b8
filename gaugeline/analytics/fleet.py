"""Summaries that compare sensors across a fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.strings import ScaledHash
from gaugeline.operators.ranking import UNFILLED_RANK, top_k_rows, top_k_values
from gaugeline.operators.windows import TimeWindow, aggregate_windows
from gaugeline.readings import (
    has_finite_temperature,
    has_id,
    is_measurement,
    rankable_temperature,
    with_event_time,
)
from gaugeline.storage.locations import materialize


def average_temperatures(readings: DataFrame) -> DataFrame:
    """Return each sensor's ``avg_temperature``. Nulls are ignored; NaN and infinities propagate."""
    return readings.groupBy("id").agg(F.avg("temperature").alias("avg_temperature"))


def highest_temperatures(readings: DataFrame, k: int) -> DataFrame:
    """Return each sensor's top temperatures by ``rank``, padded to exactly ``k`` rows with ``UNFILLED_RANK``."""
    rankable_df = readings.select("id", rankable_temperature().alias("temperature"))
    return top_k_values(rankable_df, ["id"], "temperature", k, padding=UNFILLED_RANK)


def hottest_sensors(readings: DataFrame, window: TimeWindow, k: int) -> DataFrame:
    """Return the ``k`` sensors with the highest ``peak`` in each window, breaking ties by ascending id."""
    timestamped_df = with_event_time(readings.where(is_measurement()))
    peaks_df = aggregate_windows(
        timestamped_df, ["id"], window, F.max("temperature").alias("peak")
    )
    return top_k_rows(
        peaks_df, ["window_end"], [F.desc("peak"), F.asc("id")], k
    ).select("window_end", "rank", "id", "peak")


def summarise_id_words(readings: DataFrame, separator: str = "_") -> DataFrame:
    """Return the sensor count, reading count and mean temperature per id word, such as a site or machine type.

    Readings are pre-aggregated per sensor, so each id is split only once.
    """
    finite_temp = F.when(has_finite_temperature(), F.col("temperature"))
    sensors_df = (
        readings.where(has_id())
        .groupBy("id")
        .agg(
            F.count("*").alias("readings"),
            F.count(finite_temp).alias("measured"),
            F.sum(finite_temp).alias("total"),
        )
    )
    words = F.array_distinct(F.array_remove(F.split("id", separator), ""))
    return (
        sensors_df.withColumn("word", F.explode(words))
        .groupBy("word")
        .agg(
            F.count("*").alias("sensors"),
            F.sum("readings").alias("readings"),
            F.try_divide(F.sum("total"), F.sum("measured")).alias("avg_temperature"),
        )
    )


def find_hash_collisions(readings: DataFrame, factor: float) -> DataFrame:
    """Return the sensors whose scaled hashes collide, with the number of sensors per hash in ``sharing``.

    Clamping skews a large share of ids onto two hash codes, so the count and the join use salted keys.
    """
    num_salts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sensors_df = materialize(
        readings.where(has_id())
        .groupBy("id")
        .agg(F.count("*").alias("readings"))
        .withColumns(
            {
                "hash_code": ScaledHash(factor)("id"),
                "salt": F.pmod(F.xxhash64("id"), F.lit(num_salts)),
            }
        )
    )
    collisions_df = (
        sensors_df.groupBy("hash_code", "salt")
        .count()
        .withColumn("sharing", F.sum("count").over(Window.partitionBy("hash_code")))
        .where(F.col("sharing") > 1)
    )
    return sensors_df.join(collisions_df, ["hash_code", "salt"]).select(
        "id", "hash_code", "sharing", "readings"
    )
