"""Per-sensor averages with outliers removed by sigma clipping."""

import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.slicing import find_hot_keys
from gaugeline.readings import is_measurement
from gaugeline.storage.tables import cached

# Tolerance in degrees, so that floating-point error cannot exclude a value exactly on the boundary.
TOLERANCE = 1e-9


def sigma_clipped_averages(
    readings: DataFrame, sigma: float = 3.0, iterations: int = 10
) -> DataFrame:
    """Return each sensor's ``kept`` and ``removed`` counts and the mean of the kept values.

    Each iteration permanently removes values more than ``sigma`` standard deviations from the mean of the
    remaining values. For non-skewed sensors, all iterations run in one task after a single shuffle. Rows of
    hot keys are not shuffled and are instead aggregated once per iteration.
    """
    df = readings.where(is_measurement()).select(
        "id", F.col("temperature").alias("kept")
    )
    is_hot_key = find_hot_keys(df, ["id"])
    if is_hot_key is None:
        return _summarise_clipping(_clip_in_place(df, sigma, iterations))
    non_skewed_df = _summarise_clipping(
        _clip_in_place(df.where(~is_hot_key), sigma, iterations)
    )
    return non_skewed_df.unionByName(
        _summarise_clipping(_clip_by_bounds(df.where(is_hot_key), sigma, iterations))
    )


def _clip_in_place(df: DataFrame, sigma: float, iterations: int) -> DataFrame:
    window = Window.partitionBy("id")
    stddev = F.stddev_pop("kept").over(window)
    is_outlier = (stddev > 0) & (
        F.abs(F.col("kept") - F.avg("kept").over(window)) > sigma * stddev + TOLERANCE
    )
    for _ in range(iterations):
        df = df.withColumn("kept", F.when(~is_outlier, F.col("kept")))
    return df


def _clip_by_bounds(df: DataFrame, sigma: float, iterations: int) -> DataFrame:
    """Sigma-clip hot keys by tracking two bounds per sensor, as the kept values always form a single range."""
    bounds: dict[str, tuple[float, float]] = {}
    agg_exprs = [F.avg("kept"), F.stddev_pop("kept"), F.min("kept"), F.max("kept")]
    with cached(df):
        for _ in range(iterations):
            new_bounds = {}
            stats_df = _mask_out_of_bounds(df, bounds).groupBy("id").agg(*agg_exprs)
            for sensor_id, mean, stddev, min_value, max_value in stats_df.collect():
                max_deviation = sigma * stddev + TOLERANCE if stddev else math.inf
                if min_value < mean - max_deviation or max_value > mean + max_deviation:
                    new_bounds[sensor_id] = max(min_value, mean - max_deviation), min(
                        max_value, mean + max_deviation
                    )
            if not new_bounds:
                break
            bounds.update(new_bounds)
    return _mask_out_of_bounds(df, bounds)


def _mask_out_of_bounds(
    df: DataFrame, bounds: dict[str, tuple[float, float]]
) -> DataFrame:
    valid_range = F.try_element_at(
        F.from_json(F.lit(json.dumps(bounds)), "map<string, array<double>>"), "id"
    )
    return df.withColumn(
        "kept",
        F.when(
            valid_range.isNull()
            | F.col("kept").between(valid_range[0], valid_range[1]),
            F.col("kept"),
        ),
    )


def _summarise_clipping(df: DataFrame) -> DataFrame:
    kept_count = F.count("kept")
    return df.groupBy("id").agg(
        kept_count.alias("kept"),
        (F.count("*") - kept_count).alias("removed"),
        F.avg("kept").alias("avg_temperature"),
    )
