"""Daily temperature curves per sensor: ``level + sine * sin(x) + cosine * cos(x)``, with time of day as angle x."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.readings import DAY_SECONDS, has_event_time, is_measurement


def fit_daily_cycles(readings: DataFrame) -> DataFrame:
    """Fit each sensor's curve by least squares, with a ridge penalty of ``sine**2 + cosine**2``.

    The penalty flattens the curve for sensors with few readings. The fit needs only means and covariances,
    so it takes a single aggregation followed by solving a 2 x 2 linear system per sensor.
    """
    angle = 2 * math.pi * F.pmod("ts", F.lit(DAY_SECONDS)) / DAY_SECONDS
    features_df = readings.where(is_measurement() & has_event_time()).select(
        "id",
        F.sin(angle).alias("s"),
        F.cos(angle).alias("c"),
        F.col("temperature").alias("t"),
    )
    count = F.count("*")
    scatter_exprs = [
        (count * F.covar_pop(*pair)).alias(pair)
        for pair in ("ss", "cc", "sc", "st", "ct")
    ]
    moments_df = features_df.groupBy("id").agg(
        count.alias("cnt"), *(F.avg(name).alias(name) for name in "sct"), *scatter_exprs
    )
    determinant = "((ss + 1) * (cc + 1) - sc * sc)"
    coefficients_df = moments_df.selectExpr(
        "*",
        f"(st * (cc + 1) - ct * sc) / {determinant} AS sine",
        f"(ct * (ss + 1) - st * sc) / {determinant} AS cosine",
    )
    return coefficients_df.selectExpr(
        "id", "cnt", "t - sine * s - cosine * c AS level", "sine", "cosine"
    )


def predict_hourly_temperatures(curves_df: DataFrame) -> DataFrame:
    """Return each curve's ``expected_temperature`` at the start of every UTC hour."""
    angle = 2 * math.pi * F.col("hour_of_day") / 24
    expected = (
        F.col("level") + F.col("sine") * F.sin(angle) + F.col("cosine") * F.cos(angle)
    )
    hourly_df = curves_df.withColumn(
        "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    return hourly_df.select(
        "id", "hour_of_day", "cnt", expected.alias("expected_temperature")
    )
