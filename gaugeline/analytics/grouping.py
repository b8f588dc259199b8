"""K-means clustering of sensors by average temperature."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.analytics.fleet import average_temperatures
from gaugeline.analytics.quantiles import exact_quantiles
from gaugeline.readings import is_measurement
from gaugeline.storage.locations import materialize

# Centroids within this many degrees of the minimum distance are tied; the lowest cluster number is chosen.
TIE_TOLERANCE = 1e-9


def cluster_sensors(readings: DataFrame, k: int = 5, iterations: int = 20) -> DataFrame:
    """Return each sensor's ``avg_temperature``, 1-based cluster (``group_no``) and centroid (``centre``).

    Centroids are initialised at evenly spaced quantiles, so the result is deterministic. Each iteration is
    one aggregation over the sensors, which returns a row per cluster.
    """
    averages_df = materialize(average_temperatures(readings.where(is_measurement())))
    quantiles = {
        f"centre_{cluster_no}": Fraction(2 * cluster_no - 1, 2 * k)
        for cluster_no in range(1, k + 1)
    }
    centroids = [
        value or 0.0
        for value in exact_quantiles(averages_df, [], "avg_temperature", **quantiles)
        .select(*quantiles)
        .first()
    ]
    assignment = F.lit(0)
    for _ in range(iterations):
        previous_assignment = assignment
        assignment = _nearest_cluster(centroids)
        any_reassigned = F.bool_or(F.col("group_no") != previous_assignment).alias(
            "moved"
        )
        cluster_stats = (
            averages_df.withColumn("group_no", assignment)
            .groupBy("group_no")
            .agg(F.avg("avg_temperature"), any_reassigned)
            .collect()
        )
        for cluster_no, mean, _ in cluster_stats:
            centroids[cluster_no - 1] = mean
        if not any(row.moved for row in cluster_stats):
            break
    return averages_df.withColumn("group_no", assignment).withColumn(
        "centre", F.expr(f"{_sql_array_literal(centroids)}[group_no - 1]")
    )


def _nearest_cluster(centroids: Sequence[float]) -> Column:
    distances = [
        f"abs(avg_temperature - double('{centroid!r}'))" for centroid in centroids
    ]
    min_distance = f"least({', '.join(distances)}, double('inf'))"
    cases = " ".join(
        f"WHEN {distance} <= {min_distance} + {TIE_TOLERANCE}D THEN {n}"
        for n, distance in enumerate(distances, start=1)
    )
    return F.expr(f"CASE {cases} ELSE 1 END")


def _sql_array_literal(values: Sequence[float]) -> str:
    return "array(" + ", ".join(f"double('{value!r}')" for value in values) + ")"
