"""Exact and approximate quantiles per key."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.running import Totals, with_running_aggregate
from gaugeline.storage.locations import materialize

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **fractions: Fraction
) -> DataFrame:
    """Return ``cnt`` per key and, for each named fraction, the value at rank ``ceil(fraction * cnt)``.

    Ranks come from a cumulative sum over a histogram of the values. Unlike with Spark's ``percentile``,
    no task holds all of a key's values.
    """
    histogram_df = materialize(
        rows.groupBy(*keys, value).agg(F.count("*").alias("copies"))
    )
    # Using each key's total count as the initial state propagates it to all of the key's rows without a join.
    key_counts_df = histogram_df.groupBy(*keys).agg(F.sum("copies").alias("cnt"))
    running_counts = Totals(
        reach=(F.sum, F.col("copies")), cnt=(F.max, F.lit(None).cast("bigint"))
    )
    quantiles = [
        F.min(
            F.when(
                F.col("reach") * fraction.denominator
                >= F.col("cnt") * fraction.numerator,
                F.col(value),
            )
        ).alias(name)
        for name, fraction in fractions.items()
    ]
    return (
        with_running_aggregate(
            histogram_df, keys, [value], running_counts, key_counts_df
        )
        .groupBy(*keys)
        .agg(F.max("cnt").alias("cnt"), *quantiles)
    )


def approx_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass with low memory use. Each estimate is one of the key's values."""
    estimates = F.percentile_approx(value, list(fractions.values()), SKETCH_ACCURACY)
    estimates_df = rows.groupBy(*keys).agg(
        F.count(value).alias("cnt"), estimates.alias("estimates")
    )
    return estimates_df.select(
        *keys,
        "cnt",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(fractions))
    )
