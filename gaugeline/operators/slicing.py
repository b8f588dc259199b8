"""Mitigate data skew by splitting hot keys into consecutive slices that can be processed in parallel.

A window partitioned by sensor sorts all of a sensor's rows in one task, and one sensor may account for a
third of a feed. Ordered operators therefore partition by key *and slice*, and carry a few state rows from
each slice to the next. Slice boundaries are chosen from a small sample and do not affect the results of
the built-in operators. The same holds for a user-defined accumulator if its ``merge`` is exact;
floating-point results may differ in the last digits.

Large inputs get more slices and tasks rather than larger ones, regardless of the number of shuffle partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLICE = "_slice"
# Flags rows that carry state from earlier slices or micro-batches and are excluded from the output.
CARRIED = "_carried"

MIN_SLICE_ROWS_SETTING = "spark.gaugeline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
TASK_ROWS_SETTING = "spark.gaugeline.taskRows"
DEFAULT_TASK_ROWS = 500_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Slices:
    """Sliced input: ``rows`` has the extra ``SLICE`` column, and ``busy`` is the subset with hot keys, if any.

    ``tasks`` is the target partition count, set only if Spark might otherwise use too few tasks.
    """

    rows: DataFrame
    busy: DataFrame | None = None
    tasks: int | None = None

    def spread(
        self, keys: Sequence[str], carried_df: DataFrame | None = None
    ) -> DataFrame:
        """Add any carried rows and, if ``tasks`` is set, repartition for a window over ``keys`` and ``SLICE``.

        The window then needs no further shuffle. In the result, ``SLICE`` only serves to distinguish a key's slices.
        """
        df = (
            self.rows
            if carried_df is None
            else union_carried_rows(self.rows, carried_df)
        )
        if self.tasks is None:
            return df
        # A window reshuffles data partitioned by constant or floating-point columns, so hash float keys into the slice ID.
        float_keys = [
            key
            for key, (_, dtype) in zip(keys, df.select(*keys).dtypes)
            if dtype in ("float", "double")
        ]
        if float_keys:
            df = df.withColumn(
                SLICE,
                F.shiftleft(F.col(SLICE).cast("bigint"), 32) + F.hash(*float_keys),
            )
        partition_cols = [*keys, SLICE] if float_keys or self.busy is not None else keys
        return df.repartition(
            self.tasks, *(name for name in partition_cols if name not in float_keys)
        )


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is not worth slicing."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def single_slice_per_key(df: DataFrame) -> Slices:
    """Assign every row to slice 0, so that no key is split."""
    return Slices(df.withColumn(SLICE, F.lit(0)))


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Slices:
    """Assign each row a slice ID that is non-decreasing by ``order_cols`` within its key.

    A slice holds about an eighth of a task's rows. Without ``keys``, the whole table is treated
    as one key. This counts and samples ``df``, so cache it first if it is expensive to compute.
    """
    position = F.struct(_key_hash(keys).alias("_key"), *order_cols)
    row_count = df.count()
    num_tasks = _estimate_task_count(df.sparkSession, row_count)
    boundaries = _choose_slice_boundaries(
        df.select(position.alias("position")), row_count, num_tasks
    )
    if not boundaries:
        return Slices(single_slice_per_key(df).rows, tasks=num_tasks)
    is_hot_key = _is_sliced_key(keys, boundaries)
    sliced_df = _with_boundary_count(
        df, F.when(is_hot_key, position), [boundary.position for boundary in boundaries]
    )
    return Slices(sliced_df, sliced_df.where(is_hot_key), num_tasks)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys with more rows than fit in one slice, or None if there are none."""
    boundaries = _choose_slice_boundaries(
        df.select(F.struct(_key_hash(keys).alias("_key")).alias("position")), df.count()
    )
    return _is_sliced_key(keys, boundaries) if boundaries else None


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``df`` with ``lookup_df``, which has one row per key, without shuffling the rows of hot keys.

    Only the lookup rows for hot keys are broadcast, which is at most one row per slice boundary.
    """
    is_hot_key = find_hot_keys(df, keys)
    if is_hot_key is None:
        return df.join(lookup_df, list(keys))
    broadcast_joined_df = df.where(is_hot_key).join(
        F.broadcast(lookup_df.where(is_hot_key)), list(keys)
    )
    return (
        df.where(~is_hot_key)
        .join(lookup_df, list(keys))
        .unionByName(broadcast_joined_df)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def _is_sliced_key(keys: Sequence[str], boundaries: list) -> Column:
    return _key_hash(keys).isin(sorted({boundary.key for boundary in boundaries}))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for ``row_count`` rows, or None if Spark's choice (as few as one per core) is enough."""
    required_tasks = -(-row_count // get_max_task_rows(spark))
    num_partitions = _get_shuffle_partitions(spark)
    return (
        max(required_tasks, num_partitions)
        if required_tasks > min(num_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def _choose_slice_boundaries(
    positions_df: DataFrame, row_count: int, num_tasks: int | None = None
) -> list:
    """Sample ascending slice boundaries as JSON: a few per task, or per shuffle partition without ``num_tasks``."""
    spark = positions_df.sparkSession
    max_slices = SLICES_PER_PARTITION * (num_tasks or _get_shuffle_partitions(spark))
    rows_per_slice = max(get_min_slice_rows(spark), row_count // max_slices)
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    row_number = F.row_number().over(
        Window.partitionBy("position._key").orderBy("position")
    )
    return (
        positions_df.sample(stride / rows_per_slice, seed=0)
        .withColumn("place", row_number)
        .where(F.col("place") % stride == 0)
        .orderBy("position")
        .limit(2 * max_slices)
        .select(
            F.col("position._key").alias("key"), F.to_json("position").alias("position")
        )
        .collect()
    )


def _with_boundary_count(
    df: DataFrame, position: Column, boundaries: list[str]
) -> DataFrame:
    """Count the boundaries at or before each ``position`` by binary search, using one projection per level."""
    # Casting makes all fields nullable to match the boundaries, which avoids a cast in every comparison.
    position_type = df.select(position).dtypes[0][1]
    df = df.withColumns({SLICE: F.lit(0), "_position": position.cast(position_type)})
    for level in reversed(range(len(boundaries).bit_length())):
        step = 1 << level
        pivots_json = ",".join(boundaries[step - 1 :: 2 * step])
        pivots = F.from_json(F.lit(f"[{pivots_json}]"), f"array<{position_type}>")
        slice_bit = F.when(
            F.col("_position") >= F.get(pivots, F.col(SLICE)), 1
        ).otherwise(0)
        df = df.withColumn(SLICE, 2 * F.col(SLICE) + slice_bit)
    return df.drop("_position")


def union_carried_rows(df: DataFrame, carried_df: DataFrame | None) -> DataFrame:
    """Append the rows of ``carried_df``, flagged as ``CARRIED``. Missing columns are filled with null."""
    if CARRIED not in df.columns:
        df = df.withColumn(CARRIED, F.lit(False))
    if carried_df is None:
        return df
    return df.unionByName(
        carried_df.withColumn(CARRIED, F.lit(True)), allowMissingColumns=True
    )
