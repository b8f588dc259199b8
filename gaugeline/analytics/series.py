"""Per-sensor time series resampling and overheating detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.moving import sensor_window
from gaugeline.operators.running import ordered_window, cumulative_window
from gaugeline.operators.slicing import SLICE
from gaugeline.readings import has_event_time, is_measurement

# Each sensor's series is partitioned into blocks of this many windows, regardless of its length.
WINDOWS_PER_BLOCK = 10_000
# A mean must exceed the limit by this many degrees, so that floating-point error cannot affect the comparison.
TOLERANCE = 1e-9


def resample_readings(
    readings: DataFrame, window_seconds: int, longest_gap: int
) -> DataFrame:
    """Return each sensor's ``cnt`` and ``avg_temperature`` per tumbling window, filling short gaps.

    Gaps of up to ``longest_gap`` consecutive empty windows get a count of 0 and a linearly interpolated mean.
    """
    block_size = max(WINDOWS_PER_BLOCK, longest_gap + 1)
    slot = F.col("slot")
    means_df = (
        readings.where(is_measurement() & has_event_time())
        .groupBy("id", F.floor(F.col("ts") / window_seconds).alias("slot"))
        .agg(F.count("*").alias("cnt"), F.avg("temperature").alias("mean"))
    )
    # Replicate windows near the end of a block into the next one, to fill gaps that span the boundary.
    primary_block = F.floor(slot / block_size)
    blocks_df = means_df.withColumn(
        "block",
        F.explode(
            F.sequence(primary_block, F.floor((slot + longest_gap + 1) / block_size))
        ),
    )
    block_window = ordered_window(["id", "block"], ["slot"])
    lagged_df = blocks_df.withColumns(
        {
            "gap": slot - F.lag("slot").over(block_window) - 1,
            "before": F.lag("mean").over(block_window),
        }
    )

    offset = F.col("back")
    fill_count = F.when(F.col("gap") <= longest_gap, F.col("gap")).otherwise(0)
    weight = offset / (F.col("gap") + 1)
    interpolated = (1 - weight) * F.col("mean") + weight * F.col("before")
    return (
        lagged_df.where(F.col("block") == primary_block)
        .withColumn("back", F.explode(F.sequence(F.lit(0), fill_count)))
        .select(
            "id",
            F.timestamp_seconds((slot - offset + 1) * window_seconds).alias(
                "window_end"
            ),
            F.when(offset == 0, F.col("cnt")).otherwise(0).alias("cnt"),
            F.when(offset == 0, F.col("mean"))
            .otherwise(interpolated)
            .alias("avg_temperature"),
        )
    )


def find_overheating(
    readings: DataFrame, limit: float, frame_rows: int = 3
) -> DataFrame:
    """Return one row per episode: a maximal run of a sensor's readings whose moving average exceeds ``limit``."""
    return (
        _link_episode_segments(_find_episode_segments(readings, limit, frame_rows))
        .groupBy("first_seq", "id")
        .agg(
            F.timestamp_seconds(F.min("started")).alias("started_at"),
            F.timestamp_seconds(F.max("ended")).alias("ended_at"),
            F.sum("cnt").alias("cnt"),
            F.max("peak").alias("peak"),
        )
    )


def _find_episode_segments(
    readings: DataFrame, limit: float, frame_rows: int
) -> DataFrame:
    """Return one segment per episode and slice. ``first_seq`` is null if the episode began in an earlier slice."""
    # Extend the window by one row to check whether the previous moving average also exceeded the limit.
    window = sensor_window(frame_rows + 1)
    columns = ["id", "ts", "seq", "temperature"]
    prepared_df = window.prepare(
        readings.where(is_measurement() & has_event_time()).select(*columns)
    )
    is_hot, was_hot = (
        F.avg("temperature").over(
            window.ordering.rowsBetween(end + 1 - frame_rows, end)
        )
        - limit
        > TOLERANCE
        for end in (0, -1)
    )
    flagged_df = window.select(
        prepared_df, SLICE, *columns, is_hot.alias("is_hot"), was_hot.alias("was_hot")
    )
    start_seq = F.when(~F.col("was_hot").eqNullSafe(True), F.col("seq"))
    return (
        flagged_df.where("is_hot")
        .withColumn(
            "first_seq",
            F.last(start_seq, ignorenulls=True).over(
                cumulative_window(["id", SLICE], window.order)
            ),
        )
        .groupBy("id", SLICE, "first_seq")
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count("*").alias("cnt"),
            F.max("temperature").alias("peak"),
        )
    )


def _link_episode_segments(segments_df: DataFrame) -> DataFrame:
    """Forward-fill null ``first_seq``. Only the first and last segment of each slice need to share a partition."""
    has_next = (
        F.lead("first_seq")
        .over(ordered_window(["id", SLICE], ["started", "first_seq"]))
        .isNotNull()
    )
    fill_window = Window.partitionBy("id", "alone").orderBy(SLICE, "first_seq")
    return segments_df.withColumn(
        "alone", F.when(has_next, F.col("first_seq"))
    ).withColumn("first_seq", F.last("first_seq", ignorenulls=True).over(fill_window))
