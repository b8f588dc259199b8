"""Streaming jobs that maintain cumulative aggregates per sensor or across all sensors."""

import math
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.accumulators import ExponentialSmoothing, TopK
from gaugeline.operators.changelog import (
    MESSAGE_HEADER_SCHEMA,
    count_messages,
    top_two_change_messages,
)
from gaugeline.operators.folds import Fold
from gaugeline.operators.merging import upsert_merge
from gaugeline.operators.relational import count_per_key, run_sql
from gaugeline.operators.running import Average, Count, TopTwo
from gaugeline.readings import (
    has_finite_temperature,
    has_id,
    is_measurement,
    rankable_temperature,
)
from gaugeline.sinks.base import TableSink
from gaugeline.sources.feeds import Feed
from gaugeline.storage.tables import (
    MergeTable,
    SnapshotTable,
    VersionedValue,
    create_small_df,
    key_bucket,
)
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.folds import maintain_aggregate_table
from gaugeline.streaming.job import stream_job
from gaugeline.streaming.state import AverageState, RunningState

# Each input task builds one sketch. Sketches are pre-merged in this many shards to avoid a single-task bottleneck.
SKETCH_SHARDS = 256


def count_per_sensor(readings: Feed, output: str) -> DataFrame:
    """Upsert the reading count per sensor into the ``counts`` table, using a streaming SQL query."""
    with stream_job(readings, output) as job:
        counts_table = MergeTable(
            job.output / "counts",
            "id string, cnt bigint",
            upsert_merge(["id"]),
            key_bucket("id"),
        )
        counts_df = run_sql(
            "SELECT id, count(id) AS cnt FROM live_readings GROUP BY id",
            {"live_readings": job.rows},
        )
        job.merge_into(counts_table, counts_df, mode="update")
    return counts_table.read()


def log_count_changes(readings: Feed, output: str) -> DataFrame:
    """Append the changelog of counts per sensor. Each reading retracts the old count and adds the new one."""
    with stream_job(readings, output) as job:
        sink = TableSink(
            job.output / "changes",
            f"{MESSAGE_HEADER_SCHEMA}, cnt bigint",
            changelog=True,
        )
        count_state = RunningState(job.state("counts"), ["id"], ["seq"], Count())

        def process_batch(batch: MicroBatch) -> None:
            batch.write(sink, count_messages(count_state.advance(batch, batch.rows)))

        job.on_batch("changes", job.rows.select("id", "seq"), process_batch)
    return sink.read()


def count_distribution(readings: Feed, output: str) -> DataFrame:
    """After each delivery, append a histogram of sensors by cumulative reading count."""
    with stream_job(readings, output) as job:
        sink = TableSink(
            job.output / "distribution", "delivery int, cnt bigint, sensors bigint"
        )

        def process_batch(batch: MicroBatch) -> None:
            batch.write(
                sink,
                batch.rows.groupBy("cnt").count().select(F.lit(batch.delivery), "*"),
            )

        job.on_batch(
            "distribution",
            count_per_key(job.rows.where(has_id()), "id"),
            process_batch,
            mode="complete",
        )
    return sink.read()


def continue_average(readings: Feed, output: str, *, history: DataFrame) -> DataFrame:
    """Append each reading's running count and average, with state initialized from ``history``."""
    with stream_job(readings, output) as job:
        sink = TableSink(
            job.output / "averages",
            "seq bigint, id string, cnt bigint, avg_temperature double",
        )
        average_state = AverageState(
            job.state("averages"), ["id"], ["seq"], F.col("temperature")
        )
        average_state.start_from(_filter_finite_readings(history))

        def process_batch(batch: MicroBatch) -> None:
            batch.write(
                sink,
                average_state.advance(batch, batch.rows).select(
                    "seq", "id", "n", Average.mean()
                ),
            )

        job.on_batch("averages", _filter_finite_readings(job.rows), process_batch)
    return sink.read()


def log_top_two_changes(readings: Feed, output: str) -> DataFrame:
    """Append the changelog of each sensor's two highest temperatures, emitting only the ranks that change."""
    with stream_job(readings, output) as job:
        schema = "seq bigint, rank int, is_add boolean, id string, temperature double"
        sink = TableSink(job.output / "changes", schema, changelog=True)
        top_two_state = RunningState(
            job.state("top_two"), ["id"], ["seq"], TopTwo(F.col("temperature"))
        )

        def process_batch(batch: MicroBatch) -> None:
            batch.write(
                sink, top_two_change_messages(top_two_state.advance(batch, batch.rows))
            )

        job.on_batch(
            "changes",
            _filter_rankable_readings(job.rows).select("seq", "id", "temperature"),
            process_batch,
        )
    return sink.read()


def log_leaderboard(readings: Feed, output: str, *, size: int = 10) -> DataFrame:
    """After each delivery, append the changelog of the top ``size`` sensors by latest temperature."""
    with stream_job(readings, output) as job:
        leaderboard_state = VersionedValue(job.state("leaderboard"))
        schema = "delivery int, rank int, is_add boolean, id string, temperature double"
        sink = TableSink(job.output / "changes", schema, changelog=True)

        def process_batch(batch: MicroBatch) -> None:
            # Each task emits only its local top rows, so only the leaderboard is collected to the driver.
            top_sensors = [
                list(row)
                for row in batch.rows.orderBy(F.desc("temperature"), "id")
                .limit(size)
                .collect()
            ]
            messages = [
                (batch.delivery, rank, is_add, *entry)
                for rank, (old, new) in enumerate(
                    zip_longest(
                        leaderboard_state.read(batch.id, default=[]), top_sensors
                    ),
                    start=1,
                )
                for is_add, entry in ((False, old), (True, new))
                if entry and old != new
            ]
            leaderboard_state.write(top_sensors, batch.id)
            batch.write(sink, create_small_df(job.spark, messages, sink.schema))

        latest_temperature = F.max_by("temperature", "seq").alias("temperature")
        latest_df = (
            job.rows.where(is_measurement()).groupBy("id").agg(latest_temperature)
        )
        job.on_batch("changes", latest_df, process_batch, mode="complete")
    return sink.read()


def find_busiest_sensors(
    readings: Feed, output: str, *, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Track the sensors that send at least ``share`` of all readings (heavy hitters), in bounded memory.

    The estimation error is less than half of ``tolerance`` times the number of readings, so sensors up to
    ``tolerance`` below ``share`` may also be included.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must lie between 0 and share")
    max_results = math.ceil(1 / (share - tolerance))
    # The sketch's error is at most 3.5 * (total readings) / num_counters.
    num_counters = max(max_results, math.ceil(8 / tolerance))
    with stream_job(readings, output) as job:
        busiest_table = SnapshotTable(
            job.output / "busiest", "id string, est_readings bigint"
        )

        def process_batch(batch: MicroBatch) -> None:
            top_k = F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_results})"
            )
            merged_df = batch.rows.groupBy(F.lit("fleet")).agg(
                F.sum("readings").alias("readings"), top_k.alias("top")
            )
            estimates_df = merged_df.select(
                "readings", F.inline("top").alias("id", "est_readings")
            )
            batch.write(
                busiest_table,
                estimates_df.where(
                    F.col("est_readings") >= (share - tolerance / 2) * F.col("readings")
                ),
            )

        sketch = F.expr(f"approx_top_k_accumulate(id, {num_counters})").alias("sketch")
        shards = (
            job.rows.where(has_id())
            .withColumn("shard", F.spark_partition_id() % SKETCH_SHARDS)
            .groupBy("shard")
        )
        job.on_batch(
            "busiest",
            shards.agg(F.count("*").alias("readings"), sketch),
            process_batch,
            mode="complete",
        )
    return busiest_table.read()


def smooth_temperatures(
    readings: Feed, output: str, *, weight: float = 0.1
) -> DataFrame:
    """Maintain a table of each sensor's exponentially smoothed temperature."""
    with stream_job(readings, output) as job:
        smoothed_table = maintain_aggregate_table(
            job,
            "smoothed",
            _filter_finite_readings(job.rows),
            Fold(ExponentialSmoothing(weight), "temperature"),
        )
    return smoothed_table.read()


def hottest_readings(readings: Feed, output: str, *, k: int = 5) -> DataFrame:
    """Maintain a table of each sensor's top ``k`` readings by temperature. On ties, the earlier one ranks first."""
    fold = Fold(
        TopK(k, "temperature double, ts bigint, seq bigint"), "temperature", "ts", "seq"
    )
    with stream_job(readings, output) as job:
        hottest_table = maintain_aggregate_table(
            job,
            "hottest",
            _filter_rankable_readings(job.rows).select(
                "id", "seq", "ts", "temperature"
            ),
            fold,
        )
    return hottest_table.read()


def _filter_finite_readings(readings: DataFrame) -> DataFrame:
    return readings.where(has_finite_temperature()).select("seq", "id", "temperature")


def _filter_rankable_readings(readings: DataFrame) -> DataFrame:
    return readings.where(rankable_temperature().isNotNull())
