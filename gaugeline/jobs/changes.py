"""Jobs that consume changelogs of added and retracted readings, or backfill changelogs from history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.sums import (
    extract_digit,
    collect_digit_positions,
    digit_positions,
    aggregate_digit_sums,
)
from gaugeline.operators.changelog import (
    IS_ADD,
    average_messages,
    count_messages,
    materialize_changelog,
    flag_orphan_retractions,
    message_sign,
    top_two_messages,
)
from gaugeline.operators.merging import aggregate_merge, upsert_merge
from gaugeline.operators.ranking import get_latest_rows, top_k_values
from gaugeline.operators.running import Average, Count, TopTwo, with_running_aggregate
from gaugeline.readings import (
    READING_SCHEMA,
    has_finite_temperature,
    has_id,
    layout_time,
    rankable_temperature,
)
from gaugeline.sinks.base import TableSink, save_table
from gaugeline.sources.feeds import Feed
from gaugeline.storage.tables import (
    MergeTable,
    PartitionedTable,
    cached,
    hourly_bucket,
    key_bucket,
)
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.job import stream_job
from gaugeline.streaming.state import ArrivalOrderValidator

FIELDS = ["id", "ts", "temperature"]


def backfill_count_changelog(readings: DataFrame, output: str) -> DataFrame:
    """Rebuild the full changelog of per-sensor counts from stored readings to bootstrap a new consumer."""
    counts_df = with_running_aggregate(
        readings.select("id", "seq"), ["id"], ["seq"], Count()
    )
    return save_table(count_messages(counts_df), output, "changes")


def backfill_average_changelog(readings: DataFrame, output: str) -> DataFrame:
    """Rebuild the full changelog of each sensor's average temperature from stored readings."""
    temperature = F.col("temperature")
    averages_df = with_running_aggregate(
        readings,
        ["id"],
        ["seq"],
        Average(temperature, collect_digit_positions(readings, temperature)),
    )
    return save_table(average_messages(averages_df), output, "changes")


def backfill_top_two_changelog(readings: DataFrame, output: str) -> DataFrame:
    """Rebuild the full changelog of each sensor's two highest temperatures from stored readings."""
    ranked_df = with_running_aggregate(
        readings, ["id"], ["seq"], TopTwo(rankable_temperature())
    )
    return save_table(top_two_messages(ranked_df), output, "changes")


def fold_log(changes: DataFrame, output: str) -> DataFrame:
    """Materialize a changelog into a table of the remaining readings and their occurrence counts."""
    return save_table(materialize_changelog(changes, FIELDS), output, "folded")


def validate_log(changes: DataFrame, output: str) -> DataFrame:
    """Quarantine retractions with no matching add, and write the remaining messages to ``sound_log``."""
    with cached(flag_orphan_retractions(changes, FIELDS, ["seq"])) as flagged_df:
        save_table(
            flagged_df.where(~F.col("is_orphan")).drop("is_orphan"), output, "sound_log"
        )
        return save_table(
            flagged_df.where("is_orphan").select("seq", *FIELDS), output, "quarantine"
        )


def apply_log(changes: Feed, output: str) -> DataFrame:
    """Apply a changelog to a table keyed by ``id`` and ``ts``: an add upserts and a retraction deletes.

    Messages with an incomplete key are quarantined. Micro-batches that arrive out of ``seq`` order are rejected.
    """

    def apply_latest_changes(
        existing_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        history_df = existing_df.withColumn(IS_ADD, F.lit(True)).unionByName(changes_df)
        return get_latest_rows(history_df, ["id", "ts"], ["seq"]).where(IS_ADD)

    with stream_job(changes, output) as job:
        partition_expr = hourly_bucket(layout_time(), "id")
        table = MergeTable(
            job.output / "readings",
            f"{READING_SCHEMA}, seq bigint",
            apply_latest_changes,
            partition_expr,
        )
        order_validator = ArrivalOrderValidator(job.state("highest_seq"))
        quarantine = TableSink(
            job.output / "quarantine",
            f"seq bigint, is_add boolean, {READING_SCHEMA}",
            changelog=True,
        )
        has_key = has_id() & F.col("ts").isNotNull()

        def process_batch(batch: MicroBatch) -> None:
            order_validator.check(
                batch, *batch.rows.agg(F.min("seq"), F.max("seq")).first()
            )
            batch.write(quarantine, batch.rows.where(~has_key))
            batch.write(table, batch.rows.where(has_key))

        job.on_batch("readings", job.rows.select("seq", IS_ADD, *FIELDS), process_batch)
    return table.read()


def average_with_withdrawals(changes: Feed, output: str) -> DataFrame:
    """Maintain each sensor's count and average temperature as readings are added and retracted.

    Temperatures are summed per digit as integers, so retractions of any magnitude leave no rounding error.
    """
    keys = ["id", "place"]
    temperature = F.col("temperature")
    with stream_job(changes, output) as job:
        schema = "id string, place bigint, cnt bigint, digits bigint"
        sums_table = MergeTable(
            job.output / "sums", schema, upsert_merge(keys), key_bucket("id")
        )
        positions = F.posexplode(
            F.coalesce(digit_positions(temperature), F.array(F.lit(0)))
        ).alias("nth", "place")
        net_count = F.sum(F.when(F.col("nth") == 0, message_sign()).otherwise(0)).alias(
            "cnt"
        )
        digit_sum = F.sum(
            message_sign() * extract_digit(temperature, F.col("place"))
        ).alias("digits")
        digit_sums_df = (
            job.rows.where(has_finite_temperature())
            .select("*", positions)
            .groupBy(*keys)
            .agg(net_count, digit_sum)
        )
        job.merge_into(sums_table, digit_sums_df, mode="update")
    totals_df = (
        sums_table.read()
        .groupBy("id")
        .agg(
            F.sum("cnt").alias("cnt"),
            aggregate_digit_sums("place", "digits").alias("total"),
        )
    )
    return totals_df.where("cnt > 0").selectExpr(
        "id", "cnt", "total / cnt AS avg_temperature"
    )


def top_two_with_withdrawals(changes: Feed, output: str) -> DataFrame:
    """Maintain each sensor's two highest temperatures as readings are added and retracted.

    Retractions can promote any value into the top two, so the state holds a net count per distinct value.
    Each batch re-ranks only the buckets that contain its sensors.
    """
    merge_counts = aggregate_merge(["id", "temperature"], copies=F.sum)
    with stream_job(changes, output) as job:
        ranks_table = PartitionedTable(
            job.output / "ranks",
            "id string, temperature double, rank int",
            key_bucket("id"),
        )
        counts_table = MergeTable(
            job.state("held"),
            "id string, temperature double, copies bigint",
            lambda existing_df, updates_df: merge_counts(existing_df, updates_df).where(
                F.col("copies") != 0
            ),
            key_bucket("id"),
        )

        def process_batch(batch: MicroBatch) -> None:
            buckets = counts_table.partitions_of(batch.rows)
            counts_table.write(batch.rows, batch.id, buckets)
            active_df = counts_table.read(batch.id + 1, buckets).where(
                F.col("copies") > 0
            )
            ranks_table.replace(
                top_k_values(active_df, ["id"], "temperature", 2, "copies"),
                batch.id,
                buckets,
            )

        rankable_df = job.rows.where(rankable_temperature().isNotNull())
        job.on_batch(
            "ranks",
            rankable_df.select("id", "temperature", message_sign().alias("copies")),
            process_batch,
        )
    return ranks_table.read()
