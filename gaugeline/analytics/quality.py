"""Data quality reports for feeds and topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.analytics.quantiles import approx_quantiles
from gaugeline.operators.lateness import with_prior_max_event_time
from gaugeline.operators.parsing import (
    ERROR,
    LINE_ERRORS,
    decode_messages,
    filter_valid_rows,
    parse_lines,
)
from gaugeline.operators.running import Count, with_running_aggregate
from gaugeline.operators.windows import tumble_end
from gaugeline.readings import READING_SCHEMA, has_event_time, has_finite_temperature

HOUR_SECONDS = 3600


def summarise_feed_quality(readings: DataFrame) -> DataFrame:
    """Count invalid timestamps, invalid temperatures, duplicates and out-of-order readings per sensor.

    Duplicates and out-of-order readings are detected in sorted slices, so no task holds a set of distinct readings.
    """
    readings = readings.select("seq", "id", "ts", "temperature")
    numbered_df = with_running_aggregate(
        readings, ["id", "ts", "temperature"], ["seq"], Count()
    )
    duplicate_counts_df = (
        numbered_df.where("n > 1").groupBy("id").agg(F.count("*").alias("repeats"))
    )
    event_time = F.timestamp_seconds(F.when(has_event_time(), F.col("ts")))
    stats_df = (
        with_prior_max_event_time(readings, ["id"])
        .groupBy("id")
        .agg(
            F.count("*").alias("readings"),
            (F.count("*") - F.count_if(has_event_time())).alias("bad_time"),
            (F.count("*") - F.count_if(has_finite_temperature())).alias(
                "bad_temperature"
            ),
            F.count_if(has_event_time() & (F.col("ts") < F.col("newest_before"))).alias(
                "out_of_order"
            ),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
    )
    metric_cols = (
        "readings",
        "bad_time",
        "bad_temperature",
        "repeats",
        "out_of_order",
        "first_time",
        "last_time",
    )
    combined_df = stats_df.withColumn("repeats", F.lit(0).cast("bigint")).unionByName(
        duplicate_counts_df, allowMissingColumns=True
    )
    return combined_df.groupBy("id").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def summarise_line_errors(lines: DataFrame) -> DataFrame:
    """Return each file's line count, its count per error type and the ``seq`` of its first invalid line."""
    error_counts = [
        F.count_if(F.col(ERROR) == error_type).alias(error_type)
        for error_type in LINE_ERRORS
    ]
    first_bad_seq = F.min(F.when(F.isnotnull(ERROR), F.col("seq"))).alias(
        "first_bad_seq"
    )
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(F.count("*").alias("lines"), *error_counts, first_bad_seq)
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range, refetched messages and offset gaps for each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. A set bit whose preceding bit is unset starts a
    run of consecutive offsets, and the gap count is the run count minus one. No partition is ever sorted or
    collected into a single task.
    """
    # The last offset in a bitmap also emits a carry, so that the next bitmap's first bit continues the run.
    offsets_df = messages.selectExpr(
        "partition_no",
        "offset_no",
        "explode(if((offset_no & 63) = 63, array(0, 1), array(0))) AS carry",
    )
    bitmaps_df = offsets_df.groupBy(
        "partition_no", F.expr("shiftright(offset_no, 6) + carry")
    ).agg(
        F.expr("bit_or(shiftleft(1L - carry, int(offset_no & 63))) AS bits"),
        F.max("carry").alias("carry"),
        F.count_if(F.col("carry") == 0).alias("fetched"),
        F.min("offset_no").alias("first"),
        F.max("offset_no").alias("last"),
    )
    distinct_count = F.sum(F.bit_count("bits"))
    return bitmaps_df.groupBy("partition_no").agg(
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        distinct_count.alias("messages"),
        (F.sum("fetched") - distinct_count).alias("refetched"),
        F.expr("sum(bit_count(bits & ~(shiftleft(bits, 1) | carry))) - 1 AS gaps"),
        (F.max("last") - F.min("first") - (distinct_count - 1)).alias("missing"),
    )


def estimate_delivery_delays(messages: DataFrame) -> DataFrame:
    """Estimate the p50 and p99 sensor-to-topic latency per UTC hour of arrival."""
    arrival_seconds = F.unix_seconds("appended_at")
    delays_df = (
        filter_valid_rows(decode_messages(messages, READING_SCHEMA))
        .where(has_event_time())
        .select(
            F.timestamp_seconds(
                tumble_end(arrival_seconds, HOUR_SECONDS) - HOUR_SECONDS
            ).alias("hour_start"),
            (F.unix_millis("appended_at") - 1000 * F.col("ts")).alias("delay"),
        )
    )
    return approx_quantiles(delays_df, ["hour_start"], "delay", p50_ms=0.5, p99_ms=0.99)
