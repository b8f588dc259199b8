"""Tests for emission timing and side outputs of streaming jobs."""

import itertools
import os
import shutil
import threading
import time

import pytest
from pyspark.sql import functions as F

from gaugeline.jobs import (
    aggregates,
    alerts,
    changes,
    joins,
    loads,
    replays,
    topics,
    windows,
)
from gaugeline.jobs.intake import on_line_readings
from gaugeline.plans.inputs import CHANGES, FILES, MESSAGES, READINGS, SCHEMAS
from gaugeline.readings import READING_SCHEMA
from gaugeline.sinks.topics import KafkaSink, create_topic_sink
from gaugeline.sources.feeds import DeliveryFeed, TableFeed, TextFeed, Until
from gaugeline.sources.files import register_table
from gaugeline.sources.topics import MESSAGE_SCHEMA, message_columns, create_topic_feed
from gaugeline.storage.tables import as_struct
from gaugeline.streaming.job import stream_job
from tests.compare import assert_rows
from tests.tables import write_table


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that adds a Parquet file to the input directory and returns a feed over that directory."""

    def add_file(
        table_name: str, rows: list[tuple], until: Until = Until.CAUGHT_UP
    ) -> TableFeed:
        write_table(tmp_path / "new.parquet", table_name, rows)
        (tmp_path / "input").mkdir(exist_ok=True)
        (tmp_path / "new.parquet").rename(
            tmp_path / "input" / f"{time.monotonic_ns()}.parquet"
        )
        return TableFeed(spark, str(tmp_path / "input"), until)

    return add_file


def create_delivery_feed(
    spark, *batches: list[int], until: Until = Until.ENDED
) -> DeliveryFeed:
    """Create a single-sensor feed from one list of timestamps per delivery, with ``seq`` equal to ``ts``."""
    rows = [
        (ts, "a", ts, 20.0, delivery_no)
        for delivery_no, batch in enumerate(batches, 1)
        for ts in batch
    ]
    return DeliveryFeed(spark.createDataFrame(rows, SCHEMAS[READINGS]), until)


def stored(spark, output: str, table_name: str):
    return spark.read.parquet(f"{output}/{table_name}", recursiveFileLookup=True)


def make_message(partition: int, offset: int, payload: bytes = b"a,1,2") -> tuple:
    return offset, partition, 0, None, payload


def test_reading_behind_watermark_is_counted_while_window_is_open(spark, output):
    counts_df = windows.count_windows(
        create_delivery_feed(spark, [199, 209], [201, 198, 211], [205]), output
    )
    assert_rows(counts_df, [("a", 1, 200, 1), ("a", 2, 210, 2), ("a", 1, 220, None)])


def test_restart_before_no_data_batch_does_not_delay_window_emission(
    spark, tmp_path, output
):
    windows.count_windows(
        create_delivery_feed(spark, [199, 209], until=Until.CAUGHT_UP), output
    )
    # Roll back the second micro-batch, the no-data batch that emitted the closed window.
    shutil.rmtree(f"{output}/counts/batch=1")
    for log_dir in ("offsets", "commits"):
        for file_name in ("1", ".1.crc"):
            (
                tmp_path / "output" / "_progress" / "counts" / log_dir / file_name
            ).unlink()
    counts_df = windows.count_windows(
        create_delivery_feed(spark, [199, 209], [198]), output
    )
    assert_rows(counts_df, [("a", 1, 200, 1), ("a", 1, 210, None)])


def test_windows_close_with_no_data_batches_disabled_and_session_conf_is_preserved(
    spark, arrive, output
):
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    original_conf = spark.conf.getAll
    assert_rows(
        windows.count_windows(arrive(READINGS, [(1, "a", 5)], Until.ENDED), output),
        [("a", 1, 10, None)],
    )
    assert spark.conf.getAll == original_conf


def test_files_in_separate_batches_use_current_watermark(
    spark, arrive, tmp_path, output
):
    for ts in (211, 205, 215):
        arrive(READINGS, [(ts, "a", ts)])
    for index, path in enumerate(sorted((tmp_path / "input").iterdir())):
        os.utime(path, (0, 1_000_000 + index))
    feed = TableFeed(spark, str(tmp_path / "input"), Until.ENDED, files_per_batch=1)
    assert_rows(windows.count_windows(feed, output), [("a", 2, 220, None)])


def test_externally_stopped_replay_emits_no_further_deliveries(spark, output):
    class InterruptedDeliveryFeed(DeliveryFeed):
        def arrivals(self):
            for _ in super().arrivals():
                yield
                for query in spark.streams.active:
                    query.stop()

    readings_df = spark.createDataFrame(
        [(n, "a", n, 1.0, n) for n in (1, 2, 3)], SCHEMAS[READINGS]
    )
    with pytest.raises(InterruptedError):
        aggregates.count_distribution(InterruptedDeliveryFeed(readings_df), output)
    assert_rows(
        aggregates.count_distribution(DeliveryFeed(readings_df), output),
        [(n, n, 1) for n in (1, 2, 3)],
    )


def test_csv_files_can_be_registered_as_streaming_table(spark, tmp_path, output):
    (tmp_path / "readings.csv").write_text('"a,b",1,Infinity\n')
    register_table(
        spark, "live", str(tmp_path / "readings.csv"), READING_SCHEMA, streaming=True
    )
    writer = spark.sql("SELECT id, temperature FROM live").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        output, "parquet", checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_rows(spark.read.parquet(output), [("a,b", float("inf"))])


def test_state_is_preserved_when_replayed_batch_has_nothing_to_write(
    arrive, tmp_path, output
):
    aggregates.count_per_sensor(arrive(READINGS, [(1, "a")]), output)
    for file_name in ("0", ".0.crc"):
        (tmp_path / "output" / "_progress" / "counts" / "commits" / file_name).unlink()
    assert_rows(
        aggregates.count_per_sensor(arrive(READINGS, [(2, "a")]), output), [("a", 2)]
    )


def test_rerun_after_end_of_input_is_idempotent_and_rejects_new_rows(arrive, output):
    feed = arrive(READINGS, [(1, "a", 5, 1.0, 1)], Until.ENDED)
    for _ in range(2):
        assert_rows(windows.count_windows(feed, output), [("a", 1, 10, None)])
    with pytest.raises(Exception, match="has ended"):
        windows.count_windows(arrive(READINGS, [(2, "a", 50, 1.0, 1)]), output)


def test_late_and_on_time_readings_are_both_written(spark, output):
    late_df = windows.split_late_readings(
        create_delivery_feed(spark, [215], [209, 210, 0]), output
    )
    assert_rows(late_df.select("ts", "seconds_late"), [(209, 4)])
    assert_rows(stored(spark, output, "on_time").select("ts"), [(215,), (210,)])


def test_inactivity_alert_is_emitted_before_sensor_resumes(spark, arrive, output):
    def process_readings(*readings):
        feed = arrive(READINGS, [(ts, sensor_id, ts) for sensor_id, ts in readings])
        return alerts.alert_on_silence(feed, output)

    assert_rows(process_readings(("quiet", 100), ("steady", 110), ("steady", 150)), [])
    assert_rows(process_readings(("steady", 200)), [("quiet", 100, None, 2, None)])
    assert_rows(process_readings(("steady", 220)), [("quiet", 100, None, 2, None)])
    assert_rows(
        process_readings(("quiet", 230), ("steady", 240)), [("quiet", 100, 230, 2, 4)]
    )
    assert stored(spark, output, "alerts").count() == 2


def test_warm_start_reads_history_once(spark, arrive, output):
    history_df = spark.createDataFrame(
        [(1, "a", 1, 10.0, 1), (2, "a", 1, 20.0, 1)], SCHEMAS[READINGS]
    )
    aggregates.continue_average(
        create_delivery_feed(spark, [3], [4], until=Until.CAUGHT_UP),
        output,
        history=history_df,
    )
    unreadable_df = history_df.where(
        F.raise_error("history was read again").cast("boolean")
    )
    averages_df = aggregates.continue_average(
        create_delivery_feed(spark, [3], [4], [5]), output, history=unreadable_df
    )
    assert_rows(
        averages_df, [(3, "a", 3, 50 / 3), (4, "a", 4, 17.5), (5, "a", 5, 18.0)]
    )


def test_line_numbering_is_ordered_across_partitions_and_stable_after_cache_eviction(
    spark, tmp_path, output
):
    def collect_twice(batch, readings_df):
        results.append(sorted(readings_df.select("seq", "ts").collect()))
        spark.catalog.clearCache()
        results.append(sorted(readings_df.select("seq", "ts").collect()))

    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    (tmp_path / "feed.txt").write_text("".join(f"a,{n},1\n" for n in range(1, 3001)))
    results = []
    with stream_job(TextFeed(spark, str(tmp_path / "feed.txt")), output) as job:
        on_line_readings(job, collect_twice, strict=True)
    assert results == [[(n, n) for n in range(1, 3001)]] * 2


def test_files_are_loaded_atomically_and_exactly_once(spark, arrive, output):
    # The last line of the second file is deliberately truncated.
    uploads = [(1, "good.txt", "a,1,2\r\na,2,3"), (2, "cut.txt", "b,1,2\nb,2")]
    loads.load_files(arrive(FILES, uploads), output)
    report_df = loads.load_files(arrive(FILES, uploads), output)
    assert_rows(report_df, [(1, 2, 0, None, True, 2), (2, 2, 1, 2, False, 0)])
    assert_rows(
        stored(spark, output, "readings"), [(1, 1, "a", 1, 2.0), (1, 2, "a", 2, 3.0)]
    )
    assert_rows(stored(spark, output, "quarantine"), [(*uploads[1], 2)])


def test_merge_files_is_idempotent(spark, output):
    history_df = spark.createDataFrame(
        [(1, "a", 1, 1.0, 1), (2, "a", 2, None, 1), (3, "a", 10**6, 7.0, 1)],
        SCHEMAS[READINGS],
    )
    # Synthetic log with one malformed line.
    files_df = spark.createDataFrame(
        [(1, "log.txt", "a,1,1\na,2,5\na,3,6\noops")], SCHEMAS[FILES]
    )
    expected = [
        ("a", 1, 1.0, "unchanged"),
        ("a", 2, 5.0, "updated"),
        ("a", 3, 6.0, "inserted"),
        ("a", 10**6, 7.0, "unchanged"),
    ]
    assert_rows(loads.merge_files(files_df, output, history=history_df), expected)
    assert_rows(
        stored(spark, output, "quarantine"),
        [(1, "log.txt", 4, "oops", "too_few_fields")],
    )
    assert_rows(
        loads.merge_files(files_df, output, history=history_df),
        [(*row[:3], "unchanged") for row in expected],
    )


def test_validated_changelog_has_no_orphan_retractions(spark, output):
    changelog_df = spark.createDataFrame(
        [(n, n in (1, 4), "a", 1, 2.0) for n in range(5)], SCHEMAS[CHANGES]
    )
    assert_rows(changes.validate_log(changelog_df, output).select("seq"), [(0,), (3,)])
    valid_df = stored(spark, output, "sound_log")
    assert_rows(valid_df.select("seq"), [(1,), (2,), (4,)])
    assert changes.validate_log(valid_df, f"{output}/again").isEmpty()


def test_changes_with_null_keys_are_quarantined(spark, arrive, output):
    changelog = [
        (1, True, "a", 1, 2.0),
        (2, False, "a", None, 2.0),
        (3, True, None, 1, 2.0),
    ]
    assert_rows(
        changes.apply_log(arrive(CHANGES, changelog), output), [("a", 1, 2.0, 1)]
    )
    assert_rows(stored(spark, output, "quarantine"), changelog[1:])


def test_relay_from_latest_skips_backlog_and_discovers_new_partitions(
    spark, arrive, tmp_path, output
):
    def run_relay():
        return topics.relay_topic(
            create_topic_feed(spark, str(tmp_path / "input"), "latest"),
            output,
            sensor_id="a",
        )

    arrive(MESSAGES, [make_message(0, 7), make_message(0, 8)])
    assert run_relay().isEmpty()
    # The last message deliberately contains invalid UTF-8.
    arrive(
        MESSAGES, [make_message(0, 9), make_message(1, 0), make_message(1, 1, b"\xff")]
    )
    assert_rows(
        run_relay().select("payload", "partition_no", "offset_no"),
        [("a,2.0", 0, 9), ("a,2.0", 1, 0)],
    )
    assert_rows(stored(spark, output, "quarantine"), [(1, 1, b"\xff", "bad_encoding")])


def test_relay_runs_until_stopped(spark, arrive, tmp_path, output):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "output" / "_progress" / "messages" / "commits" / str(batch_id)
        ).exists():
            assert relay_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    arrive(MESSAGES, [make_message(0, 1)])
    feed = create_topic_feed(spark, str(tmp_path / "input"), until=Until.STOPPED)
    relay_thread = threading.Thread(
        target=topics.relay_topic,
        args=(feed, output),
        kwargs={"sensor_id": "a"},
        daemon=True,
    )
    relay_thread.start()
    try:
        wait_for_batch(0)
        arrive(MESSAGES, [make_message(0, 2)])
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        relay_thread.join(60)
    assert not relay_thread.is_alive()
    assert stored(spark, output, "filter_sensor").count() == 2


def test_starting_offsets_must_cover_all_partitions_as_in_kafka(
    spark, arrive, tmp_path, output
):
    def run_relay(offsets):
        return topics.relay_topic(
            create_topic_feed(spark, str(tmp_path / "input"), offsets),
            output,
            sensor_id="a",
        )

    arrive(
        MESSAGES,
        [
            make_message(partition, offset)
            for partition in range(3)
            for offset in (5, 6)
        ],
    )
    with pytest.raises(ValueError, match=r"lack \[1, 2\]"):
        run_relay({0: 6})
    assert_rows(
        run_relay({0: 6, 1: -2, 2: -1}).select("partition_no", "offset_no"),
        [(0, 6), (1, 5), (1, 6)],
    )


def test_processing_time_window_closes_without_new_input(
    spark, arrive, tmp_path, output
):
    def collect_emitted_rows() -> list:
        has_output = any((tmp_path / "output" / "counts").glob("batch=*"))
        return (
            stored(spark, output, "counts").select("id", "cnt").collect()
            if has_output
            else []
        )

    feed = arrive(READINGS, [(1, None)], Until.STOPPED)
    job_thread = threading.Thread(
        target=lambda: windows.count_by_wall_clock(feed, output, window_seconds=2),
        daemon=True,
    )
    job_thread.start()
    try:
        for expected in ([(None, 1)], [(None, 1), ("a", 1)]):
            deadline = time.monotonic() + 120
            while len(collect_emitted_rows()) < len(expected):
                assert job_thread.is_alive() and time.monotonic() < deadline
                time.sleep(0.5)
            assert_rows(stored(spark, output, "counts").select("id", "cnt"), expected)
            arrive(READINGS, [(2, "a")])
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join(60)


@pytest.mark.parametrize(
    "job, name, rows",
    [
        (changes.apply_log, CHANGES, [(2, False, "a", 1, 2.0), (1, True, "a", 1, 2.0)]),
        (aggregates.log_count_changes, READINGS, [(2, "a", 1, 2.0), (1, "a", 1, 2.0)]),
        (
            aggregates.smooth_temperatures,
            READINGS,
            [(2, "a", 1, 2.0), (2, "b", 1, 2.0)],
        ),
        (alerts.alert_on_jumps, READINGS, [(2, "a", 1, 2.0), (1, "a", 1, 50.0)]),
    ],
)
def test_batch_with_non_increasing_seq_is_rejected(arrive, output, job, name, rows):
    job(arrive(name, rows[:1]), output)
    with pytest.raises(Exception, match=r"goes back to seq \d after seq 2"):
        job(arrive(name, rows[1:]), output)


def test_retracted_temperature_does_not_affect_average_in_any_order(arrive, output):
    cases = [
        (retained_value, events)
        for retained_value in (2e6, 0.0005, 5e-324, -1.7e308)
        for events in itertools.permutations(
            [(True, retained_value), (True, 3.4e38), (False, 3.4e38)]
        )
    ]
    for step in range(3):
        rows = [
            (100 * step + n, events[step][0], str(n), 1, events[step][1])
            for n, (_, events) in enumerate(cases)
        ]
        averages_df = changes.average_with_withdrawals(arrive(CHANGES, rows), output)
    assert set(averages_df.collect()) == {
        (str(n), 1, retained_value) for n, (retained_value, _) in enumerate(cases)
    }


def test_replay_late_readings_is_idempotent(spark, output):
    late_df = replays.publish_window_counts(
        create_delivery_feed(spark, [205, 215], [209, 199], until=Until.CAUGHT_UP),
        output,
    )
    for _ in range(2):
        assert_rows(
            replays.replay_late_readings(late_df, output),
            [("a", 200, None, 1, 1), ("a", 210, 1, 1, 2)],
        )
    late_df = replays.publish_window_counts(
        create_delivery_feed(spark, [205, 215], [209, 199], [200, 210]), output
    )
    expected = [("a", 200, None, 1, 1), ("a", 210, 1, 2, 3), ("a", 220, 2, 0, 2)]
    assert_rows(replays.replay_late_readings(late_df, output), expected)


def test_windows_republished_after_crash_are_counted_once(arrive, tmp_path, output):
    replays.publish_window_counts(
        arrive(READINGS, [(1, "a", 205), (2, "a", 215)]), output
    )
    for file_name in ("0", ".0.crc"):
        (tmp_path / "output" / "_progress" / "counts" / "commits" / file_name).unlink()
    late_df = replays.publish_window_counts(
        arrive(READINGS, [(3, "a", 209)], Until.ENDED), output
    )
    assert_rows(
        replays.replay_late_readings(late_df, output),
        [("a", 210, 1, 1, 2), ("a", 220, 1, 0, 1)],
    )


def test_join_buffers_messages_for_slower_feed_and_evicts_old_lines(
    spark, arrive, tmp_path, output
):
    def run_comparison(
        payloads: dict[int, bytes], text: str, until: Until = Until.CAUGHT_UP
    ):
        (tmp_path / "lines").mkdir(exist_ok=True)
        (tmp_path / "lines" / f"{time.monotonic_ns()}.txt").write_text(text)
        message_feed = arrive(
            MESSAGES, [make_message(0, *entry) for entry in payloads.items()], until
        )
        comparison_df = joins.compare_feeds(
            message_feed, output, lines=TextFeed(spark, str(tmp_path / "lines"), until)
        )
        return comparison_df.select("offset_no", "line_seq", "difference")

    # One message and one line are deliberately malformed.
    assert_rows(
        run_comparison({1: b"a,100,5", 2: b"a,110,7", 3: b"?"}, "b,50,0\na,99,1\n?\n"),
        [],
    )
    assert_rows(
        run_comparison({2: b"a,110,7", 4: b"a,111,9"}, "a,100,2\na,100,3\nc,105,0\n"),
        [(1, 5, 2.0)],
    )
    assert_rows(
        stored(spark, output, "_state/partners/version=1").select("id"), [("a",)]
    )
    assert_rows(
        run_comparison({}, "", Until.ENDED), [(1, 5, 2.0), (2, 5, 4.0), (4, None, None)]
    )
    assert [
        stored(spark, output, f"{name}/quarantine").count()
        for name in ("messages", "lines")
    ] == [1, 1]


def test_export_quarantines_readings_containing_line_breaks(spark, output):
    rows = [
        (1, "a,b", 1, 2.0, 1),
        (2, "two\nlines", 1, 2.0, 1),
        (3, "cr\r", None, None, 1),
    ]
    assert_rows(
        loads.export_readings(spark.createDataFrame(rows, SCHEMAS[READINGS]), output),
        [("a,b", 1, 2.0)],
    )
    assert_rows(stored(spark, output, "set_aside"), rows[1:])


def test_kafka_urls_are_parsed_into_connector_options(spark):
    assert create_topic_feed(
        spark, "kafka://one:9092,two:9092/sensor", {0: 7, 1: 9}
    ).options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "sensor",
        "startingOffsets": '{"sensor": {"0": 7, "1": 9}}',
    }
    sink = create_topic_sink(
        spark, "kafka://one:9092/hot?kafka.acks=all", "id string, temp double"
    )
    assert isinstance(sink, KafkaSink)
    assert sink.options == {"kafka.bootstrap.servers": "one:9092", "kafka.acks": "all"}
    assert not create_topic_feed(
        spark, "kafka://one:9092/sensor?maxOffsetsPerTrigger=10"
    ).all_at_once
    assert_rows(sink.encode(spark.sql("SELECT 'a', 2D")), [("hot", None, b"a,2.0", [])])
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        create_topic_feed(spark, "kafka://one:9092")


def test_kafka_columns_match_stored_topic_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert spark.createDataFrame([], kafka_schema).select(
        *message_columns()
    ).schema == as_struct(MESSAGE_SCHEMA)
