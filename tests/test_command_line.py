"""End-to-end CLI tests that run the jobs on a seven-line feed and check hand-computed results."""

import os
from pathlib import Path

import pytest

from gaugeline import cli
from gaugeline.plans.inputs import MESSAGES, READINGS
from tests.compare import assert_rows
from tests.tables import write_table

INPUT_LINES = [
    "sensor_1,1547718199,35.8",
    "sensor_6,1547718201,15.4",
    "sensor_7,1547718202,6.7",
    "sensor_10,1547718205,38.1",
    "sensor_1,1547718207,37.9",
    "sensor_1,1547718208,32.4",
    "sensor_1,1547718209,39",
]
SELECTED_LINES = ["sensor_1,32.4", "sensor_1,35.8", "sensor_1,37.9", "sensor_1,39.0"]
UNFILLED = "-1.7976931348623157E308"


@pytest.fixture
def run(root_session, tmp_path):
    """Return a CLI job runner. Seeds ``input`` with the sample feed, using CRLF and no trailing newline."""
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "feed.txt").write_bytes("\r\n".join(INPUT_LINES).encode())

    def run_job(job: str, *options: str, source: str = str(tmp_path / "input")) -> Path:
        cli.main(
            [job, "--input", source, "--output", str(tmp_path / "output"), *options]
        )
        return tmp_path / "output"

    return run_job


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for file in output_dir.rglob("part-*.txt")
        for line in file.read_text().splitlines()
    )


def read_output_fields(output_dir: Path, tag: str) -> list[list[str]]:
    lines = read_output_lines(output_dir)
    assert all(line.startswith(f"{tag}> ") for line in lines)
    return [line.removeprefix(f"{tag}> ").split(",") for line in lines]


def read_sensor_messages(sensor_id: str, output_dir: Path, tag: str) -> list[list[str]]:
    """Return one sensor's messages ordered by ``change_seq``, without the ``id`` and ``change_seq`` fields."""
    messages = sorted(
        (int(change_seq), fields)
        for id, change_seq, *fields in read_output_fields(output_dir, tag)
        if id == sensor_id
    )
    assert [change_seq for change_seq, _ in messages] == list(
        range(1, len(messages) + 1)
    )
    return [fields for _, fields in messages]


def test_filter_prints_one_sensor_from_a_single_file(run, tmp_path):
    output_dir = run(
        "filter-sensor",
        "--sensor-id",
        "sensor_1",
        source=str(tmp_path / "input" / "feed.txt"),
    )
    assert read_output_lines(output_dir / "temperatures") == SELECTED_LINES


def test_export_writes_csv(run):
    assert (
        read_output_lines(run("export-sensor", "--sensor-id", "sensor_1") / "export")
        == SELECTED_LINES
    )


def test_count_update_emits_retraction_then_insert(run):
    output_dir = run("filter-and-count", "--sensor-id", "sensor_1")
    assert read_output_lines(output_dir / "temperatures") == [
        f"simple result> {line}" for line in SELECTED_LINES
    ]
    counts = [
        " ".join(message)
        for message in read_sensor_messages(
            "sensor_1", output_dir / "counts", "agg result"
        )
    ]
    assert counts == [
        "true 1",
        "false 1",
        "true 2",
        "false 2",
        "true 3",
        "false 3",
        "true 4",
    ]
    assert len(read_output_lines(output_dir / "counts")) == 10


def test_open_windows_are_flushed_at_end_of_input(run):
    def read_window_counts(name: str, tag: str, sensor_id: str) -> dict[int, int]:
        return {
            int(end[-3:-1]): int(count)
            for id, count, end in read_output_fields(output_dir / name, tag)
            if id == sensor_id
        }

    output_dir = run("event-time-windows")
    assert read_output_lines(output_dir / "tumbling") == [
        "agg result> sensor_1,1,2019-01-17 09:43:20Z"
    ]
    assert len(read_output_lines(output_dir / "moving")) == 6

    run("event-time-windows", "--until", "ended")
    assert read_window_counts("tumbling", "agg result", "sensor_1") == {20: 1, 30: 3}
    assert read_window_counts("hopping", "agg sql", "sensor_1") == {
        22: 1,
        26: 1,
        30: 3,
        34: 3,
        38: 2,
    }
    assert read_window_counts("hopping", "agg sql", "sensor_7") == {26: 1, 30: 1}
    assert [
        len(read_output_lines(output_dir / name))
        for name in ("tumbling", "hopping", "moving", "moving_sql")
    ] == [5, 13, 7, 7]
    for name, tag in [("moving", "over result"), ("moving_sql", "over sql")]:
        frame_stats = [
            (int(f[-2]), round(float(f[-1]), 6))
            for f in read_output_fields(output_dir / name, tag)
            if f[1] == "sensor_1"
        ]
        assert frame_stats == [(1, 35.8), (2, 36.85), (3, 35.366667), (3, 36.433333)]


def test_hash_matches_between_expression_and_sql(run):
    output_dir = run("hash-ids")
    expected = {
        "sensor_1": 1552401513,
        "sensor_6": 1552401520,
        "sensor_7": 1552401521,
        "sensor_10": 579159025,
    }
    assert {
        id: int(hash_code)
        for _, id, _, hash_code in read_output_fields(
            output_dir / "by_expression", "table"
        )
    } == expected
    assert read_output_fields(output_dir / "by_sql", "sql") == read_output_fields(
        output_dir / "by_expression", "table"
    )


def test_split_matches_between_expression_and_sql(run):
    output_dir = run("split-ids")
    words = read_output_fields(output_dir / "by_expression", "result")
    assert [fields[2:] for fields in words if fields[0] == "sensor_10"] == [
        ["10", "2"],
        ["sensor", "6"],
    ]
    assert len(words) == 14
    assert read_output_fields(output_dir / "by_sql", "sql result") == words


def test_running_average_resumes_with_new_files(run, tmp_path):
    run("running-average")
    for age, (name, text) in enumerate(
        [("a.txt", "sensor_1,1,1.0\n"), ("b.txt", "other,1,1\nsensor_1,1,4.9\n")]
    ):
        (tmp_path / "input" / name).write_text(text)
        os.utime(tmp_path / "input" / name, (0, 1_000_000 - age))
    messages = read_sensor_messages(
        "sensor_1", run("running-average") / "averages", "avg result"
    )
    inserts = [(int(seq), round(float(mean), 6)) for seq, _, mean in messages[::2]]
    assert inserts == [
        (1, 35.8),
        (5, 36.85),
        (6, 35.366667),
        (7, 36.275),
        (9, 30.0),
        (10, 25.166667),
    ]
    assert [mean for _, _, mean in messages[1::2]] == [
        mean for _, _, mean in messages[:-1:2]
    ]


def test_list_superseded_excludes_state_needed_by_idle_sensors(run, tmp_path, capsys):
    for run_index in range(4):
        output_dir = run("running-top-two")
        (tmp_path / "input" / f"more-{run_index}.txt").write_text("sensor_1,1,1\n")
    cli.main(["list-superseded", "--output", str(output_dir)])
    superseded_paths = (
        capsys.readouterr().out.replace(f"{output_dir}/_state/", "").split()
    )
    value_state_paths = [
        f"{name}/version={version}"
        for name in ("lines_read", "top_two/highest_seq")
        for version in (0, 1)
    ]
    assert sorted(superseded_paths) == [*value_state_paths, "top_two/version=1"]


def test_running_top_two_pads_and_reemits_both_ranks(run):
    output_dir = run("running-top-two") / "top_two"
    assert read_sensor_messages("sensor_6", output_dir, "result") == [
        ["2", "true", "15.4", "1"],
        ["2", "true", UNFILLED, "2"],
    ]
    assert [
        " ".join(message[1:])
        for message in read_sensor_messages("sensor_1", output_dir, "result")[-4:]
    ] == [
        "false 37.9 1",
        "false 35.8 2",
        "true 39.0 1",
        "true 37.9 2",
    ]
    assert len(read_output_lines(output_dir)) == 20


def test_malformed_lines_are_quarantined(run, spark, tmp_path):
    # Synthetic line with a malformed timestamp.
    (tmp_path / "input" / "more.txt").write_text("sensor_2,soon,20\n")
    output_dir = run("filter-sensor", "--sensor-id", "sensor_1")
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).drop("batch")
    assert_rows(quarantine_df, [(8, "more.txt", "sensor_2,soon,20", "bad_timestamp")])


@pytest.mark.parametrize(
    "job",
    [
        ["filter-sensor", "--sensor-id", "x"],
        ["filter-and-count", "--sensor-id", "x"],
        ["event-time-windows"],
    ],
)
def test_strict_mode_fails_on_malformed_line_without_writing_output(run, tmp_path, job):
    # Synthetic line with a malformed timestamp.
    (tmp_path / "input" / "more.txt").write_text("sensor_2,soon,20\n")
    with pytest.raises(Exception, match="bad input .*sensor_2,soon,20"):
        run(*job, "--strict", "--until", "ended")
    assert read_output_lines(tmp_path / "output") == []


def test_topic_filter_starts_at_the_given_offset(run, spark, tmp_path):
    messages = [
        (100 + n, 0, 0, None, line.encode()) for n, line in enumerate(INPUT_LINES)
    ]
    topic_path = write_table(tmp_path / "topic.parquet", MESSAGES, messages)
    run(
        "filter-topic",
        "--sensor-id",
        "sensor_1",
        "--start",
        '{"0": 105}',
        "--target",
        str(tmp_path / "hot"),
        source=topic_path,
    )
    published_df = spark.read.parquet(str(tmp_path / "hot")).select(
        "topic", "key", "value"
    )
    assert_rows(
        published_df, [("hot", None, b"sensor_1,32.4"), ("hot", None, b"sensor_1,39.0")]
    )


def test_insert_query_writes_csv_from_text_input_and_resumes(run, tmp_path):
    options = (
        "--sql",
        "SELECT id, temperature FROM readings WHERE id = 'sensor_1'",
        "--columns",
        "a string, b double",
    )
    assert read_output_lines(run("insert-query", *options) / "result") == SELECTED_LINES
    (tmp_path / "input" / "more.txt").write_text("sensor_1,5,40\n")
    assert read_output_lines(run("insert-query", *options) / "result") == [
        *SELECTED_LINES,
        "sensor_1,40.0",
    ]
    assert [
        query_dir.name for query_dir in (tmp_path / "output" / "_progress").iterdir()
    ] == ["lines"]


def test_compare_feeds_joins_topic_with_text_files(run, spark, tmp_path):
    topic_path = write_table(
        tmp_path / "topic.parquet",
        MESSAGES,
        [(9, 0, 0, None, b"sensor_1,1547718208,33.4")],
    )
    output_dir = run(
        "compare-feeds",
        "--lines",
        str(tmp_path / "input"),
        "--until",
        "ended",
        source=topic_path,
    )
    assert_rows(
        spark.read.parquet(str(output_dir / "comparisons")).select(
            "line_seq", "difference"
        ),
        [(6, 1.0)],
    )


def test_alert_job_uses_learned_limits(run, spark, tmp_path):
    history_path = write_table(
        tmp_path / "history.parquet",
        READINGS,
        [(n, "a", n, float(n), 1) for n in range(1, 11)],
    )
    new_readings_path = write_table(
        tmp_path / "fresh.parquet",
        READINGS,
        [(20, "a", 20, 5.0, 2), (21, "a", 21, 9.5, 3)],
    )
    output_dir = run(
        "learn-limits",
        "--tail-percent",
        "10",
        "--least-readings",
        "5",
        source=history_path,
    )
    run(
        "alert-outside-limits",
        "--limits",
        str(output_dir / "limits"),
        "--by-delivery",
        source=new_readings_path,
    )
    assert_rows(
        spark.read.parquet(str(output_dir / "alerts")).drop("batch"),
        [(21, "a", 9.5, 1.0, 9.0)],
    )


def test_query_result_is_saved_as_parquet(spark, tmp_path):
    write_table(
        tmp_path / f"{READINGS}.parquet",
        READINGS,
        [(1, "a", 1, 2.0, 1), (2, "a", 1, 4.0, 1)],
    )
    cli.main(
        [
            "query",
            "avg_temperature",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [("a", 3.0)])


def test_every_job_has_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0
        assert "--output" in capsys.readouterr().out
