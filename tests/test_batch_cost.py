"""Micro-batch write volume scales with the input batch size, not with the amount of stored data."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugeline.functions.accumulators import Mean
from gaugeline.jobs import aggregates, changes, routing, user_sql, windows
from gaugeline.operators.folds import Fold
from gaugeline.plans.inputs import CHANGES, READINGS
from gaugeline.sources.feeds import TableFeed
from gaugeline.streaming.folds import maintain_aggregate_table
from gaugeline.streaming.job import stream_job
from tests.tables import START_TS, write_table

SENSOR_COUNT = 5000
AVERAGES_SQL = "SELECT id, avg(temperature) FROM readings GROUP BY id"
JOBS = {
    "rollups": (windows.maintain_rollups, READINGS),
    "corrections": (windows.correct_window_counts, READINGS),
    "moving averages": (windows.moving_averages, READINGS),
    "smoothing": (aggregates.smooth_temperatures, READINGS),
    "hottest": (aggregates.hottest_readings, READINGS),
    "counts": (aggregates.count_per_sensor, READINGS),
    "count changes": (aggregates.log_count_changes, READINGS),
    "resent": (routing.drop_resent, READINGS),
    "keyed query": (partial(user_sql.run_query, sql=AVERAGES_SQL), READINGS),
    "upserts": (changes.apply_log, CHANGES),
    "top two": (changes.top_two_with_withdrawals, CHANGES),
    "average": (changes.average_with_withdrawals, CHANGES),
}


def append_to_feed(
    spark, input_dir: Path, table_name: str, seq_range: range
) -> TableFeed:
    change_flag = (True,) if table_name == CHANGES else ()
    rows = [
        (n, *change_flag, f"sensor_{n % SENSOR_COUNT}", START_TS + n // 30, float(n))
        for n in seq_range
    ]
    write_table(input_dir / f"{seq_range.start}.parquet", table_name, rows)
    return TableFeed(spark, str(input_dir))


def count_rows_by_file(output_dir: Path) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows
        for file in output_dir.rglob("part-*.parquet")
    }


@pytest.fixture(scope="module")
def outcomes(run_ahead, new_session, tmp_path_factory):
    root = tmp_path_factory.mktemp("cost")

    def check_write_amplification(name: str) -> None:
        (job, table_name), spark, job_dir = (
            JOBS[name],
            new_session(),
            root / name.replace(" ", "_"),
        )
        job(
            append_to_feed(
                spark, job_dir / "input", table_name, range(3 * SENSOR_COUNT)
            ),
            str(job_dir / "output"),
        )
        initial_counts = count_rows_by_file(job_dir / "output")
        job(
            append_to_feed(
                spark,
                job_dir / "input",
                table_name,
                range(3 * SENSOR_COUNT, 3 * SENSOR_COUNT + 1),
            ),
            str(job_dir / "output"),
        )
        rows_written = sum(
            count
            for file, count in count_rows_by_file(job_dir / "output").items()
            if file not in initial_counts
        )
        assert 0 < rows_written < 0.05 * sum(initial_counts.values())

    return run_ahead(test_one_more_row_rewrites_little, check_write_amplification)


@pytest.mark.parametrize("name", JOBS)
def test_one_more_row_rewrites_little(request, outcomes, name):
    outcomes[request.node.name].result()


def test_state_of_unchanged_keys_is_not_deserialized(spark, tmp_path):
    initial_load_marker = tmp_path / "alarm"

    def deserialize_state(count: int, total: float) -> tuple:
        assert (
            not initial_load_marker.exists() or total % SENSOR_COUNT == 0
        ), "an untouched state was unpickled"
        return count, total

    class InstrumentedState(tuple):
        def __reduce__(self):
            return deserialize_state, tuple(self)

    class InstrumentedMean(Mean):
        def merge(self, earlier, later):
            return InstrumentedState(Mean.merge(self, earlier, later))

    for seq_range in (range(SENSOR_COUNT), range(SENSOR_COUNT, SENSOR_COUNT + 1)):
        with stream_job(
            append_to_feed(spark, tmp_path / "input", READINGS, seq_range),
            str(tmp_path / "output"),
        ) as job:
            means = maintain_aggregate_table(
                job, "means", job.rows, Fold(InstrumentedMean(), "temperature")
            )
        initial_load_marker.touch()
    assert dict(means.read().collect()) == {
        f"sensor_{n}": n or SENSOR_COUNT / 2 for n in range(SENSOR_COUNT)
    }
