"""Tests that approximate and processing-time results stay within their documented bounds."""

import bisect
import math
import random
import time
from collections import Counter, defaultdict

import pytest

from gaugeline.jobs.aggregates import find_busiest_sensors
from gaugeline.jobs.windows import estimate_active_sensors
from gaugeline.plans import relational, reports, stream_windows, streams, topics
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import READINGS, table_path
from gaugeline.sources.feeds import TableFeed, Until
from gaugeline.storage.locations import create_work_folder
from tests.compare import assert_rows, to_sorted_rows, run_duckdb
from tests.tables import START_TS, write_table


@pytest.fixture(scope="module")
def large_fleet(tmp_path_factory):
    """Write readings for more sensors than any sketch tracks exactly, with a few near the heavy-hitter threshold."""
    rng = random.Random(2)
    fixed_counts = {
        "sensor_1": 50_000,
        "": 900,
        "at_threshold": 750,
        "between": 680,
        "below": 599,
    }
    ids = [sensor_id for sensor_id, count in fixed_counts.items() for _ in range(count)]
    ids += [f"sensor_{rng.randrange(2, 10**6)}" for _ in range(150_000 - len(ids))]
    rng.shuffle(ids)
    rows = [
        (seq, sensor_id, START_TS + rng.randrange(5000), rng.expovariate(0.1), 1)
        for seq, sensor_id in enumerate(ids)
    ]
    tables_dir = tmp_path_factory.mktemp("fleet")
    for part in range(6):
        write_table(
            tables_dir / f"{READINGS}.parquet" / f"{part}.parquet",
            READINGS,
            rows[part::6],
        )
    return str(tables_dir)


@pytest.fixture(params=["large_fleet", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_values_by_key(tables_dir: str, sql_text: str) -> dict:
    values_by_key = defaultdict(list)
    for key, value in zip(*run_duckdb(tables_dir, sql_text).to_pydict().values()):
        values_by_key[key].append(value)
    return values_by_key


def assert_quantiles(
    estimates: list[tuple], values_by_key: dict, probabilities: list[float]
) -> None:
    assert {key: count for key, count, *_ in estimates} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for key, count, *quantiles in estimates:
        values = sorted(values_by_key[key])
        for estimate, probability in zip(quantiles, probabilities, strict=True):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.005 * count - 1
                <= probability * count
                <= max_rank + 0.005 * count + 1
            )


def test_temperature_quantiles(spark, tables):
    temperatures_by_sensor = get_values_by_key(
        tables,
        "SELECT id, temperature FROM sensor_readings WHERE isfinite(temperature)",
    )
    assert_quantiles(
        to_sorted_rows(reports.approx_temperature_quantiles(spark, tables)),
        temperatures_by_sensor,
        [0.5, 0.95, 0.99],
    )


@pytest.mark.parametrize("fixture", ["small_tables", "odd_tables", "empty_tables"])
def test_delay_quantiles(spark, request, fixture):
    tables_dir = request.getfixturevalue(fixture)
    sql_text = f"""
        SELECT epoch_ms(appended_at) // 3600000 * 3600, epoch_us(appended_at) // 1000 - 1000 * ts
        FROM {sql.MESSAGE_READINGS} WHERE {sql.HAS_TIME}
    """
    assert_quantiles(
        to_sorted_rows(topics.approx_delay_quantiles(spark, tables_dir)),
        get_values_by_key(tables_dir, sql_text),
        [0.5, 0.99],
    )


def test_active_sensors(spark, tables):
    ids_by_window = get_values_by_key(
        tables,
        f"SELECT unnest(range(ts // 900 * 900 + 3600, ts, -900)), id FROM {sql.TIMED_READINGS} WHERE id IS NOT NULL",
    )
    estimates = to_sorted_rows(stream_windows.approx_active_sensors(spark, tables))
    assert [
        (window_end, reading_count) for window_end, reading_count, _ in estimates
    ] == sorted((window_end, len(ids)) for window_end, ids in ids_by_window.items())
    for window_end, _, sensor_count in estimates:
        assert sensor_count == pytest.approx(
            len(set(ids_by_window[window_end])), rel=0.05
        )


def make_multi_batch_query(job, **options):
    """Return a query that runs ``job`` on the readings with two files per micro-batch."""

    def query(spark, tables_dir):
        feed = TableFeed(
            spark, table_path(tables_dir, READINGS), Until.ENDED, files_per_batch=2
        )
        return job(feed, create_work_folder(spark), **options)

    return query


@pytest.mark.parametrize(
    "query",
    [streams.approx_busiest_sensors, make_multi_batch_query(find_busiest_sensors)],
)
def test_busiest_sensors(spark, tables, query):
    exact_counts = Counter(
        dict(
            to_sorted_rows(
                run_duckdb(
                    tables, "SELECT id, count(id) FROM sensor_readings GROUP BY id"
                )
            )
        )
    )
    total = exact_counts.total()
    heavy_hitters = dict(to_sorted_rows(query(spark, tables)))
    assert {
        sensor_id for sensor_id, count in exact_counts.items() if count >= 0.005 * total
    } <= heavy_hitters.keys()
    for sensor_id, estimate in heavy_hitters.items():
        assert exact_counts[sensor_id] >= 0.004 * total
        assert abs(estimate - exact_counts[sensor_id]) <= math.ceil(0.001 * total)


def test_active_sensor_estimate_is_independent_of_batch_boundaries(spark, large_fleet):
    multi_batch_df = make_multi_batch_query(
        estimate_active_sensors, delay_seconds=10_000
    )(spark, large_fleet)
    assert_rows(
        multi_batch_df,
        to_sorted_rows(stream_windows.approx_active_sensors(spark, large_fleet)),
    )


@pytest.mark.parametrize(
    "query", [streams.processing_time_column, relational.processing_time]
)
def test_processing_time_is_between_run_start_and_end(spark, odd_tables, query):
    start_time = int(time.time())
    result = query(spark, odd_tables).toArrow()
    assert all(
        start_time <= pt <= time.time()
        for (pt,) in to_sorted_rows(result.select(["pt"]))
    )
    source_data = result.drop_columns("pt")
    assert_rows(
        source_data,
        to_sorted_rows(
            run_duckdb(
                odd_tables,
                f"SELECT {', '.join(source_data.column_names)} FROM sensor_readings",
            )
        ),
    )


def test_processing_time_windows_count_all_readings_regardless_of_event_time(
    spark, odd_tables
):
    start_time = time.time()
    windows_df = stream_windows.processing_time_windows(spark, odd_tables)
    assert all(
        end % 10 == 0 and start_time < end <= time.time() + 10
        for _, _, end in to_sorted_rows(windows_df)
    )
    expected = run_duckdb(
        odd_tables, "SELECT id, count(*) FROM sensor_readings GROUP BY id"
    )
    assert_rows(windows_df.groupBy("id").sum("cnt"), to_sorted_rows(expected))
