"""Tests that validate models against NumPy reference implementations and held-out readings."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from gaugeline.analytics.grouping import cluster_sensors
from gaugeline.analytics.outliers import sigma_clipped_averages
from gaugeline.jobs import alerts
from gaugeline.plans import models
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import READINGS, table
from gaugeline.sources.feeds import TableFeed
from tests.compare import assert_rows, to_sorted_rows, run_duckdb
from tests.tables import write_table


@pytest.fixture(params=["small_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def k_means(points: dict[str, float], max_iterations: int) -> list[tuple]:
    sorted_points = sorted(points.values())
    centroids = (
        [
            sorted_points[math.ceil((2 * j - 1) * len(sorted_points) / 10) - 1]
            for j in range(1, 6)
        ]
        if points
        else []
    )
    assignments = {}
    for _ in range(max_iterations):
        previous_assignments, assignments = assignments, {}
        for sensor_id, point in points.items():
            min_distance = min(abs(point - centroid) for centroid in centroids)
            assignments[sensor_id] = next(
                j
                for j, centroid in enumerate(centroids)
                if abs(point - centroid) <= min_distance + 1e-9
            )
        for j in set(assignments.values()):
            centroids[j] = statistics.fmean(
                points[sensor_id]
                for sensor_id in assignments
                if assignments[sensor_id] == j
            )
        if assignments == previous_assignments:
            break
    return [
        (sensor_id, points[sensor_id], j + 1, centroids[j])
        for sensor_id, j in assignments.items()
    ]


def get_sensor_means(tables_dir: str) -> dict[str, float]:
    return dict(
        to_sorted_rows(
            run_duckdb(
                tables_dir,
                f"SELECT id, avg(temperature) FROM {sql.MEASUREMENTS} GROUP BY id",
            )
        )
    )


def test_clusters_match_reference_k_means(new_session, tables):
    assert_rows(
        models.sensor_temperature_groups(new_session(slice_rows=5), tables),
        k_means(get_sensor_means(tables), 20),
    )


def test_clustering_stops_at_iteration_limit(spark, small_tables):
    assert_rows(
        cluster_sensors(table(spark, small_tables), iterations=1),
        k_means(get_sensor_means(small_tables), 1),
    )


def test_daily_baseline_matches_ridge_regression(spark, tables):
    def build_design_matrix(seconds):
        angle = 2 * np.pi * np.asarray(seconds) / 86_400
        return np.column_stack([np.ones_like(angle), np.sin(angle), np.cos(angle)])

    sql_text = f"SELECT id, list(ts % 86400), list(temperature) FROM {sql.TIMED_MEASUREMENTS} GROUP BY id"
    expected = []
    for sensor_id, seconds, values in to_sorted_rows(run_duckdb(tables, sql_text)):
        coefficients = np.linalg.lstsq(
            np.vstack([build_design_matrix(seconds), [[0, 1, 0], [0, 0, 1]]]),
            [*values, 0, 0],
        )[0]
        expected += [
            (
                sensor_id,
                hour,
                len(values),
                float(build_design_matrix([hour * 3600])[0] @ coefficients),
            )
            for hour in range(24)
        ]
    assert_rows(models.daily_cycle_baseline(spark, tables), expected)


def test_sigma_clipping_stops_after_ten_iterations_and_preserves_constant_series(
    spark_either_way,
):
    values_with_outliers = [0.0] * 40 + [100.0**n for n in range(1, 13)]
    rows = (
        [("ladder", value) for value in values_with_outliers]
        + [("constant", 1e15 + 0.125)] * 70
        + [("single", 3.0)]
    )
    clipped_df = sigma_clipped_averages(
        spark_either_way.createDataFrame(rows, "id string, temperature double")
    )
    assert_rows(
        clipped_df,
        [
            ("ladder", 42, 10, 10_100 / 42),
            ("constant", 70, 0, 1e15 + 0.125),
            ("single", 1, 0, 3.0),
        ],
    )


def test_forecast_covers_all_examples_in_last_delivery(new_session, tables):
    sql_text = f"""
        SELECT seq, id, temperature, avg(temperature) OVER w FROM {sql.MEASUREMENTS}
        WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER w = 3 AND delivery = (SELECT max(delivery) FROM sensor_readings)
    """
    forecasts = models.next_reading_forecast(
        new_session(slice_rows=50), tables
    ).toArrow()
    assert_rows(
        forecasts.drop_columns("predicted"),
        to_sorted_rows(run_duckdb(tables, sql_text)),
    )
    assert all(map(math.isfinite, forecasts["predicted"].to_pylist()))


def test_forecast_outperforms_baseline_on_held_out_readings(spark, tmp_path):
    rng = random.Random(4)
    levels = defaultdict(float)
    rows = []
    for seq in range(6000):
        sensor_id = f"sensor_{rng.randrange(20)}"
        levels[sensor_id] += rng.gauss(0, 0.3)
        rows.append(
            (
                seq,
                sensor_id,
                seq,
                levels[sensor_id] + rng.choice([0] * 50 + [40]),
                1 + seq // 1500,
            )
        )
    write_table(tmp_path / f"{READINGS}.parquet", READINGS, rows)
    forecasts_df = models.next_reading_forecast(spark, str(tmp_path))
    mean_abs_errors = forecasts_df.selectExpr(
        "avg(abs(predicted - temperature))", "avg(abs(baseline - temperature))"
    ).first()
    assert mean_abs_errors[0] < 0.8 * mean_abs_errors[1]


@pytest.mark.parametrize("history", [0, 30])
def test_forecast_is_finite_for_extreme_values_and_falls_back_to_baseline_without_training(
    spark, tmp_path, history
):
    values = [1.7e308, 1.7e308, 1.7e308, -1.7e308, 2.0, 5e-324] * 8
    write_table(
        tmp_path / f"{READINGS}.parquet",
        READINGS,
        [(n, "a", n, t, 1 + (n >= history)) for n, t in enumerate(values)],
    )
    forecasts = models.next_reading_forecast(spark, str(tmp_path)).collect()
    assert forecasts and all(math.isfinite(row.predicted) for row in forecasts)
    assert history or all(row.predicted == row.baseline for row in forecasts)


def test_anomalies_are_classified_and_scores_are_stable_across_restarts(
    new_session, tmp_path
):
    rng = random.Random(6)
    baseline = [20 + rng.gauss(0, 0.3) for _ in range(100)]
    series = {
        "healthy": baseline,
        "spiking": [*baseline[:60], 45.0, *baseline[61:]],
        "drifting": [value + 0.4 * max(0, n - 60) for n, value in enumerate(baseline)],
        "stuck": baseline[:45] + [20.5] * 55,
        "broken": [math.nan, None] * 50,
    }
    rows = [
        (5 * n + k, sensor_id, n, values[n], 1)
        for n in range(100)
        for k, (sensor_id, values) in enumerate(series.items())
    ]
    for part in range(2):
        write_table(
            tmp_path / f"{READINGS}.parquet" / f"{part}.parquet",
            READINGS,
            rows[290 * part : 290 * (part + 1)],
        )
        feed = TableFeed(
            new_session(slice_rows=16), str(tmp_path / f"{READINGS}.parquet")
        )
        scores_df = alerts.score_readings(feed, str(tmp_path / "output"))
    assert_rows(
        scores_df,
        to_sorted_rows(models.online_anomaly_scores(new_session(), str(tmp_path))),
    )
    assert scores_df.count() == len(rows)
    anomalies_df = scores_df.where("verdict NOT IN ('normal', 'learning')")
    expected = [
        ("spiking", "spike"),
        ("drifting", "drift"),
        ("stuck", "stuck"),
        ("broken", "unusable"),
    ]
    assert_rows(anomalies_df.select("id", "verdict").distinct(), expected)
    assert_rows(
        anomalies_df.where("verdict = 'spike'").select("temperature"), [(45.0,)]
    )


def test_drift_flags_most_readings_in_linear_trends_but_none_in_stationary_noise(
    spark, tmp_path
):
    rng = random.Random(7)
    sensor_params = {
        "slow": (0.05, 0.3),
        "medium": (0.15, 0),
        "falling": (-0.15, 1),
        "fast": (1, 0.3),
    }
    sensor_params |= {"calm": (0, 0.3), "noisy": (0, 4)}
    rows = [
        (10 * n + k, sensor_id, n, 20 + slope * n + rng.gauss(0, noise_stddev), 1)
        for n in range(600)
        for k, (sensor_id, (slope, noise_stddev)) in enumerate(sensor_params.items())
    ]
    # A single extreme outlier must not shift the model's estimate of the sensor's level.
    write_table(
        tmp_path / f"{READINGS}.parquet",
        READINGS,
        [*rows, (509, "calm", 50, 3.4e38, 1)],
    )
    scores_df = models.online_anomaly_scores(spark, str(tmp_path)).selectExpr(
        "id", "int(verdict = 'drift') AS drifts"
    )
    for sensor_id, drift_fraction in scores_df.groupBy("id").avg("drifts").collect():
        assert (
            drift_fraction > 0.85
            if sensor_params[sensor_id][0]
            else drift_fraction == 0
        )


def test_learned_daily_cycle_is_not_flagged_as_drift(spark, tmp_path):
    rows = [
        (n, "a", n, round(20 + 5 * math.sin(math.tau * n / 400), 1), 1)
        for n in range(1600)
    ]
    write_table(tmp_path / f"{READINGS}.parquet", READINGS, rows)
    after_first_cycle_df = models.online_anomaly_scores(spark, str(tmp_path)).where(
        "seq >= 400"
    )
    assert_rows(after_first_cycle_df.select("verdict").distinct(), [("normal",)])


def test_every_edge_case_reading_is_classified(spark, odd_tables):
    scores_df = models.online_anomaly_scores(spark, odd_tables).selectExpr(
        "seq", "verdict != 'unusable'"
    )
    expected = run_duckdb(
        odd_tables,
        f"SELECT seq, coalesce({sql.IS_MEASUREMENT}, false) FROM sensor_readings",
    )
    assert_rows(scores_df, to_sorted_rows(expected))
