"""Tests that larger inputs increase task count rather than task size, without changing results."""

import math
import re

import pytest
from pyspark.sql import functions as F

from gaugeline.analytics.quality import summarise_feed_quality
from gaugeline.jobs.alerts import score_readings
from gaugeline.operators.moving import RowWindow
from gaugeline.operators.running import Count, with_running_aggregate
from gaugeline.operators.slicing import TASK_ROWS_SETTING
from gaugeline.readings import NUMBERED_READING_SCHEMA
from gaugeline.sources.feeds import TableFeed, Until
from tests.compare import assert_rows, to_sorted_rows

NUM_ROWS = 8000
ROWS_PER_TASK = 250


def spark_with_small_tasks(spark):
    spark.conf.set(TASK_ROWS_SETTING, ROWS_PER_TASK)
    return spark


def skewed_readings(spark):
    """Generate synthetic readings in which one sensor accounts for a quarter of the rows."""
    return spark.range(NUM_ROWS).selectExpr(
        "id AS seq",
        "if(id % 4 = 0, 'busy', string(id % 1000)) AS id",
        "double(id % 7) AS temperature",
    )


def get_max_group_size(df, group_expr) -> int:
    return max(
        df.withColumn("share", group_expr)
        .toArrow()["share"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )


@pytest.mark.parametrize("keys", [["id"], ["id", "temperature"], ["seq"], []])
def test_running_aggregate_bounds_task_size(new_session, keys):
    counts_df = with_running_aggregate(
        skewed_readings(spark_with_small_tasks(new_session(slice_rows=20))),
        keys,
        ["seq"],
        Count(),
    )
    assert get_max_group_size(counts_df, F.spark_partition_id()) < 3 * ROWS_PER_TASK
    assert_rows(
        counts_df,
        to_sorted_rows(
            with_running_aggregate(
                skewed_readings(new_session()), keys, ["seq"], Count(), quiet=True
            )
        ),
    )


def test_row_window_bounds_task_size(new_session):
    window = RowWindow(["id"], ["seq"], 1)
    prepared_df = window.prepare(
        skewed_readings(spark_with_small_tasks(new_session(slice_rows=20)))
    )
    lagged_df = window.select(
        prepared_df, "seq", F.lag("seq").over(window.ordering).alias("before")
    )
    assert get_max_group_size(lagged_df, F.spark_partition_id()) < 3 * ROWS_PER_TASK
    seq_gaps = ((seq, 1000 if seq % 4 else 4) for seq in range(NUM_ROWS))
    assert_rows(
        lagged_df, [(seq, seq - gap if seq >= gap else None) for seq, gap in seq_gaps]
    )


def test_scoring_bounds_task_size_for_large_batch_of_low_volume_sensors(
    spark, tmp_path
):
    skewed_readings(spark).where("id <> 'busy'").write.parquet(str(tmp_path / "in"))
    feed = TableFeed(spark_with_small_tasks(spark), str(tmp_path / "in"), Until.ENDED)
    scores_df = score_readings(feed, str(tmp_path / "out"))
    assert get_max_group_size(scores_df, F.input_file_name()) < 2 * ROWS_PER_TASK
    assert_rows(
        scores_df.groupBy("verdict").count(),
        [("learning", 750 * 5), ("normal", 750 * 3)],
    )


def test_quality_report_detects_duplicates_without_grouping_by_full_reading(
    new_session, capsys
):
    spark = spark_with_small_tasks(new_session(slice_rows=20))
    # Synthetic data: a sensor with a null ID and a constant (null) timestamp, and one that duplicates every reading.
    null_key_rows = [
        (None, None, value) for value in [0.0, -0.0, math.nan, -math.nan, None] * 400
    ]
    duplicate_rows = [("a", ts, 1.5) for ts in [*range(1, 1001)] * 2]
    rows = [
        (seq, *reading)
        for seq, reading in enumerate([*null_key_rows, *duplicate_rows, ("b", 5, 1.5)])
    ]
    report_df = summarise_feed_quality(
        spark.createDataFrame(rows, NUMBERED_READING_SCHEMA)
    )

    report_df.explain()
    plan = capsys.readouterr().out
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*temperature#\d+\]", plan)
    assert set(
        re.findall(r"Exchange hashpartitioning\(id#\d+, ts#.*, (\d+)\), ", plan)
    ) == {"17", "8"}
    assert_rows(
        report_df,
        [
            (None, 2000, 2000, 1200, 1997, 0, None, None),
            ("a", 2000, 0, 0, 1000, 999, 1, 1000),
            ("b", 1, 0, 0, 0, 0, 5, 5),
        ],
    )
