"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from gaugeline.operators.parsing import (
    LARGE_FILE_BYTES,
    decode_messages,
    filter_valid_rows,
    parse_lines,
    split_lines,
)
from gaugeline.plans import relational, reports, user_functions, windows
from gaugeline.plans.inputs import LINES, MESSAGES, table
from gaugeline.readings import READING_SCHEMA


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 1000)
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        relational.sensor_temperatures,
        relational.expr_select_filter,
        relational.sql_select_where,
    ],
)
def test_filter_and_projection_are_pushed_down(spark, odd_tables, plan_of, query):
    plan = plan_of(query(spark, odd_tables))
    assert "EqualTo(id,sensor_1)" in plan
    assert "ReadSchema: struct<id:string,temperature:double>" in plan


@pytest.mark.parametrize(
    "query", [windows.tumble_count, windows.hop_count, relational.avg_temperature]
)
def test_partial_aggregation_precedes_single_shuffle(spark, odd_tables, plan_of, query):
    _, before_shuffle = plan_of(query(spark, odd_tables)).split("Exchange")
    assert "partial_" in before_shuffle


def test_window_group_limit_precedes_single_shuffle(spark, odd_tables, plan_of):
    _, before_shuffle = plan_of(
        relational.top_two_temperature(spark, odd_tables)
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def decoded_messages(spark, tables):
    return decode_messages(table(spark, tables, MESSAGES), READING_SCHEMA)


@pytest.mark.parametrize(
    "query",
    [user_functions.scaled_hash, user_functions.left_lateral_split, decoded_messages],
)
def test_row_functions_avoid_python_udfs_and_shuffles(
    spark, odd_tables, plan_of, query
):
    assert not re.search("Python|Exchange|Join", plan_of(query(spark, odd_tables)))


def test_sql_lateral_call_avoids_join_and_evaluates_udf_once(
    spark, odd_tables, plan_of
):
    plan = plan_of(user_functions.user_table_function(spark, odd_tables))
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search("Exchange|Join", plan)


@pytest.mark.parametrize(
    "query",
    [
        windows.over_rows,
        windows.sql_over_named_window,
        windows.watermark_trace,
        reports.feed_quality_report,
    ],
)
def test_ordered_operators_are_partitioned_by_slice(
    new_session, odd_tables, plan_of, query
):
    plan = plan_of(query(new_session(slice_rows=20), odd_tables))
    last_window_exchange = re.search(r"Window \[.*?(Exchange [^\n]*)", plan, re.DOTALL)[
        1
    ]
    assert "_slice" in last_window_exchange
    assert not re.search("Python|Join", plan)


def test_filters_do_not_duplicate_parsing_expressions(spark, odd_tables, plan_of):
    readings_df = filter_valid_rows(parse_lines(table(spark, odd_tables, LINES))).where(
        "ts > 0 AND temperature < 50"
    )
    assert plan_of(readings_df).count("RLIKE") == 2


def test_large_file_lines_are_distributed_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    lines_df = split_lines(
        spark.range(1).selectExpr(
            rf"repeat('a,1,2.0\n', {LARGE_FILE_BYTES // 4}) AS body"
        )
    )
    sizes = [
        row["count"]
        for row in lines_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == LARGE_FILE_BYTES // 4
    assert max(sizes) < sum(sizes) / 4
