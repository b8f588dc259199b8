"""Tests for calling an accumulator from SQL over a window."""

import pytest
from pyspark.errors import PythonException

from gaugeline.functions.accumulators import ExponentialSmoothing, TimeWeightedMean
from gaugeline.operators.relational import run_sql
from gaugeline.plans.user_queries import WEIGHTED_MEANS
from tests.compare import assert_rows


def test_weighted_means_use_one_shuffle_before_arrow_udf(spark, capsys):
    TimeWeightedMean().register(spark, "time_weighted_mean")
    readings_df = spark.sql(
        """
        SELECT seq, id, timestamp_seconds(ts) AS ts, double(degrees) AS temperature,
            timestamp_seconds(ts - ts % 10 + 10) AS window_end
        FROM VALUES (3, 'a', 2, 10), (1, 'a', 8, 99), (2, 'a', 8, 30), (4, 'b', 9, 5) AS given(seq, id, ts, degrees)"""
    )
    means_df = run_sql(WEIGHTED_MEANS, {"readings": readings_df})
    means_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("BatchEvalPython"),
        plan.count("Exchange"),
    ) == (1, 0, 2)
    assert plan.partition("ArrowEvalPython")[2].count("Exchange") == 1
    assert_rows(means_df, [("a", 10, 3, 15.0), ("b", 10, 1, 5.0)])


def test_partition_state_spans_arrow_batches_and_is_unaffected_by_downstream_filters(
    spark,
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    ExponentialSmoothing(0.5).register(spark, "smooth")
    sql_text = """SELECT id, report.* FROM (
            SELECT id, smooth(row_number() OVER w, lead(false, 1, true) OVER w, double(id)) AS report
            FROM range(7) WINDOW w AS (PARTITION BY nullif(id % 2, 0) ORDER BY id))
        WHERE id > 3"""
    assert_rows(spark.sql(sql_text), [(4, None, None), (5, 3, 3.5), (6, 4, 4.25)])


@pytest.mark.parametrize("place_and_end", ["3 - id, id = 0", "id + 1, false"])
def test_rejects_out_of_order_rows_or_missing_end_marker(spark, place_and_end):
    ExponentialSmoothing(0.5).register(spark, "smooth")
    with pytest.raises(PythonException, match="whole and in order"):
        spark.sql(
            f"SELECT smooth({place_and_end}, double(id)) FROM range(0, 3, 1, 1)"
        ).collect()
