"""Tests for user-defined and built-in functions and accumulators."""

import math
import re
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gaugeline.errors import UnknownColumnError
from gaugeline.functions.accumulators import Accumulator, Mean, TableAccumulator
from gaugeline.functions.strings import NumberedWords, ScaledHash, SplitWords
from gaugeline.functions.user import ScalarFunction, TableFunction
from gaugeline.operators.folds import Fold, aggregate, aggregate_changelog
from gaugeline.operators.relational import lateral_join, run_sql, select_and_filter
from gaugeline.plans.inputs import READINGS
from gaugeline.sources.feeds import TableFeed
from gaugeline.streaming.folds import maintain_aggregate_table
from gaugeline.streaming.job import stream_job
from tests.compare import assert_rows
from tests.tables import write_table


class Label(ScalarFunction):
    argument_types = ("string", "double")
    result_type = "string"

    def __init__(self, unit):
        self.unit = unit

    def evaluate(self, sensor_id, value):
        return f"{sensor_id.upper()}={value}{self.unit}"


class Countdown(TableFunction):
    argument_types = ("bigint",)
    result_schema = "step bigint, is_last boolean"

    def __init__(self, stride):
        self.stride = stride

    def evaluate(self, start):
        return ((step, step <= self.stride) for step in range(start, 0, -self.stride))


class OrderDependentAggregate(Accumulator):
    """Accumulator that concatenates values in input order and does not support merging."""

    result_schema = "trail string"

    def start(self):
        return ""

    def add(self, state, value):
        return f"{state}[{value}]"

    def report(self, state):
        return (state,)


class OddCountValues(TableAccumulator):
    """Accumulator that emits values seen an odd number of times, so its result set can grow and shrink."""

    result_schema = "value bigint"

    def start(self):
        return set()

    def add(self, state, value):
        state ^= {value}
        return state

    def merge(self, left_state, right_state):
        return left_state ^ right_state

    def report_rows(self, state):
        return ((value,) for value in sorted(state))


def create_text_df(spark, values):
    return spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))


def to_utf16_code_units(text: str) -> tuple[int, ...]:
    encoded = text.encode("utf-16-be")
    return struct.unpack(f">{len(encoded) // 2}H", encoded)


def compute_scaled_hash(text: str, factor: float) -> int:
    hash_code = sum(
        code_unit * 31**power
        for power, code_unit in enumerate(reversed(to_utf16_code_units(text)))
    )
    return max(
        -(2**31),
        min(2**31 - 1, math.trunc(((hash_code + 2**31) % 2**32 - 2**31) * factor)),
    )


def test_hash_truncates_and_clamps(spark):
    expected = {
        "": 0,
        "a": 119,
        "zzzzzz": -843516366,
        "hello world": 2**31 - 1,
        "polygenelubricants": -(2**31),
        "\U0001f600": 2180665,
        None: None,
    }
    assert_rows(
        create_text_df(spark, list(expected)).select("text", ScaledHash(1.23)("text")),
        expected.items(),
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=40), st.sampled_from([1.23, 1.0, -0.5, 1e-7]))
def test_hash_matches_reference_implementation(root_session, values, factor):
    hashed_df = create_text_df(root_session, values).select(
        "text", ScaledHash(factor)("text")
    )
    assert_rows(
        hashed_df, [(text, compute_scaled_hash(text, factor)) for text in values]
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.text("_a ,\U0001f600", max_size=6), min_size=40),
    st.sampled_from(["_", " *([,_]) *"]),
)
@example(["a__b", "_a", "a__", "", "_", "a_a"], "_")
def test_both_splitters_drop_only_trailing_empty_words(root_session, values, separator):
    expected = []
    for text in values:
        words = re.sub(separator, "|", text).rstrip("|")
        expected += [
            (text, word, len(to_utf16_code_units(word)))
            for word in words.split("|")
            if words or not text
        ]
    df = create_text_df(root_session, values)
    assert_rows(lateral_join(df, SplitWords(separator)("text")), expected)
    assert_rows(
        lateral_join(df, NumberedWords(separator)("text")).drop("position"), expected
    )


def test_outer_lateral_join_keeps_rows_without_words(spark):
    joined_df = lateral_join(
        create_text_df(spark, ["_", None, "a"]),
        SplitWords("_")("text"),
        ["w", "n"],
        outer=True,
    )
    assert joined_df.columns == ["text", "w", "n"]
    expected = [("_", None, None), (None, None, None), ("a", "a", 1)]
    assert_rows(joined_df, expected)
    SplitWords("_").register(spark, "split_words")
    query = "SELECT * FROM texts LEFT JOIN LATERAL split_words(text) ON true"
    assert_rows(
        run_sql(query, {"texts": create_text_df(spark, ["_", None, "a"])}), expected
    )


def test_scalar_function_instances_are_independent_and_distinguish_nan_from_null(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("b", math.nan), ("c", None), (None, 2.0)], "id string, t double"
    )
    Label("F").register(spark, "label")
    labelled_df = run_sql(
        "SELECT c, label(id, t) FROM rows",
        {"rows": df.withColumn("c", Label("C")("id", "t"))},
    )
    assert_rows(
        labelled_df,
        [("A=1.0C", "A=1.0F"), ("B=nanC", "B=nanF"), (None, None), (None, None)],
    )


def test_table_function_returns_same_rows_in_dataframe_api_and_sql(spark):
    df = spark.createDataFrame([(3,), (0,), (None,)], "n bigint")
    Countdown(2).register(spark, "countdown")
    expected = [(3, 3, False), (3, 1, True)]
    assert_rows(lateral_join(df, Countdown(2)("n")), expected)
    assert_rows(
        run_sql("SELECT * FROM rows, LATERAL countdown(n)", {"rows": df}), expected
    )


def test_non_mergeable_accumulator_processes_rows_in_order_across_arrow_batches(
    spark_either_way,
):
    spark_either_way.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [("a", n, float(n)) for n in (5, 1, 9, 3, 7, 2, 8)] + [
        (None, 4, None),
        (None, 6, math.nan),
    ]
    df = spark_either_way.createDataFrame(rows, "id string, seq bigint, t double")
    expected = [("a", "[1.0][2.0][3.0][5.0][7.0][8.0][9.0]"), (None, "[None][nan]")]
    assert_rows(
        aggregate(df, ["id"], ["seq"], Fold(OrderDependentAggregate(), "t")), expected
    )


def test_non_mergeable_accumulator_preserves_state_across_restarts(spark, tmp_path):
    for file_index, rows in enumerate(
        [[(2, "a"), (1, "a"), (3, "b")], [(5, "a"), (4, "c")]]
    ):
        write_table(tmp_path / "input" / f"{file_index}.parquet", READINGS, rows)
        with stream_job(
            TableFeed(spark, str(tmp_path / "input")), str(tmp_path / "output")
        ) as job:
            aggregate_table = maintain_aggregate_table(
                job, "trails", job.rows, Fold(OrderDependentAggregate(), "seq")
            )
    assert_rows(
        aggregate_table.read(), [("a", "[1][2][5]"), ("b", "[3]"), ("c", "[4]")]
    )


def test_table_accumulator_changelog_retracts_entire_previous_result(spark_either_way):
    df = spark_either_way.createDataFrame(
        [("a", *row) for row in enumerate([7, 7, 1, 2, 1, 3])],
        "id string, seq int, v bigint",
    )
    changelog_df = aggregate_changelog(df, ["id"], ["seq"], Fold(OddCountValues(), "v"))
    expected = [
        (0, 7),
        (1, -7),
        (2, 1),
        (3, -1),
        (3, 1),
        (3, 2),
        (4, -1),
        (4, -2),
        (4, 2),
        (5, -2),
        (5, 2),
        (5, 3),
    ]
    assert_rows(
        changelog_df,
        [
            ("a", i, seq, value > 0, abs(value))
            for i, (seq, value) in enumerate(expected, 1)
        ],
    )


def test_float_accumulator_retractions_exactly_match_added_values(new_session):
    df = (
        new_session(slice_rows=5)
        .range(100)
        .selectExpr("'a' AS id", "id AS seq", "sin(id) * 1000 AS t")
    )
    changes = aggregate_changelog(df, ["id"], ["seq"], Fold(Mean(), "t")).collect()
    net_adds = Counter(row.mean for row in changes if row.is_add) - Counter(
        row.mean for row in changes if not row.is_add
    )
    assert net_adds.total() == 1


def test_projection_and_filter_accept_sql_strings(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "id string, ts bigint")
    assert_rows(
        select_and_filter(df, "concat(id, '{,}') AS name, ts + 1 AS next", "next == 3"),
        [("b{,}", 3)],
    )


@pytest.mark.parametrize(
    "projection, condition",
    [("id, humidity", None), ("id", "humidity > 1"), ("id", "ts > 1")],
)
def test_unknown_columns_are_rejected_before_execution(spark, projection, condition):
    with pytest.raises(UnknownColumnError):
        select_and_filter(
            spark.range(1).selectExpr("id", "id AS ts"), projection, condition
        )
