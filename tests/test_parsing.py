"""Tests for decoding lines, CSV records and messages. All malformed input is synthetic."""

import math
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.functions.literals import format_double, format_instant, sql_string
from gaugeline.operators.parsing import (
    encode_csv_record,
    decode_csv,
    decode_messages,
    parse_lines,
    split_lines,
)
from gaugeline.readings import READING_SCHEMA
from tests.compare import assert_rows

NULL_ROW = (None, None, None)


def create_lines_df(spark, lines):
    return spark.createDataFrame(pa.table({"line": list(lines)}))


def test_parse_lines_returns_fields_or_error_code(spark):
    expected = {
        "a,1,2.0": ("a", 1, 2.0, None),
        "a,+01,\t-2e1 ,extra,more": ("a", 1, -20.0, None),
        ",-9223372036854775808,.5": ("", -(2**63), 0.5, None),
        '"a",1,-Infinity': ('"a"', 1, -math.inf, None),
        "": (*NULL_ROW, "too_few_fields"),
        "a,x": (*NULL_ROW, "too_few_fields"),
        "a, 1,x": (*NULL_ROW, "bad_timestamp"),
        "a,1.0,2": (*NULL_ROW, "bad_timestamp"),
        "a,9223372036854775808,2": (*NULL_ROW, "bad_timestamp"),
        "a,1,": (*NULL_ROW, "bad_temperature"),
        "a,1,inf": (*NULL_ROW, "bad_temperature"),
        "a,1,2f": (*NULL_ROW, "bad_temperature"),
    }
    assert_rows(
        parse_lines(create_lines_df(spark, expected)),
        [(line, *row) for line, row in expected.items()],
    )


def test_csv_records_must_match_schema(spark):
    expected = {
        ' a ,"1"," 2 "': (" a ", 1, 2.0, None),
        '"a,""b""",,': ('a,"b"', None, None, None),
        'a"b,1,2': ('a"b', 1, 2.0, None),
        '"","",""': (*NULL_ROW, None),
        "a,1": (*NULL_ROW, "bad_record"),
        "a,1,2,": (*NULL_ROW, "bad_record"),
        'a,1,2,"x': (*NULL_ROW, "bad_record"),
        '"a"b,1,2': (*NULL_ROW, "bad_record"),
        "a,1, ": (*NULL_ROW, "bad_record"),
    }
    assert_rows(
        decode_csv(create_lines_df(spark, expected), READING_SCHEMA),
        [(line, *row) for line, row in expected.items()],
    )


def test_long_fields_are_decoded_without_truncation(spark):
    long_id = 'x"' * 200_000
    lines = ['"' + long_id.replace('"', '""') + '",1,2', "a,1," + "7" * 400_000 + "x"]
    assert_rows(
        decode_csv(create_lines_df(spark, lines), READING_SCHEMA).select("id", "error"),
        [(long_id, None), (None, "bad_record")],
    )


def test_decode_messages_assigns_error_codes(spark):
    error_by_payload = {
        b"\xc3\xa9,1,2": None,
        None: "no_payload",
        b"\xe9,1,2": "bad_encoding",
        b"": "bad_record",
    }
    messages_df = spark.createDataFrame(pa.table({"payload": list(error_by_payload)}))
    assert_rows(
        decode_messages(messages_df, READING_SCHEMA).select("payload", "error"),
        error_by_payload.items(),
    )


def test_strict_parsing_fails_even_if_invalid_field_is_not_selected(spark):
    with pytest.raises(Exception, match=r"bad input \(bad_timestamp\): a,x,2"):
        parse_lines(create_lines_df(spark, ["a,1,2", "a,x,2"]), strict=True).select(
            "id"
        ).collect()


def test_files_are_split_on_line_feeds(spark):
    lines_by_body = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\nb\n": ["a", "b"],
        "a\r\r\n\nb\r": ["a\r", "", "b"],
        "a\rb": ["a\rb"],
    }
    files_df = spark.createDataFrame(
        pa.table({"text": list(lines_by_body), "body": list(lines_by_body)})
    )
    assert_rows(
        split_lines(files_df),
        [
            (body, n, line)
            for body, lines in lines_by_body.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def format_shortest_float(value: float) -> str:
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, _, exponent = f"{Decimal(repr(value)).normalize():E}".partition("E")
    return f"{mantissa}{'' if '.' in mantissa else '.0'}E{int(exponent)}"


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=60,
    )
)
@example([7.713491688861375e18, -7.713491688861375e18])
@example(
    [
        2e23,
        1e23,
        2.82879384806159e17,
        2.0**-44,
        1e7,
        9999999.5,
        1e-3,
        9.99e-4,
        -0.0,
        21.0,
    ]
)
def test_format_double_uses_shortest_round_trip_form(root_session, values):
    formatted_df = root_session.createDataFrame(pa.table({"value": values})).select(
        "value", format_double(F.col("value"))
    )
    for value, text in formatted_df.collect():
        assert float(text) == value
        assert len(text) == len(format_shortest_float(value))


def test_format_double_uses_shortest_form_for_large_high_precision_values(spark):
    rng = random.Random(0)
    values = [
        rng.uniform(-10, 10) * 10.0 ** rng.randrange(15, 27) for _ in range(30_000)
    ]
    formatted_df = spark.createDataFrame(pa.table({"value": values})).select(
        "value", format_double(F.col("value"))
    )
    for value, text in formatted_df.collect():
        assert (float(text), len(text)) == (value, len(format_shortest_float(value)))


def test_format_double_handles_special_values(spark):
    df = spark.createDataFrame(
        pa.table({"value": [math.nan, math.inf, -math.inf, None, 1.5e7, -2.5e-4]})
    )
    formatted = [row[0] for row in df.select(format_double(F.col("value"))).collect()]
    assert formatted == ["NaN", "Infinity", "-Infinity", None, "1.5E7", "-2.5E-4"]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(',"\\ \r\na\U0001f321', min_size=1),
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.floats(),
        ),
        min_size=40,
    )
)
def test_readings_round_trip_through_csv(root_session, readings):
    lines_df = root_session.createDataFrame(readings, READING_SCHEMA).select(
        encode_csv_record(READING_SCHEMA).alias("line")
    )
    decoded = (
        decode_csv(lines_df, READING_SCHEMA).select("id", "ts", "temperature").collect()
    )
    assert [repr(tuple(row)) for row in decoded] == list(map(repr, readings))


def test_format_instant_uses_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    formatted_col = format_instant(F.timestamp_seconds(F.lit(86_410)))
    assert spark.range(1).select(formatted_col).first()[0] == "1970-01-02 00:00:10Z"


def test_sql_string_preserves_special_characters(spark):
    text = "it's \\d+ ${spark.app.name}"
    assert spark.sql(f"SELECT {sql_string(text)}").first()[0] == text
