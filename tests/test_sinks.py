"""Sinks resolve columns by position, reject unsupported input, and append atomically."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from gaugeline.errors import SchemaMismatchError, UpdatingResultError
from gaugeline.operators.relational import count_per_key
from gaugeline.plans.inputs import open_table_feed
from gaugeline.readings import READING_SCHEMA
from gaugeline.sinks.base import TableSink, save_table
from gaugeline.sinks.text import CsvSink, PrintedTable, TextSink
from gaugeline.sinks.topics import StoredTopicSink
from gaugeline.sources.files import read_csv, read_lines
from gaugeline.storage.locations import Location
from gaugeline.streaming.job import stream_job
from tests.compare import assert_rows

SINKS = [TableSink, CsvSink, TextSink, PrintedTable, StoredTopicSink]


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "sink"))


def test_columns_resolve_by_position_and_writes_append(spark, folder):
    sink = TableSink(folder, "a string, b string")
    sink.write(spark.sql("SELECT 'x' AS b, 'y' AS a"))
    sink.write(spark.sql("SELECT 'x' AS b, 'y' AS a"))
    assert_rows(spark.sql(f"SELECT a, b FROM {sink.register()}"), [("x", "y")] * 2)


def test_batch_write_is_idempotent(spark, folder):
    sink = TableSink(folder, "n bigint")
    sink.write(spark.range(2), batch_id=4)
    sink.write(spark.range(2), batch_id=4)
    assert_rows(sink.read(), [(0,), (1,)])


def test_failed_write_leaves_no_partial_output(spark, folder):
    sink = TableSink(folder, "n bigint")
    with pytest.raises(Exception, match="broken"):
        sink.write(
            spark.range(0, 2, 1, 1).select(
                F.when(F.col("id") == 0, F.col("id")).otherwise(F.raise_error("broken"))
            ),
            0,
        )
    assert folder.children() == []


@pytest.mark.parametrize("columns", ["'a'", "'a', 1.5D, 1", "'a', 1", "1.5D, 'a'"])
def test_rejects_schema_mismatch(spark, folder, columns):
    with pytest.raises(SchemaMismatchError, match=r"takes \(string, double\)"):
        TableSink(folder, "id string, temp double").write(
            spark.sql(f"SELECT {columns}")
        )
    assert not folder.exists()


@pytest.mark.parametrize("kind", SINKS)
def test_rejects_updating_results(spark, folder, odd_tables, tmp_path, kind):
    with pytest.raises(UpdatingResultError, match="rows of this result change later"):
        with stream_job(
            open_table_feed(spark, odd_tables), str(tmp_path / "job")
        ) as job:
            job.insert_into(
                kind(folder, "id string, cnt bigint"), count_per_key(job.rows, "id")
            )
    assert not folder.exists()


@pytest.mark.parametrize("kind", SINKS)
def test_rejects_changelogs(spark, folder, kind):
    with pytest.raises(UpdatingResultError, match="add and withdraw messages"):
        kind(folder, "flag boolean, cnt bigint").write(
            spark.sql("SELECT false AS is_add, 1L"), 0
        )
    assert not folder.exists()


def test_csv_round_trips_doubles_losslessly(spark, folder):
    rng = random.Random(3)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)] + [
        5e-324,
        -0.0,
        math.inf,
        None,
    ]
    sink = CsvSink(folder, "n int, value double")
    sink.write(spark.createDataFrame(list(enumerate(values)), sink.schema))
    assert [repr(row.value) for row in sink.read().orderBy("n").collect()] == list(
        map(repr, values)
    )


def test_csv_preserves_special_characters_and_leading_bom(spark, folder):
    ids = [
        "\N{ZERO WIDTH NO-BREAK SPACE}a",
        " ",
        '"',
        '""',
        '\\"',
        "a\\",
        "#a",
        "\0a",
        "a\0",
        "null",
        "\N{LINE SEPARATOR}",
        ' "a" ',
        None,
    ]
    sink = CsvSink(folder, READING_SCHEMA)
    sink.write(
        spark.createDataFrame([(text, None, None) for text in ids], READING_SCHEMA)
    )
    assert_rows(sink.read(), [(text, None, None) for text in ids])


def test_csv_rejects_line_breaks(spark, folder):
    with pytest.raises(Exception, match="line break"):
        CsvSink(folder, "id string").write(spark.sql(r"SELECT 'a\nb'"))


def test_read_csv_fails_on_malformed_record(spark, tmp_path):
    # The second record is intentionally malformed.
    (tmp_path / "readings.csv").write_text("a,1,2.0\nb,soon,3.0\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), READING_SCHEMA).collect()


def test_text_sink_omits_prefix_without_tag(spark, folder):
    TextSink(folder, READING_SCHEMA).write(
        spark.createDataFrame([("a\r\nb", None, 21.0)], READING_SCHEMA)
    )
    assert_rows(read_lines(spark, folder.path).select("line"), [("a  b,null,21.0",)])


def test_save_table_does_not_overwrite_existing_table(spark, folder):
    saved_df = save_table(spark.range(1), folder.path, "table")
    with pytest.raises(FileExistsError):
        save_table(spark.range(5), folder.path, "table")
    assert saved_df.count() == 1
