"""Plans for user-defined scalar functions (UDFs), table functions (UDTFs), accumulators and SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.accumulators import Mean, TopK
from gaugeline.functions.strings import NumberedWords, ScaledHash, SplitWords
from gaugeline.functions.units import LinearConversion
from gaugeline.jobs import aggregates
from gaugeline.jobs.user_sql import NamedStream, run_queries
from gaugeline.operators.changelog import IS_ADD
from gaugeline.operators.folds import Fold, aggregate
from gaugeline.operators.parsing import decode_messages, filter_valid_rows, parse_lines
from gaugeline.operators.relational import lateral_join, run_sql, union_labelled
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import (
    LINES,
    SENSOR,
    open_delivery_feed,
    open_table_feed,
    table,
    open_topic_feed,
)
from gaugeline.readings import READING_SCHEMA, rankable_temperature
from gaugeline.sinks.base import TableSink
from gaugeline.storage.locations import create_work_folder
from gaugeline.streaming.folds import log_aggregate_changes
from gaugeline.streaming.job import stream_job

FAHRENHEIT = LinearConversion(gain=1.8, shift=32)
KELVIN = LinearConversion(gain=1, shift=273.15)
ID_HASH = ScaledHash(1.23)
ID_WORDS = SplitWords("_")
# Matches a comma or semicolon and any surrounding spaces.
ANY_DELIMITER = " *[,;] *"


def user_scalar_function(spark: SparkSession, tables: str) -> DataFrame:
    """Convert temperatures to Fahrenheit and Kelvin, calling a Python UDF from both the DataFrame API and SQL."""
    KELVIN.register(spark, "to_kelvin")
    converted_df = table(spark, tables).withColumn(
        "fahrenheit", FAHRENHEIT("temperature")
    )
    return run_sql(
        "SELECT seq, id, fahrenheit, to_kelvin(temperature) AS kelvin FROM converted",
        {"converted": converted_df},
    )


USER_SCALAR_FUNCTION_SQL = """
    SELECT seq, id, temperature * 1.8 + 32 AS fahrenheit, temperature + 273.15 AS kelvin FROM sensor_readings
"""


def streamed_scalar_function(spark: SparkSession, tables: str) -> DataFrame:
    """Convert streamed temperatures to Fahrenheit with a Python UDF."""
    with stream_job(open_table_feed(spark, tables), create_work_folder(spark)) as job:
        sink = TableSink(
            job.output / "converted", "seq bigint, id string, fahrenheit double"
        )
        job.insert_into(sink, job.rows.select("seq", "id", FAHRENHEIT("temperature")))
    return sink.read()


STREAMED_SCALAR_FUNCTION_SQL = (
    f"SELECT * EXCLUDE (kelvin) FROM ({USER_SCALAR_FUNCTION_SQL})"
)


def scaled_hash(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the scaled hash of each stored reading's id."""
    return table(spark, tables).select("seq", "id", ID_HASH("id").alias("hash_code"))


SCALED_HASH_SQL = (
    f"SELECT seq, id, hash_code FROM {sql.with_hash_code('sensor_readings')}"
)


def user_table_function(spark: SparkSession, tables: str) -> DataFrame:
    """Split lines with mixed delimiters into fields, calling a registered Python UDTF from SQL."""
    NumberedWords(ANY_DELIMITER).register(spark, "split_fields")
    query = "SELECT seq, fields.* FROM raw_lines, LATERAL split_fields(line) AS fields(word_no, word, length)"
    return run_sql(query, {"raw_lines": table(spark, tables, LINES)})


USER_TABLE_FUNCTION_SQL = f"SELECT seq, word_no, word, length FROM {sql.words('sensor_lines', 'line', ANY_DELIMITER)}"


def streamed_table_function(spark: SparkSession, tables: str) -> DataFrame:
    """Split streamed lines with mixed delimiters into fields, calling a Python UDTF from the DataFrame API."""
    with stream_job(
        open_table_feed(spark, tables, LINES), create_work_folder(spark)
    ) as job:
        sink = TableSink(
            job.output / "fields", "seq bigint, word_no int, word string, length int"
        )
        job.insert_into(
            sink,
            lateral_join(job.rows, NumberedWords(ANY_DELIMITER)("line")).drop(
                "file_name", "line"
            ),
        )
    return sink.read()


STREAMED_TABLE_FUNCTION_SQL = USER_TABLE_FUNCTION_SQL


def id_words(spark: SparkSession, tables: str) -> DataFrame:
    """Split each distinct id into words."""
    return lateral_join(table(spark, tables).select("id").distinct(), ID_WORDS("id"))


ID_WORDS_SQL = f"SELECT id, word, length FROM {sql.words('(SELECT DISTINCT id FROM sensor_readings)', 'id', '_')}"


def lateral_split(spark: SparkSession, tables: str) -> DataFrame:
    """Lateral join each reading to the words of its id, dropping readings with no words."""
    return lateral_join(table(spark, tables).select("seq", "id"), ID_WORDS("id"))


LATERAL_SPLIT_SQL = (
    f"SELECT seq, id, word, length FROM {sql.words('sensor_readings', 'id', '_')}"
)


def left_lateral_split(spark: SparkSession, tables: str) -> DataFrame:
    """Left lateral join each reading to the words of its id, with nulls for readings with no words."""
    return lateral_join(
        table(spark, tables).select("seq", "id"), ID_WORDS("id"), outer=True
    )


LEFT_LATERAL_SPLIT_SQL = f"""
    SELECT seq, readings.id, word, length FROM sensor_readings AS readings LEFT JOIN ({LATERAL_SPLIT_SQL}) USING (seq)
"""


def sql_registered_functions(spark: SparkSession, tables: str) -> DataFrame:
    """Hash each distinct id and split it into words, calling a registered UDF and UDTF from SQL."""
    ID_HASH.register(spark, "scaled_hash")
    ID_WORDS.register(spark, "split_words")
    query = """
        SELECT id, scaled_hash(id) AS hash_code, word, length
        FROM (SELECT DISTINCT id FROM readings), LATERAL split_words(id)
    """
    return run_sql(query, {"readings": table(spark, tables)})


SQL_REGISTERED_FUNCTIONS_SQL = (
    f"SELECT id, hash_code, word, length FROM {sql.with_hash_code(f'({ID_WORDS_SQL})')}"
)


def accumulated_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's mean temperature from stored readings with a Python accumulator."""
    return aggregate(
        table(spark, tables), ["id"], ["seq"], Fold(Mean(), "temperature")
    ).toDF("id", "avg_temperature")


ACCUMULATED_MEAN_SQL = (
    "SELECT id, avg(temperature) AS avg_temperature FROM sensor_readings GROUP BY id"
)


def accumulated_top_two(spark: SparkSession, tables: str) -> DataFrame:
    """Find each sensor's two highest temperatures in stored readings with a Python table accumulator."""
    rankable_df = table(spark, tables).withColumn("temperature", rankable_temperature())
    return aggregate(
        rankable_df, ["id"], ["seq"], Fold(TopK(2, "temperature double"), "temperature")
    )


ACCUMULATED_TOP_TWO_SQL = f"""
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY temperature DESC))::INT AS rank, temperature
    FROM sensor_readings WHERE {sql.RANKABLE} IS NOT NULL QUALIFY rank <= 2
"""


def user_aggregate_smoothing(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's exponentially smoothed temperature on a stream with a Python accumulator."""
    return aggregates.smooth_temperatures(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


USER_AGGREGATE_SMOOTHING_SQL = """
    SELECT id, count(*) AS cnt,
        list_reduce(list(temperature ORDER BY seq), lambda level, x: 0.9 * level + 0.1 * x) AS smoothed
    FROM sensor_readings WHERE isfinite(temperature) GROUP BY id
"""


def user_table_aggregate_top_k(spark: SparkSession, tables: str) -> DataFrame:
    """Find each sensor's five hottest readings on a stream with a Python table accumulator."""
    return aggregates.hottest_readings(
        open_table_feed(spark, tables), create_work_folder(spark)
    )


USER_TABLE_AGGREGATE_TOP_K_SQL = f"""
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq))::INT AS rank, temperature, ts, seq
    FROM sensor_readings WHERE {sql.RANKABLE} IS NOT NULL QUALIFY rank <= 5
"""


def user_aggregate_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Return the changelog of each sensor's mean temperature, computed on a stream with a Python accumulator."""
    with stream_job(open_table_feed(spark, tables), create_work_folder(spark)) as job:
        readings = job.rows.select("id", "seq", "temperature")
        changelog = log_aggregate_changes(
            job, "means", readings, Fold(Mean(), "temperature")
        )
    return changelog.read().withColumnRenamed("mean", "avg_temperature")


USER_AGGREGATE_CHANGELOG_SQL = sql.average_messages("sensor_readings")


def continuous_user_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Run three SQL queries over three streams and return each result row as JSON.

    The first query is append-only. The others are aggregations, so they emit add and retract messages.
    """
    streams = [
        NamedStream("readings", open_delivery_feed(spark, tables, "id")),
        NamedStream(
            "line_readings",
            open_table_feed(spark, tables, LINES),
            lambda lines: filter_valid_rows(parse_lines(lines)),
        ),
        NamedStream(
            "messages",
            open_topic_feed(spark, tables),
            lambda messages: decode_messages(messages, READING_SCHEMA),
        ),
    ]
    queries = {
        "converted": f"SELECT seq, to_fahrenheit(temperature) AS fahrenheit FROM line_readings WHERE id = '{SENSOR}'",
        "word_counts": "SELECT word, count(*) AS cnt FROM readings, LATERAL split_words(id) GROUP BY word",
        "faults": "SELECT partition_no, error, count(*) AS cnt FROM messages WHERE error IS NOT NULL GROUP BY ALL",
    }
    results = run_queries(
        streams,
        queries,
        create_work_folder(spark),
        {"to_fahrenheit": FAHRENHEIT, "split_words": ID_WORDS},
    )
    return union_labelled(
        "query", {name: _as_json(df) for name, df in results.items()}
    ).fillna(True, IS_ADD)


def _as_json(rows: DataFrame) -> DataFrame:
    metadata_cols = [name for name in ("batch_no", IS_ADD) if name in rows.columns]
    return rows.select(
        F.to_json(F.struct(*rows.drop(*metadata_cols).columns)).alias("result_row"),
        *metadata_cols,
    )
