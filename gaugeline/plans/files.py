"""Queries that ingest raw lines and files and write to table, CSV and text sinks."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import loads, routing
from gaugeline.operators.parsing import split_lines
from gaugeline.plans import sql_parts as sql
from gaugeline.plans.inputs import FILES, LINES, SENSOR, open_table_feed, table
from gaugeline.sinks.base import TableSink
from gaugeline.sinks.text import CsvSink, TextSink
from gaugeline.storage.locations import Location, create_work_folder
from gaugeline.streaming.job import stream_job


def text_source_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Split each uploaded file into numbered lines, handling both LF and CRLF line endings."""
    return split_lines(table(spark, tables, FILES).select("file_id", "body"))


TEXT_SOURCE_LINES_SQL = f"SELECT * FROM {sql.FILE_LINES}"


def parse_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each raw line into a typed reading, or record its parse error."""
    return loads.load_lines(table(spark, tables, LINES), create_work_folder(spark))


PARSE_READINGS_SQL = f"""
    SELECT *, NULL AS error FROM {sql.LINE_READINGS}
    UNION ALL BY NAME SELECT seq, error FROM {sql.parsed_lines("sensor_lines")} WHERE error IS NOT NULL
"""


def strict_file_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load uploaded files, rejecting any file with a malformed line, and return the load report."""
    return loads.load_files(
        open_table_feed(spark, tables, FILES), create_work_folder(spark)
    )


STRICT_FILE_LOAD_SQL = f"""
    SELECT file_id, count(line_no) AS line_count, count(error) AS bad_lines,
        min(line_no) FILTER (error IS NOT NULL) AS first_bad_line,
        bad_lines = 0 AS accepted, if(accepted, line_count, 0) AS loaded
    FROM sensor_files LEFT JOIN {sql.parsed_lines(sql.FILE_LINES)} USING (file_id) GROUP BY file_id
"""


def backfill_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the uploaded logs into the stored readings and return each row with its merge outcome."""
    return loads.merge_files(
        table(spark, tables, FILES),
        create_work_folder(spark),
        history=table(spark, tables),
    )


BACKFILL_MERGE_SQL = f"""
    WITH kept AS (
        SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY seq DESC) = 1),
    uploaded AS (
        SELECT * FROM {sql.parsed_lines(sql.FILE_LINES)} WHERE error IS NULL
        QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY file_id DESC, line_no DESC) = 1)
    SELECT id, ts, coalesce(uploaded.temperature, kept.temperature) AS temperature,
        CASE WHEN seq IS NULL THEN 'inserted'
             WHEN file_id IS NOT NULL AND uploaded.temperature IS DISTINCT FROM kept.temperature THEN 'updated'
             ELSE 'unchanged' END AS outcome
    FROM kept FULL JOIN uploaded USING (id, ts)
"""


def csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the readings to headerless CSV files and read them back."""
    return loads.export_readings(table(spark, tables), create_work_folder(spark))


FITS_ON_A_LINE = r"(id IS NULL OR NOT regexp_matches(id, '[\r\n]'))"
CSV_ROUND_TRIP_SQL = f"SELECT nullif(id, '') AS id, ts, temperature FROM sensor_readings WHERE {FITS_ON_A_LINE}"


def csv_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Stream every sensor's temperatures to a CSV sink and return the output lines."""
    with stream_job(open_table_feed(spark, tables), create_work_folder(spark)) as job:
        sink = CsvSink(job.output / "temperatures", "id string, temperature double")
        job.insert_into(sink, job.rows.where(sink.fits()).select("id", "temperature"))
    return sink.lines()


ID_IN_FILE = sql.quote_csv_field("id", needs_quotes=r'^$|^\x{FEFF}|[,"]')
CSV_SINK_SQL = f"""
    SELECT concat({ID_IN_FILE}, ',', {sql.format_double("temperature")}) AS line
    FROM sensor_readings WHERE {FITS_ON_A_LINE}
"""


def insert_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """Append each delivery to a named table, matching columns by position, and return the table."""
    return loads.append_deliveries(table(spark, tables), create_work_folder(spark))


INSERT_BY_POSITION_SQL = 'SELECT id AS sensor, temperature AS "temp", ts AS epoch_seconds FROM sensor_readings'


def insert_into(spark: SparkSession, tables: str) -> DataFrame:
    """Insert a stream into a named table, matching columns by position, and return the table."""
    with stream_job(open_table_feed(spark, tables), create_work_folder(spark)) as job:
        sink = TableSink(
            job.output / "sensor_temperatures", "sensor string, temp double"
        )
        job.insert_into(sink, job.rows.select("id", "temperature"))
    return spark.table(sink.register())


INSERT_INTO_SQL = 'SELECT id AS sensor, temperature AS "temp" FROM sensor_readings'


def tagged_text_output(spark: SparkSession, tables: str) -> DataFrame:
    """Write all readings to a text sink with the tag 'result' and return the output lines."""
    readings = table(spark, tables).select("id", "ts", "temperature")
    sink = TextSink(
        Location(spark, create_work_folder(spark)) / "printed",
        readings.schema,
        tag="result",
    )
    sink.write(readings)
    return sink.lines()


PRINTED_READING = rf"""concat_ws(',',
    coalesce(regexp_replace(id, '[\r\n]', ' ', 'g'), 'null'),
    coalesce(ts::VARCHAR, 'null'),
    coalesce({sql.format_double("temperature")}, 'null'))"""
TAGGED_TEXT_OUTPUT_SQL = (
    f"SELECT 'result> ' || {PRINTED_READING} AS line FROM sensor_readings"
)


def printed_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all readings to a text sink with the tag 'live' and return the output lines."""
    with stream_job(open_table_feed(spark, tables), create_work_folder(spark)) as job:
        readings = job.rows.select("id", "ts", "temperature")
        sink = TextSink(job.output / "printed", readings.schema, tag="live")
        job.insert_into(sink, readings)
    return sink.lines()


PRINTED_STREAM_SQL = (
    f"SELECT 'live> ' || {PRINTED_READING} AS line FROM sensor_readings"
)


def append_only_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Report which of three query results each append-only sink type accepts, and the number of rows written."""
    return routing.offer_to_sinks(
        open_table_feed(spark, tables), create_work_folder(spark), sensor_id=SENSOR
    )


APPEND_ONLY_GUARD_SQL = f"""
    SELECT result_name, unnest(['append_stream', 'file', 'topic']) AS sink_name, accepted, rows_written
    FROM (
        SELECT 'filter', true, count(*) FROM sensor_readings WHERE id = '{SENSOR}'
        UNION ALL SELECT 'tumble', true, count(*) FROM (SELECT DISTINCT id, ts // 10 FROM {sql.TIMED_READINGS})
        UNION ALL SELECT 'count', false, 0) AS results(result_name, accepted, rows_written)
"""
