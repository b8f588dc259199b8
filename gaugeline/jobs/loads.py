"""Jobs that load raw lines and uploaded files into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.jobs.intake import Quarantine
from gaugeline.operators.parsing import (
    ERROR,
    filter_invalid_rows,
    filter_valid_rows,
    parse_lines,
    split_lines,
)
from gaugeline.operators.ranking import get_latest_rows
from gaugeline.readings import READING_SCHEMA, has_id, layout_time
from gaugeline.sinks.base import TableSink, save_table
from gaugeline.sinks.text import CsvSink
from gaugeline.sources.feeds import Feed
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import MergeTable, cached, hourly_bucket
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.job import stream_job

FILE_REPORT_SCHEMA = (
    "file_id bigint, line_count bigint, bad_lines bigint, first_bad_line bigint"
)
# Reports are range-partitioned by file id, so a batch scans only the partitions that cover its ids.
IDS_PER_PARTITION = 4096
BAD_FILE_SCHEMA = "file_id bigint, file_name string, body string, first_bad_line bigint"
BAD_FILE_LINE_SCHEMA = (
    "file_id bigint, file_name string, line_no bigint, line string, error string"
)


def load_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse stored lines into the ``readings`` table and quarantine invalid ones. Return one row per line."""
    parsed_df = parse_lines(lines)
    valid_df = save_table(
        filter_valid_rows(parsed_df).select("seq", "id", "ts", "temperature"),
        output,
        "readings",
    )
    invalid_df = save_table(
        filter_invalid_rows(parsed_df).select("seq", "file_name", "line", ERROR),
        output,
        "quarantine",
    )
    return valid_df.unionByName(
        invalid_df.select("seq", ERROR), allowMissingColumns=True
    )


def export_readings(readings: DataFrame, output: str) -> DataFrame:
    """Export readings to the CSV folder ``export`` and read them back.

    Readings whose id contains a line break cannot be written on one line and go to the ``set_aside`` table.
    """
    sink = CsvSink(Location(readings.sparkSession, output) / "export", READING_SCHEMA)
    save_table(readings.where(~sink.fits()), output, "set_aside")
    sink.write(readings.where(sink.fits()).select("id", "ts", "temperature"))
    return sink.read()


def append_deliveries(readings: DataFrame, output: str) -> DataFrame:
    """Append each delivery once to the registered table ``sensor_history``, which uses different column names."""
    spark = readings.sparkSession
    history_sink = TableSink(
        Location(spark, output) / "sensor_history",
        "sensor string, temp double, epoch_seconds bigint",
    )
    history_sink.write_batches(
        readings.select("id", "temperature", "ts", "delivery"), "delivery"
    )
    return spark.table(history_sink.register())


def load_files(files: Feed, output: str) -> DataFrame:
    """Load or reject each uploaded file as a whole and report on it. Each ``file_id`` is loaded at most once.

    Files with no invalid lines are loaded into ``readings``; other files are written to ``quarantine`` in full.
    Each line is parsed once, and rows are anti-joined only against the ids of the few skipped files.
    """
    with stream_job(files, output) as job:
        partition_expr = F.expr(f"file_id DIV {IDS_PER_PARTITION}")
        report_table = MergeTable(
            job.output / "report",
            FILE_REPORT_SCHEMA,
            lambda existing_df, new_df: existing_df.union(new_df),
            partition_expr,
        )
        readings_sink = TableSink(
            job.output / "readings", f"file_id bigint, line_no bigint, {READING_SCHEMA}"
        )
        quarantine = TableSink(job.output / "quarantine", BAD_FILE_SCHEMA)
        is_accepted = F.col("bad_lines") == 0

        def process_batch(batch: MicroBatch) -> None:
            parsed_df = parse_lines(
                split_lines(batch.rows.select("file_id", "body"), keep_empty=True)
            )
            parsed_df = batch.cache(parsed_df.drop("line"), filled=False)
            partitions = report_table.partitions_of(batch.rows)
            processed_ids_df = report_table.read(batch.id, partitions).select(
                "file_id", F.lit(True).alias("known")
            )
            file_status_df = batch.cache(
                _summarise_file_errors(parsed_df).join(
                    processed_ids_df, "file_id", "left"
                )
            )
            is_new = F.isnull("known")
            skipped_ids_df = file_status_df.where(~(is_new & is_accepted)).select(
                "file_id"
            )
            rejected_df = file_status_df.where(is_new & ~is_accepted).select(
                "file_id", "first_bad_line"
            )
            accepted_df = parsed_df.where("line_no IS NOT NULL").join(
                skipped_ids_df, "file_id", "anti"
            )
            batch.submit(
                report_table.write,
                file_status_df.where(is_new).drop("known"),
                batch.id,
                partitions,
            )
            batch.write(readings_sink, accepted_df.select(*readings_sink.schema.names))
            batch.write(
                quarantine,
                batch.rows.join(rejected_df, "file_id").select(
                    *quarantine.schema.names
                ),
            )

        job.on_batch("files", job.rows, process_batch)
    loaded_counts_df = (
        readings_sink.read().groupBy("file_id").agg(F.count("*").alias("loaded"))
    )
    return (
        report_table.read()
        .withColumn("accepted", is_accepted)
        .join(loaded_counts_df, "file_id", "left")
        .fillna(0, "loaded")
    )


def _summarise_file_errors(parsed_df: DataFrame) -> DataFrame:
    invalid_line_no = F.when(F.col(ERROR).isNotNull(), F.col("line_no"))
    return parsed_df.groupBy("file_id").agg(
        F.count("line_no"),
        F.count(invalid_line_no).alias("bad_lines"),
        F.min(invalid_line_no).alias("first_bad_line"),
    )


def merge_files(files: DataFrame, output: str, *, history: DataFrame) -> DataFrame:
    """Upsert uploaded logs into the ``readings`` table, inserting missing readings and correcting existing ones.

    The table is keyed by ``id`` and ``ts`` and seeded from ``history`` on the first run. Duplicate keys
    resolve to the last line of the latest upload. Return the table with each row's ``outcome`` for this
    merge: 'inserted', 'updated' or 'unchanged'.
    """
    keys = ["id", "ts"]
    output_dir = Location(files.sparkSession, output)
    schema = f"{READING_SCHEMA}, inserted_in bigint, changed_in bigint"
    table = MergeTable(
        output_dir / "readings",
        schema,
        _upsert_temperatures,
        hourly_bucket(layout_time(), "id"),
    )
    if table.last_version() is None:
        seed_df = history.where(has_id() & F.col("ts").isNotNull()).select(
            *keys, "temperature", "seq"
        )
        table.write(
            get_latest_rows(seed_df, keys, ["seq"]).withColumn("version", F.lit(0)),
            0,
            table.partitions_of(seed_df),
        )

    version = table.last_version() + 1
    with cached(parse_lines(split_lines(files))) as parsed_df:
        Quarantine(output_dir, BAD_FILE_LINE_SCHEMA).write(parsed_df, version)
        uploaded_df = filter_valid_rows(parsed_df).select(
            *keys, "temperature", "file_id", "line_no"
        )
        latest_df = get_latest_rows(
            uploaded_df, keys, ["file_id", "line_no"]
        ).withColumn("version", F.lit(version))
        table.write(latest_df, version, table.partitions_of(uploaded_df))

    outcome = (
        F.when(F.col("inserted_in") == version, "inserted")
        .when(F.col("changed_in") == version, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(*keys, "temperature", outcome.alias("outcome"))


def _upsert_temperatures(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert temperatures, recording the versions in which each row was inserted and last changed."""
    source_df = updates.select(
        "id",
        "ts",
        F.col("temperature").alias("offered"),
        F.col("version").cast("bigint"),
    )
    is_new = F.col("inserted_in").isNull()
    is_changed = F.col("version").isNotNull() & (
        is_new | ~F.col("offered").eqNullSafe(F.col("temperature"))
    )
    return stored.join(source_df, ["id", "ts"], "full").withColumns(
        {
            "temperature": F.when(is_changed, F.col("offered")).otherwise(
                F.col("temperature")
            ),
            "inserted_in": F.coalesce("inserted_in", "version"),
            "changed_in": F.when(is_changed, F.col("version")).otherwise(
                F.col("changed_in")
            ),
        }
    )
