"""Batch and streaming readers for text and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gaugeline.storage.locations import Location
from gaugeline.storage.tables import Schema

# Headerless CSV with quotes escaped by doubling and infinities spelled out. A malformed record fails the read.
CSV_OPTIONS = {
    "mode": "FAILFAST",
    "escape": '"',
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``file_name`` and ``line``, without line terminators."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return text_df.select(F.col("_metadata.file_name"), F.col("value").alias("line"))


def read_csv(
    spark: SparkSession, path: str, schema: Schema, streaming: bool = False
) -> DataFrame:
    """Read the headerless CSV files under ``path`` with an explicit schema.

    Spark validates only the fields that a query uses. To validate whole records, pass lines to ``decode_csv``.
    """
    return _read_files(spark, path, schema, "csv", streaming)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: Schema,
    file_format: str = "csv",
    streaming: bool = False,
) -> None:
    """Register external files as a temporary view for use with SQL and ``spark.table``."""
    _read_files(spark, path, schema, file_format, streaming).createOrReplaceTempView(
        name
    )


def _read_files(
    spark: SparkSession, path: str, schema: Schema, file_format: str, streaming: bool
) -> DataFrame:
    reader = (
        (spark.readStream if streaming else spark.read)
        .format(file_format)
        .schema(schema)
    )
    reader = reader.options(
        recursiveFileLookup=True, **(CSV_OPTIONS if file_format == "csv" else {})
    )
    return (
        stream_files(reader, Location(spark, path)) if streaming else reader.load(path)
    )


def stream_files(
    reader: DataStreamReader, source: Location, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive in a folder, oldest first, or stream a single file."""
    # By default Spark ignores files over a week older than the newest one, which could drop delayed uploads.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark streams only folders and globs, so pass a single file as a glob that matches only that file.
    return reader.load(
        f"{source.path[:-1]}[{source.path[-1]}]" if source.is_file() else source.path
    )
