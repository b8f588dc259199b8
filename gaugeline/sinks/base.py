"""Base sinks with positional column binding and append-only validation."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gaugeline.errors import SchemaMismatchError, UpdatingResultError
from gaugeline.operators.changelog import IS_ADD
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import Schema, as_struct, read_folders


class Sink(ABC):
    """Base class for append-only sinks.

    Add and retract messages are rejected unless ``changelog`` is set, because readers would
    interpret a retraction as another inserted row.
    """

    def __init__(self, name: str, schema: Schema, changelog: bool = False):
        self.name = name
        self.schema = as_struct(schema)
        self.changelog = changelog

    def bind(self, df: DataFrame) -> DataFrame:
        """Validate the column count and types of ``df``, then apply the sink's column names by position."""
        if IS_ADD in df.columns and not self.changelog:
            raise UpdatingResultError(
                f"sink '{self.name}' only appends, and cannot take add and withdraw messages"
            )
        actual_types = [dtype for _, dtype in df.dtypes]
        expected_types = [field.dataType.simpleString() for field in self.schema]
        if actual_types != expected_types:
            raise SchemaMismatchError(
                f"sink '{self.name}' takes ({', '.join(expected_types)}), but the result has ({', '.join(actual_types)})"
            )
        return df.toDF(*self.schema.names)

    @abstractmethod
    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch DataFrame. For streaming writes, see ``StreamJob.insert_into``."""


class FolderSink(Sink):
    """A file-based sink, named after its folder, that stores each write in a ``batch=<id>`` subfolder."""

    def __init__(self, folder: Location, schema: Schema, changelog: bool = False):
        super().__init__(folder.name, schema, changelog)
        self.folder = folder

    def write(self, df, batch_id=None):
        """Append ``df`` atomically. Writes are idempotent for a given ``batch_id``."""
        bound_df = self.bind(df)
        target = self.batch_folder(
            uuid.uuid4().int >> 65 if batch_id is None else batch_id
        )
        target.publish(lambda staging_folder: self._save(bound_df, staging_folder.path))

    def batch_folder(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"

    def batch_folders(self, before: int | None = None) -> list[Location]:
        batches = self.folder.numbered("batch")
        return [
            folder
            for batch_id, folder in batches.items()
            if before is None or batch_id < before
        ]

    def register(self) -> str:
        """Register the sink's current contents as a temporary view named after the sink, and return that name."""
        self.read().createOrReplaceTempView(self.name)
        return self.name

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the sink's contents."""

    @abstractmethod
    def _save(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame already bound to the sink's schema to a new folder."""


class TableSink(FolderSink):
    """A sink backed by a Parquet table."""

    def read(self, before: int | None = None):
        """Read the table, optionally limited to batches with an id less than ``before``."""
        return read_folders(self.folder.spark, self.batch_folders(before), self.schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        return read_folders(
            self.folder.spark, [self.batch_folder(batch_id)], self.schema
        )

    def write_batches(self, df: DataFrame, batch_id: str) -> None:
        """Write one batch per value of the column named by ``batch_id`` in a single pass, skipping existing batches."""
        self.bind(df.drop(batch_id))
        new_batches_df = df.where(
            ~F.col(batch_id).isin(list(self.folder.numbered("batch")))
        )
        with self.folder.draft() as staging_folder:
            bound_df = new_batches_df.select(*df.drop(batch_id).columns, batch_id).toDF(
                *self.schema.names, "batch"
            )
            bound_df.write.partitionBy("batch").parquet(staging_folder.path)
            for partition in staging_folder.children("batch="):
                partition.move_to(self.folder / partition.name)

    def _save(self, df, path):
        df.write.parquet(path)


class DailySink(Sink):
    """A Parquet table partitioned by ``day``, with a ``batch=<id>`` subfolder for each write to a partition."""

    def __init__(self, folder: Location, schema: Schema, day_expr: Column):
        super().__init__(folder.name, schema)
        self.folder = folder
        self._day = day_expr

    def read(self) -> DataFrame:
        return read_folders(
            self.folder.spark, self.folder.children("day="), self.schema
        )

    def write(self, df: DataFrame, batch_id: int):
        """Append ``df``. Retrying a ``batch_id`` adds only the partitions that an interrupted write missed."""
        with self.folder.draft() as staging_folder:
            self.bind(df).withColumn("day", self._day).write.partitionBy("day").parquet(
                staging_folder.path
            )
            for partition in staging_folder.children("day="):
                target = (self.folder / partition.name).create() / f"batch={batch_id}"
                if not target.exists():
                    partition.move_to(target)


def deduplicate_column_names(
    schema: StructType, before: str | None = None, after: str | None = None
) -> StructType:
    """Place ``schema`` between ``before`` and ``after``, numbering its fields on case-insensitive name collisions."""
    fields, trailing_fields = (
        list(as_struct(ddl)) if ddl else [] for ddl in (before, after)
    )
    used_names = {field.name.lower() for field in fields + trailing_fields}
    for field in schema:
        candidates = (
            f"{field.name}_{suffix}" if suffix > 1 else field.name
            for suffix in range(1, len(used_names) + 2)
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        fields.append(StructField(name, field.dataType))
    return StructType(fields + trailing_fields)


def save_table(df: DataFrame, output_path: str, name: str) -> DataFrame:
    """Atomically write ``df`` as a new table ``name`` under ``output_path`` and return its contents."""
    spark = df.sparkSession
    table_folder = Location(spark, output_path) / name
    if not table_folder.publish(
        lambda staging_folder: df.write.parquet(staging_folder.path)
    ):
        raise FileExistsError(
            f"{table_folder.path} exists already; choose a new output folder"
        )
    return read_folders(spark, [table_folder], df.schema)
