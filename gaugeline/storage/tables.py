"""Versioned Parquet tables updated by micro-batches.

Plain Parquet cannot be updated in place, so each batch publishes its changed partitions under
``version=<batch id>``. A batch replayed after a restart skips the write if that version exists, and can
still read the previous version. Together, these provide exactly-once updates.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.storage.locations import Location, OwnedLocation

Schema = str | StructType

KEY_BUCKETS = 1024
BUCKETS_PER_HOUR = 64
# Maximum number of partitions in the IN filter pushed down to the Parquet reader.
MAX_LISTED_PARTITIONS = 32


def as_struct(schema: Schema) -> StructType:
    """Parse a DDL string into a ``StructType``, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a small number of rows."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def read_folders(
    spark: SparkSession,
    folders: Iterable[Location],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Recursively read all files under ``folders`` with an explicit schema."""
    paths = [folder.path for folder in folders]
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.load(paths, file_format, schema, recursiveFileLookup=True)


@contextmanager
def cached(rows: DataFrame, filled: bool = True) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly: if concurrent queries populated it and one were cancelled, the others would
    hang. Pass ``filled=False`` only if the first action runs alone and reads every row.
    """
    try:
        rows.persist()
        if filled:
            rows.select().write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


def key_bucket(*keys: str) -> Column:
    """Return a hash partition expression for tables with a few rows per key."""
    return F.pmod(F.xxhash64(*keys), KEY_BUCKETS)


def hourly_bucket(seconds: Column, *keys: str) -> Column:
    """Return a partition expression on hour and key hash, so growing tables avoid rewriting old hours."""
    return F.floor(seconds / 3600) * BUCKETS_PER_HOUR + F.pmod(
        F.xxhash64(*keys), BUCKETS_PER_HOUR
    )


def collect_partition_values(rows: DataFrame, partition_expr: Column) -> list:
    """Collect the distinct partition values of ``rows`` to the driver."""
    return [row[0] for row in rows.select(partition_expr).distinct().collect()]


def find_superseded_versions(folder: Location) -> Iterator[Location]:
    """Recursively find the versions under a job's output that are no longer needed for reads or replays.

    A run deletes only the versions it wrote, so the final versions of earlier runs are left for the owner to clean up.
    """
    versions = folder.numbered("version")
    live_versions = set(list(versions)[-2:])
    for manifest in [
        versions[number] / "_holders"
        for number in live_versions
        if not versions[number].is_file()
    ]:
        if manifest.exists():
            live_versions.update(version for _, version in manifest.read_json())
    yield from (
        path for number, path in versions.items() if number not in live_versions
    )
    for child in folder.children():
        if "=" not in child.name and child.name != "_progress" and not child.is_file():
            yield from find_superseded_versions(child)


def _newest(folder: Location, before: int | None) -> list[Location]:
    """Return the latest version in ``folder``, earlier than ``before`` if given, as a list of at most one path."""
    return [
        path
        for version, path in folder.numbered("version").items()
        if before is None or version < before
    ][-1:]


class _VersionStore:
    """A folder of numbered versions, each superseding the previous one."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._written: list[OwnedLocation] = []

    def _retain(self, published: OwnedLocation | None) -> None:
        """Retain only the last two versions written by this run: the latest and the one its replay would read."""
        if published:
            self._written.append(published)
        while len(self._written) > 2:
            self._written.pop(0).remove()


class VersionedValue(_VersionStore):
    """A small value, such as a watermark, persisted across micro-batches."""

    def read(self, before: int | None = None, default: Any = None) -> Any:
        latest = _newest(self.folder, before)
        return latest[0].read_json() if latest else default

    def write(self, value: Any, version: int) -> None:
        self._retain((self.folder / f"version={version}").publish_json(value))


class SnapshotTable(_VersionStore):
    """A table that is fully overwritten by each version. Intended for data from recent batches only."""

    def __init__(self, folder: Location, schema: Schema):
        super().__init__(folder)
        self.schema = as_struct(schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the start of batch ``before``."""
        return read_folders(
            self.folder.spark, _newest(self.folder, before), self.schema
        )

    def write(self, rows: DataFrame, version: int) -> None:
        target = self.folder / f"version={version}"
        self._retain(
            target.publish(
                lambda staging: rows.select(*self.schema.names).write.parquet(
                    staging.path
                )
            )
        )


class PartitionedTable:
    """A table in which each version overwrites a subset of the partitions.

    ``partition_expr`` derives an integer from the key. A version's partitions share its files, sorted by that
    value, which allows fine-grained partitioning without creating small files. Each version has a manifest
    (``_holders``) that maps every partition to the version storing it.
    """

    def __init__(self, folder: Location, schema: Schema, partition_expr: Column):
        self.folder = folder
        self.schema = as_struct(schema)
        self._partition = partition_expr
        self._written: dict[int, OwnedLocation] = {}

    def last_version(self) -> int | None:
        return max(self.folder.numbered("version"), default=None)

    def partitions_of(self, updates_df: DataFrame) -> list[int]:
        return collect_partition_values(updates_df, self._partition)

    def read(
        self, before: int | None = None, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally as of the start of batch ``before`` and pruned to ``partitions``."""
        spark, manifest = self.folder.spark, self._holders(before)
        if partitions is not None:
            manifest = {
                partition: manifest[partition]
                for partition in partitions
                if partition in manifest
            }
        if not manifest:
            return create_empty_df(spark, self.schema)
        meta_schema = as_struct("_part bigint, _version bigint")
        folders = (
            self.folder / f"version={version}" for version in set(manifest.values())
        )
        df = read_folders(spark, folders, StructType([*self.schema, *meta_schema]))
        partition = F.col("_part")
        use_in_filter = len(manifest) <= MAX_LISTED_PARTITIONS
        predicate = (
            partition.isin(*manifest)
            if use_in_filter
            else partition.between(min(manifest), max(manifest))
        )
        manifest_df = F.broadcast(create_small_df(spark, manifest.items(), meta_schema))
        return (
            df.where(predicate)
            .join(manifest_df, meta_schema.names, "left_semi")
            .drop(*meta_schema.names)
        )

    def replace(self, rows: DataFrame, version: int, partitions: list[int]) -> None:
        """Overwrite ``partitions`` with ``rows``."""
        prev_manifest = self._holders(version)

        def write_version(staging: Location) -> None:
            meta_cols = self._partition.cast("bigint").alias("_part"), F.lit(
                version
            ).cast("bigint").alias("_version")
            if partitions:
                rows.select(*self.schema.names, *meta_cols).sortWithinPartitions(
                    "_part"
                ).write.parquet(staging.path)
            (staging / "_holders").publish_json(
                list((prev_manifest | dict.fromkeys(partitions, version)).items())
            )

        if published := (self.folder / f"version={version}").publish(write_version):
            # Delete versions written by this run that are no longer needed, even to replay this version.
            for superseded in self._written.keys() - prev_manifest.values():
                self._written.pop(superseded).remove()
            self._written[version] = published

    def _holders(self, before: int | None) -> dict[int, int]:
        latest = _newest(self.folder, before)
        return dict((latest[0] / "_holders").read_json()) if latest else {}


class MergeTable(PartitionedTable):
    """A keyed table that supports merges. ``merge_fn(existing_df, updates_df)`` rebuilds the affected partitions."""

    def __init__(
        self,
        folder: Location,
        schema: Schema,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_expr: Column,
    ):
        super().__init__(folder, schema, partition_expr)
        self._merge = merge_fn

    def write(
        self, updates_df: DataFrame, version: int, partitions: list[int] | None = None
    ) -> None:
        """Merge ``updates_df`` into the table. Pass its ``partitions``, if known, to avoid an extra scan."""
        affected_partitions = (
            self.partitions_of(updates_df) if partitions is None else partitions
        )
        self.replace(
            self._merge(self.read(version, affected_partitions), updates_df),
            version,
            affected_partitions,
        )
