"""Hadoop file system paths and temporary storage in the cluster's shared folder.

All output is written to a hidden staging path and then renamed, so readers never see partial writes.
Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Folders created by ``materialize`` while building the innermost ``transient`` result.
_TRANSIENT_FOLDERS: ContextVar[list[OwnedLocation]] = ContextVar("transient_folders")


class Location:
    """A file or folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str | int) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0] or ".")

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._hadoop
        return fs.isFile(path)

    def is_local(self) -> bool:
        return self._hadoop[0].getScheme() == "file"

    def children(self, prefix: str = "") -> list[Location]:
        """List the entries whose names start with ``prefix``. Return an empty list if the folder is missing."""
        fs, path = self._hadoop
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in sorted(names) if name.startswith(prefix)]

    def numbered(self, key: str) -> dict[int, Location]:
        """Return the entries named ``<key>=<number>``, indexed by number in ascending order."""
        entries = {
            int(child.name.partition("=")[2]): child
            for child in self.children(f"{key}=")
        }
        return dict(sorted(entries.items()))

    def create(self) -> Location:
        """Create this folder if it does not exist."""
        fs, path = self._hadoop
        if not fs.exists(path):
            fs.mkdirs(path)
        return self

    @contextmanager
    def draft(self) -> Iterator[OwnedLocation]:
        """Yield a new hidden staging path inside this folder. Anything left there is deleted on exit."""
        staging = OwnedLocation(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
        try:
            yield staging
        finally:
            staging.remove()

    def publish(self, write_fn: Callable[[Location], None]) -> OwnedLocation | None:
        """Call ``write_fn`` on a staging path, then rename it to this path. Do nothing if this path exists."""
        if self.exists():
            return None
        with self.parent.draft() as staging:
            write_fn(staging)
            return staging.move_to(self)

    def publish_json(self, value: Any) -> OwnedLocation | None:
        """Publish a small value, such as a watermark or model weights, as a JSON file."""

        def write_json(staging: Location) -> None:
            fs, path = staging._hadoop
            stream = fs.create(path, False)
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()

        return self.publish(write_json)

    def read_json(self) -> Any:
        fs, path = self._hadoop
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @cached_property
    def _hadoop(self):
        """The Hadoop ``FileSystem`` and ``Path`` JVM objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedLocation(Location):
    """A path created by the current run. Only owned paths can be moved or deleted."""

    def __truediv__(self, name: str | int) -> OwnedLocation:
        return OwnedLocation(self.spark, f"{self.path}/{name}")

    def move_to(self, target: Location) -> OwnedLocation:
        fs, path = self._hadoop
        if target.exists() or not fs.rename(path, target._hadoop[1]):
            raise OSError(f"could not move {self.path} to {target.path}")
        return OwnedLocation(self.spark, target.path)

    def remove(self) -> None:
        fs, path = self._hadoop
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._hadoop
        fs.deleteOnExit(path)


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="gaugeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Location(spark, path)


def create_work_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    folder = OwnedLocation(
        spark, f"{shared_folder(spark).path}/gaugeline-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that later passes survive executor loss."""
    spark = rows.sparkSession
    folder = OwnedLocation(spark, create_work_folder(spark))
    _TRANSIENT_FOLDERS.get([]).append(folder)
    path = f"{folder.path}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def transient(build: Callable[..., DataFrame], *arguments: Any) -> Iterator[DataFrame]:
    """Yield the result of ``build(*arguments)``. On exit, delete the tables that ``build`` materialized.

    Tables materialized in the body of the ``with`` block are kept.
    """
    folders: list[OwnedLocation] = []
    try:
        token = _TRANSIENT_FOLDERS.set(folders)
        try:
            df = build(*arguments)
        finally:
            _TRANSIENT_FOLDERS.reset(token)
        yield df
    finally:
        for folder in folders:
            folder.remove()
