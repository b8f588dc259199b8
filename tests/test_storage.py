"""Tests for tables updated incrementally by micro-batches and for the shared working directory."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeline.operators.merging import aggregate_merge
from gaugeline.sinks.base import DailySink, TableSink
from gaugeline.storage.locations import Location, materialize, create_work_folder
from gaugeline.storage.tables import MergeTable, SnapshotTable, VersionedValue, cached
from tests.compare import assert_rows

COUNTS_SCHEMA = "key int, n bigint"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def create_counts_table(location: Location) -> MergeTable:
    """Create a table of counts per key, partitioned by ``key div 10``. A count of zero deletes the key."""
    sum_counts = aggregate_merge(["key"], n=F.sum)
    return MergeTable(
        location,
        COUNTS_SCHEMA,
        lambda *dfs: sum_counts(*dfs).where("n != 0"),
        F.expr("key div 10"),
    )


def layout(path: Path, pattern: str) -> list[str]:
    return sorted(str(entry.relative_to(path)) for entry in path.glob(pattern))


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, folder, tmp_path
):
    table = create_counts_table(folder)
    table.write(spark.createDataFrame([(1, 1), (2, 1), (11, 1)], COUNTS_SCHEMA), 0)
    for _ in range(2):
        table.write(spark.createDataFrame([(1, 5)], COUNTS_SCHEMA), 1)
    assert_rows(
        spark.read.parquet(str(tmp_path / "version=1")).select("key"), [(1,), (2,)]
    )
    assert_rows(table.read(partitions=[1, 5]), [(11, 1)])
    assert_rows(table.read(), [(1, 6), (2, 1), (11, 1)])
    assert_rows(table.read(before=1), [(1, 1), (2, 1), (11, 1)])


def test_emptying_partition_does_not_restore_stale_rows(spark, folder):
    table = create_counts_table(folder)
    table.write(spark.createDataFrame([(1, 1), (11, 1)], COUNTS_SCHEMA), 0)
    table.write(spark.createDataFrame([(1, -1)], COUNTS_SCHEMA), 1)
    assert_rows(table.read(), [(11, 1)])


def test_cleanup_removes_superseded_versions_and_retains_live_versions(
    spark, folder, tmp_path
):
    table = create_counts_table(folder)
    for version, rows in enumerate([[(1, 1), (11, 1)], [(1, 1)], [(1, 1)], [(1, 1)]]):
        table.write(spark.createDataFrame(rows, COUNTS_SCHEMA), version)
    assert layout(tmp_path, "version=*") == ["version=0", "version=2", "version=3"]
    assert_rows(table.read(), [(1, 4), (11, 1)])


def test_cleanup_removes_only_versions_from_current_run(folder, tmp_path):
    VersionedValue(folder).write("from an earlier run", 0)
    value = VersionedValue(folder)
    for version in range(1, 5):
        value.write(version, version)
    assert layout(tmp_path, "version=*") == ["version=0", "version=3", "version=4"]
    assert (
        value.read(),
        value.read(before=4),
        value.read(before=0, default="none"),
    ) == (4, 3, "none")


def test_unwritten_tables_are_empty(folder):
    for table in (
        SnapshotTable(folder / "a", COUNTS_SCHEMA),
        create_counts_table(folder / "b"),
    ):
        assert table.read().dtypes == [("key", "int"), ("n", "bigint")]
        assert table.read().isEmpty()


def test_daily_sink_partitions_by_day_and_is_idempotent(spark, folder, tmp_path):
    sink = DailySink(folder, "key int", F.coalesce(F.expr("key div 10"), F.lit(-1)))
    for batch_id, keys in [(0, [1, None]), (1, [12]), (1, [12, 2])]:
        sink.write(spark.createDataFrame([(key,) for key in keys], "key int"), batch_id)
    assert layout(tmp_path, "day=*/*") == [
        "day=-1/batch=0",
        "day=0/batch=0",
        "day=0/batch=1",
        "day=1/batch=1",
    ]
    assert_rows(sink.read(), [(1,), (2,), (12,), (None,)])


def test_write_batches_is_idempotent_per_batch(spark, folder):
    sink = TableSink(folder, "key int")
    for rows in ([(1, 7)], [(1, 7), (2, 8), (3, 9)]):
        sink.write_batches(
            spark.createDataFrame(rows, "value int, delivery int"), "delivery"
        )
    assert_rows(sink.read(), [(1,), (2,), (3,)])
    assert_rows(sink.read_batch(8), [(2,)])


def test_cached_fails_fast_and_unpersists_on_materialization_error(spark):
    df = spark.range(1).select(F.raise_error("broken").cast("int"))
    with pytest.raises(Exception, match="broken"), cached(df):
        pass
    assert not df.is_cached


def test_work_folder_uses_configured_checkpoint_dir(spark):
    work_dir = Path(create_work_folder(spark))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_dir is None or work_dir.parent == Path(checkpoint_dir)
    assert create_work_folder(spark) != str(work_dir)
    assert all(
        work_dir.parent.name in file
        for file in materialize(spark.range(3)).inputFiles()
    )
