"""Spark settings applied when a streaming query starts."""

from gaugeline.storage.locations import Location

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB state is not limited by heap size, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Let Spark coalesce small shuffle partitions in cached micro-batches, as it does for uncached ones.
CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# On a local disk, the default checkpoint file manager spawns several shell commands per file, and
# Hadoop already writes checksums.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def required_settings(chained: bool, no_data_batches: bool) -> dict[str, str]:
    """Return the settings required for correct results.

    With ``chained`` stateful operators, Spark detects late rows using the previous batch's watermark;
    other queries use the current one. ``no_data_batches`` emit closed windows without waiting for input.
    """
    return {
        "spark.sql.streaming.statefulOperator.allowMultiple": str(chained).lower(),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(no_data_batches).lower(),
    }


def preferred_settings(checkpoint: Location) -> dict[str, str]:
    """Return defaults for storing state and progress at ``checkpoint``. User settings take precedence."""
    settings = (
        STATE_STORE_SETTINGS
        | CACHE_SETTINGS
        | (LOCAL_DISK_SETTINGS if checkpoint.is_local() else {})
    )
    spark_context = checkpoint.spark.sparkContext
    if spark_context.master.startswith("local"):
        # Each shuffle partition has its own state store, and the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(spark_context.defaultParallelism)
    return settings
