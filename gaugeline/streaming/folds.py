"""Streaming aggregation with a user-defined accumulator, persisting state after every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gaugeline.operators.changelog import report_messages
from gaugeline.operators.folds import Fold, latest_report
from gaugeline.operators.merging import anti_join_on_keys
from gaugeline.operators.running import ColumnNames
from gaugeline.sinks.base import TableSink
from gaugeline.storage.tables import PartitionedTable, as_struct, key_bucket
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.job import StreamJob
from gaugeline.streaming.state import RunningState


def maintain_aggregate_table(
    job: StreamJob,
    name: str,
    df: DataFrame,
    fold: Fold,
    keys: ColumnNames = ("id",),
    order: ColumnNames = ("seq",),
) -> PartitionedTable:
    """Upsert the latest accumulator result for each key into the table ``name``, and return that table."""
    schema = StructType([*df.select(*keys).schema, *fold.result_schema])
    result_table = PartitionedTable(job.output / name, schema, key_bucket(*keys))
    accumulator_state = RunningState(job.state(name), keys, order, fold)

    def upsert_batch(batch: MicroBatch) -> None:
        state_df, buckets = accumulator_state.take_in(batch, batch.rows)
        unchanged_df = anti_join_on_keys(
            result_table.read(batch.id, buckets), state_df, keys
        )
        batch.submit(
            result_table.replace,
            fold.results(state_df, keys).unionByName(unchanged_df),
            batch.id,
            buckets,
        )

    job.on_batch(name, df, upsert_batch)
    return result_table


def log_aggregate_changes(
    job: StreamJob,
    name: str,
    df: DataFrame,
    fold: Fold,
    keys: ColumnNames = ("id",),
    order: ColumnNames = ("seq",),
) -> TableSink:
    """Append each row's changes to its key's aggregate to the changelog table ``name``, and return the sink."""
    change_seq, is_add = as_struct("change_seq bigint, is_add boolean")
    fields = [
        *df.select(*keys).schema,
        change_seq,
        *df.select(*order).schema,
        is_add,
        *fold.result_schema,
    ]
    changelog_sink = TableSink(job.output / name, StructType(fields), changelog=True)
    accumulator_state = RunningState(job.state(name), keys, order, fold)
    emitted_state = RunningState(
        job.state(f"{name}_sent"), keys, order, latest_report()
    )

    def append_changes(batch: MicroBatch) -> None:
        results_df = batch.cache(accumulator_state.advance(batch, batch.rows))
        batch.write(
            changelog_sink,
            report_messages(emitted_state.advance(batch, results_df), keys, order),
        )

    job.on_batch(name, df, append_changes)
    return changelog_sink
