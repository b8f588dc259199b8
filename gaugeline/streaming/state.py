"""Ordered, per-key stateful streaming operators.

Spark's per-key state API passes all of a key's rows, unsorted, to one Python call, which does not scale
to hot keys. These classes instead apply the sliced table operators to each micro-batch, and persist the
few rows per key that the next batch needs in a state table. A batch reads and rewrites only the buckets
containing its keys. Batches must arrive in the operator's sort order; rows within a batch may be unordered.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.errors import ArrivalOrderError
from gaugeline.functions.sums import collect_digit_positions
from gaugeline.operators.merging import semi_join_on_keys, anti_join_on_keys
from gaugeline.operators.moving import RowWindow
from gaugeline.operators.running import (
    Average,
    ColumnNames,
    RunningAggregate,
    with_running_aggregate,
    summarise,
)
from gaugeline.operators.slicing import get_min_slice_rows, get_max_task_rows
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import PartitionedTable, VersionedValue, key_bucket
from gaugeline.streaming.batch import MicroBatch
from gaugeline.streaming.event_time import WatermarkBuffer, Watermarks, WatermarkTracker

BEFORE_FIRST_BATCH = -1


class ArrivalOrderValidator:
    """Rejects a micro-batch that is out of order by ``seq``, before it can modify any state."""

    def __init__(self, state_dir: Location):
        self._highest = VersionedValue(state_dir)

    def check(
        self, batch: MicroBatch, min_seq: int | None, max_seq: int | None
    ) -> None:
        if min_seq is None:
            return
        previous_max_seq = self._highest.read(before=batch.id)
        if previous_max_seq is not None and min_seq <= previous_max_seq:
            raise ArrivalOrderError(
                f"micro-batch {batch.id} goes back to seq {min_seq} after seq {previous_max_seq}; "
                "date the files in order of seq, or read them in one batch, and use a new output"
            )
        batch.submit(self._highest.write, max_seq, batch.id)


@dataclass(frozen=True)
class _BatchScope:
    """A batch's key ``buckets``, their ``stored`` state rows, and the batch's ``latest`` ordering value.

    ``quiet`` is true if the batch has no hot keys and fits in one task.
    """

    buckets: list[int]
    stored: DataFrame
    quiet: bool
    latest: int | None


class _KeyedState:
    def __init__(self, state_dir: Location, keys: ColumnNames, order: ColumnNames):
        self._keys = keys
        self._order = order
        self._table = PartitionedTable(state_dir, StructType(), key_bucket(*keys))
        self._arrivals = (
            ArrivalOrderValidator(state_dir / "highest_seq")
            if list(order) == ["seq"]
            else None
        )

    def _reach(
        self, batch: MicroBatch, df: DataFrame, order_expr: str | None = None
    ) -> _BatchScope:
        """Compute the batch's scope and validate any ``seq`` ordering with a single per-bucket aggregation."""
        order_col = F.expr(order_expr) if order_expr else F.col(self._order[0])
        stats = (
            df.groupBy(key_bucket(*self._keys))
            .agg(F.count("*"), F.min(order_col), F.max(order_col))
            .collect()
        )
        buckets, counts, min_values, max_values = (
            map(list, zip(*stats)) if stats else ([], [0], [None], [None])
        )
        if self._arrivals:
            self._arrivals.check(batch, min(min_values), max(max_values))
        is_small = max(counts) < get_min_slice_rows(df.sparkSession) and sum(
            counts
        ) <= get_max_task_rows(df.sparkSession)
        return _BatchScope(
            buckets, self._table.read(batch.id, buckets), is_small, max(max_values)
        )


class RunningState(_KeyedState):
    """Maintains a running aggregate across micro-batches, storing one state row per key."""

    def __init__(
        self,
        state_dir: Location,
        keys: ColumnNames,
        order: ColumnNames,
        aggregate: RunningAggregate,
    ):
        super().__init__(state_dir, keys, order)
        self.aggregate = aggregate

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the state by aggregating ``history_df``, unless state already exists."""
        if self._table.last_version() is None:
            self._adapt(history_df, BEFORE_FIRST_BATCH)
            state_df = summarise(history_df, self._keys, self._order, self.aggregate)
            self._table.replace(
                state_df, BEFORE_FIRST_BATCH, self._table.partitions_of(history_df)
            )

    def advance(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Update the state and return ``df`` with its running aggregate, like ``with_running_aggregate``."""
        self._adapt(df, batch.id)
        scope = self._reach(batch, df)
        batch.submit(self._save, batch, df, scope, self._summaries(df, scope))
        return with_running_aggregate(
            df,
            self._keys,
            self._order,
            self.aggregate,
            self._start_for(df, scope),
            scope.quiet,
        )

    def take_in(self, batch: MicroBatch, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Update the state with ``df``, and return the new per-key aggregates and the affected buckets."""
        self._adapt(df, batch.id)
        scope = self._reach(batch, df)
        state_df = batch.cache(self._summaries(df, scope), filled=False)
        self._save(batch, df, scope, state_df)
        return state_df, scope.buckets

    def summary_after(
        self, batch: MicroBatch, df: DataFrame, among: Column
    ) -> DataFrame:
        """Aggregate ``df`` on top of the state rows matching the predicate ``among``, without updating the state."""
        return summarise(
            df,
            self._keys,
            self._order,
            self.aggregate,
            self._table.read(batch.id).where(among),
        )

    def _adapt(self, df: DataFrame, version: int) -> None:
        self._table.schema = (
            self.aggregate.lift(df).select(*self._keys, *self.aggregate.columns).schema
        )

    def _start_for(self, df: DataFrame, scope: _BatchScope) -> DataFrame:
        """Return the initial state. Other keys in the buckets pass through the aggregate, unless it runs in Python."""
        return (
            semi_join_on_keys(scope.stored, df, self._keys)
            if self.aggregate.in_python
            else scope.stored
        )

    def _summaries(self, df: DataFrame, scope: _BatchScope) -> DataFrame:
        return summarise(
            df,
            self._keys,
            self._order,
            self.aggregate,
            self._start_for(df, scope),
            scope.quiet,
        )

    def _save(
        self, batch: MicroBatch, df: DataFrame, scope: _BatchScope, state_df: DataFrame
    ) -> None:
        if self.aggregate.in_python:
            state_df = state_df.unionByName(
                anti_join_on_keys(scope.stored, df, self._keys)
            )
        self._table.replace(state_df, batch.id, scope.buckets)


class AverageState(RunningState):
    """Maintains a running ``Average``, adding state columns as values of new magnitudes arrive."""

    def __init__(
        self, state_dir: Location, keys: ColumnNames, order: ColumnNames, value: Column
    ):
        super().__init__(state_dir, keys, order, Average(value, []))
        self._value = value
        self._places = VersionedValue(state_dir / "places")

    def _adapt(self, df, version):
        positions = sorted(
            {
                *self._places.read(before=version, default=[]),
                *collect_digit_positions(df, self._value),
            }
        )
        self._places.write(positions, version)
        self.aggregate = Average(self._value, positions)
        super()._adapt(df, version)


class RowWindowState(_KeyedState):
    """Maintains a row window across micro-batches, storing the trailing rows of each key."""

    def __init__(self, state_dir: Location, window: RowWindow):
        super().__init__(state_dir, window.keys, window.order)
        self._window = window

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the state from each key's trailing rows in ``history_df``, unless state already exists."""
        if self._table.last_version() is None:
            self._table.schema = history_df.schema
            self._table.replace(
                self._window.tail(history_df),
                BEFORE_FIRST_BATCH,
                self._table.partitions_of(history_df),
            )

    def prepare(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Update the state and return ``df`` prepared for window evaluation, like ``RowWindow.prepare``."""
        self._table.schema = df.schema
        scope = self._reach(batch, df)
        batch.submit(
            self._table.replace,
            self._window.tail(df.unionByName(scope.stored)),
            batch.id,
            scope.buckets,
        )
        return self._window.prepare(df, scope.stored, scope.quiet)


class EventTimeRowWindow(_KeyedState):
    """A row window over a stream reordered by event time, the first column of the window's ``order``.

    Rows are buffered until the watermark reaches them or the input ends. Late rows, at or behind the
    watermark, are dropped, so each batch emits only rows later than all previously emitted rows.
    """

    def __init__(self, state_dir: Location, window: RowWindow, delay: int):
        super().__init__(state_dir, window.keys, window.order)
        self._window = window
        self._seconds = f"unix_seconds({window.order[0]})"
        self._tracker = WatermarkTracker(state_dir / "newest", delay)
        self._waiting = WatermarkBuffer(state_dir / "waiting", self._seconds)

    def prepare(
        self,
        batch: MicroBatch,
        df: DataFrame,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> tuple[DataFrame, Watermarks]:
        """Prepare the released rows for the window. Rows dropped by ``row_filter`` still advance the watermark."""
        self._table.schema = df.schema
        scope = self._reach(batch, self._waiting.with_waiting(batch, df), self._seconds)
        watermarks = self._tracker.move_to(batch, scope.latest)
        ready_df = self._waiting.release(
            batch,
            row_filter(df.where(f"{self._seconds} > {watermarks.before}")),
            watermarks.after,
        )
        batch.submit(
            self._table.replace,
            self._window.tail(ready_df.unionByName(scope.stored)),
            batch.id,
            scope.buckets,
        )
        return self._window.prepare(ready_df, scope.stored, scope.quiet), watermarks
