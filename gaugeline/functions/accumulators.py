"""User-defined aggregate functions written in Python, and some built-in implementations.

``gaugeline.operators.folds`` runs them on tables and ``gaugeline.streaming.state`` on streams.
"""

import bisect
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeline.functions.folding import emit_group_results


class TableAccumulator(ABC):
    """Incrementally aggregates a key's rows into zero or more result rows matching ``result_schema``.

    The state may be any picklable object and should stay small.

    Subclasses may define ``merge(earlier, later)`` to combine the partial states of two consecutive ranges
    of a key's rows, which lets a hot key be split across tasks. Without it, a single task must process all
    of a key's rows in order, though it never holds them all in memory.

    If the result is also independent of row order, set ``order_matters`` to False. Rows are then
    aggregated map-side, and only partial states are shuffled.
    """

    result_schema: str
    merge: Callable[[Any, Any], Any] | None = None
    order_matters = True

    @abstractmethod
    def start(self) -> Any:
        """Return the initial state for a key."""

    @abstractmethod
    def add(self, state: Any, *values: Any) -> Any:
        """Add one row and return the updated state. May mutate and return ``state`` itself."""

    @abstractmethod
    def report_rows(self, state: Any) -> Iterable[tuple]:
        """Return the key's current result rows."""


class Accumulator(TableAccumulator):
    """An accumulator that produces exactly one result row per key."""

    @abstractmethod
    def report(self, state: Any) -> tuple:
        """Return the key's current result row."""

    def report_rows(self, state: Any) -> Iterable[tuple]:
        return [self.report(state)]

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the accumulator as a SQL UDF over window partitions and a UDTF over table partitions.

        - ``name(row_number() OVER w, lead(false, 1, true) OVER w, column, ...)``, where ``w`` is
          ``PARTITION BY k ORDER BY o``, returns the result as a struct. Rows reach Python in Arrow batches.
        - ``FROM name(TABLE(t) PARTITION BY (k) ORDER BY (o), 'column', ...)`` returns the rows of ``t`` with the
          result columns appended. Spark serializes whole rows one at a time, which is many times slower.

        In both forms, the result is set on the last row of each partition and is null on the others. Group by
        ``k`` to select ``max(<result column>)`` alongside built-in aggregates. Spark sorts and streams the
        rows, so a whole partition is never held in memory.
        """
        accumulator = self
        result_type = StructType.fromDDL(self.result_schema)
        null_result = (None,) * len(result_type)

        def window_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            return emit_group_results(accumulator, to_arrow_type(result_type), batches)

        class AccumulatorUDTF:
            def __init__(self):
                self._state = accumulator.start()
                self._last = None

            @staticmethod
            def analyze(
                table: F.AnalyzeArgument, *columns: F.AnalyzeArgument
            ) -> F.AnalyzeResult:
                return F.AnalyzeResult(StructType([*table.dataType, *result_type]))

            def eval(self, row: Row, *columns: str) -> Iterator[tuple]:
                if self._last is not None:
                    yield *self._last, *null_result
                self._state, self._last = (
                    accumulator.add(self._state, *(row[column] for column in columns)),
                    row,
                )

            def terminate(self) -> Iterator[tuple]:
                if self._last is not None:
                    yield *self._last, *accumulator.report(self._state)

        # Results depend on earlier rows, so mark the UDF nondeterministic to prevent filter pushdown.
        spark.udf.register(
            name, F.arrow_udf(window_udf, result_type).asNondeterministic()
        )
        spark.udtf.register(name, F.udtf(AccumulatorUDTF, useArrow=False))


class Mean(Accumulator):
    """Computes the mean of the non-null values, or null if there are none."""

    result_schema = "mean double"
    order_matters = False

    def start(self):
        return 0, 0.0

    def add(self, state, value):
        return state if value is None else self.merge(state, (1, value))

    def merge(self, earlier, later):
        return earlier[0] + later[0], earlier[1] + later[1]

    def report(self, state):
        count, total = state
        return (total / count if count else None,)


class ExponentialSmoothing(Accumulator):
    """Simple exponential smoothing with smoothing factor ``weight``, initialized to the first value."""

    result_schema = "cnt bigint, smoothed double"

    def __init__(self, weight: float):
        self.weight = weight
        self.decay = 1 - weight

    def start(self):
        return 0, None, None

    def add(self, state, value):
        count, first_value, level = state
        if count == 0:
            return 1, value, value
        return count + 1, first_value, self.decay * level + self.weight * value

    def merge(self, earlier, later):
        # The later state was initialized from its own first value instead of the earlier level. Replace
        # that value's contribution, which has decayed once per row, with the earlier level's.
        count, first_value, level = earlier
        later_count, later_first_value, later_level = later
        total_decay = self.decay**later_count
        return (
            count + later_count,
            first_value,
            later_level - total_decay * later_first_value + total_decay * level,
        )

    def report(self, state):
        count, _, level = state
        return count, level


class TimeWeightedMean(Accumulator):
    """Computes a time-weighted mean, carrying each value forward until the next.

    Each input row holds the seconds remaining in its window and its value.
    """

    result_schema = "weighted_mean double"

    def start(self):
        return None

    def add(self, state, seconds_left, value):
        if state is None:
            return seconds_left, seconds_left, value, 0.0
        duration, prev_seconds_left, prev_value, mean = state
        return (
            duration,
            seconds_left,
            value,
            mean + prev_value * ((prev_seconds_left - seconds_left) / duration),
        )

    def report(self, state):
        duration, last_seconds_left, last_value, mean = state
        return (mean + last_value * (last_seconds_left / duration),)


class TopK(TableAccumulator):
    """Ranks the top ``k`` rows by first column descending, breaking ties by last column ascending.

    ``columns`` is the DDL schema of the input rows. Rows with a null first column are ignored.
    """

    order_matters = False

    def __init__(self, k: int, columns: str):
        self.k = k
        self.result_schema = f"rank int, {columns}"

    def start(self):
        return []

    def add(self, state, *values):
        if values[0] is not None and (len(state) < self.k or values[0] >= state[-1][0]):
            bisect.insort(state, values, key=self._place)
            del state[self.k :]
        return state

    def merge(self, earlier, later):
        return sorted(earlier + later, key=self._place)[: self.k]

    def report_rows(self, state):
        return [(rank, *values) for rank, values in enumerate(state, start=1)]

    @staticmethod
    def _place(values: tuple) -> tuple:
        return -values[0], values[-1]
