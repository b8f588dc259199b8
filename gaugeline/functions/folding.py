"""Executor-side evaluation of user-defined accumulators.

Spark passes in Arrow batches in which each row holds either the accumulator's arguments
(``ARGUMENTS_COLUMN``) or the pickled partial state of earlier rows (``STATE_COLUMN``).
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TYPE_CHECKING, Any

import pyarrow as pa
from pyspark import cloudpickle

from gaugeline.errors import UnsupportedQueryError

if TYPE_CHECKING:
    from gaugeline.functions.accumulators import Accumulator, TableAccumulator

ARGUMENTS_COLUMN = "_arguments"
STATE_COLUMN = "state"
GROUP_START_COLUMN = "_opens"
EMIT_COLUMN = "_emits"

# A task aggregating unsorted rows flushes its partial states once it holds this many.
MAX_STATES = 100_000

_ORDERING_ERROR_MESSAGE = (
    "an accumulator needs each partition whole and in order; call it with "
    "'row_number() OVER w, lead(false, 1, true) OVER w' in a SELECT that has no other window"
)


def fold_batches(
    accumulator: TableAccumulator,
    render: Callable[[Any], Any],
    output: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted groups, keeping one state in memory at a time.

    ``GROUP_START_COLUMN`` flags the first row of each group. Only rows flagged by ``EMIT_COLUMN`` are
    emitted, with ``render(state)`` as the last column of ``output``.
    """
    *passthrough_fields, result_field = output
    state = None
    for batch in batches:
        flags = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in (GROUP_START_COLUMN, EMIT_COLUMN)
        )
        arguments = _as_tuples(batch[ARGUMENTS_COLUMN].flatten())
        results = []
        for is_group_start, should_emit, pickled_state, values in zip(
            *flags, _as_list(batch[STATE_COLUMN]), arguments
        ):
            if pickled_state is None:
                state = accumulator.add(
                    accumulator.start() if is_group_start else state, *values
                )
            elif is_group_start:
                state = pickle.loads(pickled_state)
            else:
                state = accumulator.merge(state, pickle.loads(pickled_state))
            if should_emit:
                results.append(render(state))
        output_batch = batch.select(
            [field.name for field in passthrough_fields]
        ).filter(batch[EMIT_COLUMN])
        yield output_batch.append_column(
            result_field, pa.array(results, result_field.type)
        )


def fold_unsorted(
    accumulator: TableAccumulator, output: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate unsorted rows into partial states. ``output`` is the group columns followed by ``STATE_COLUMN``."""
    *group_columns, _ = output.names
    states: dict[tuple, Any] = {}

    def flush_states() -> pa.RecordBatch:
        rows = [(*key, cloudpickle.dumps(state)) for key, state in states.items()]
        states.clear()
        return pa.record_batch([list(column) for column in zip(*rows)], schema=output)

    for batch in batches:
        keys = (
            _as_tuples(batch[name] for name in group_columns)
            if group_columns
            else itertools.repeat(())
        )
        for key, pickled_state, values in zip(
            keys,
            _as_list(batch[STATE_COLUMN]),
            _as_tuples(batch[ARGUMENTS_COLUMN].flatten()),
        ):
            if pickled_state is None:
                states[key] = accumulator.add(
                    states[key] if key in states else accumulator.start(), *values
                )
            elif key in states:
                states[key] = accumulator.merge(
                    pickle.loads(pickled_state), states[key]
                )
            else:
                states[key] = pickle.loads(pickled_state)
        if len(states) >= MAX_STATES:
            yield flush_states()
    if states:
        yield flush_states()


def emit_group_results(
    accumulator: Accumulator,
    result_type: pa.DataType,
    batches: Iterable[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Emit each group's result on its last row and null on the others, keeping one state in memory at a time.

    Each input row holds its 1-based row number within the group, a last-row flag, and the accumulator's arguments.
    """
    state, expected_row_number = None, 1
    for columns in batches:
        results = []
        for row_number, is_last, *values in _as_tuples(columns):
            if row_number != expected_row_number:
                raise UnsupportedQueryError(_ORDERING_ERROR_MESSAGE)
            state = accumulator.add(
                accumulator.start() if row_number == 1 else state, *values
            )
            results.append(tuple(accumulator.report(state)) if is_last else None)
            expected_row_number = 1 if is_last else row_number + 1
        yield pa.array(results, result_type)
    if expected_row_number != 1:
        raise UnsupportedQueryError(_ORDERING_ERROR_MESSAGE)


def report_rows(accumulator: TableAccumulator, state: Any) -> list[tuple]:
    return [tuple(row) for row in accumulator.report_rows(state)]


def report_saved(accumulator: TableAccumulator, saved: pa.Array) -> list[list[tuple]]:
    return [
        report_rows(accumulator, pickle.loads(state)) for state in saved.to_pylist()
    ]


def _as_tuples(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*map(_as_list, columns))


def _as_list(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list, using the much faster NumPy path when it preserves nulls."""
    is_numeric = (
        pa.types.is_floating(column.type)
        or pa.types.is_integer(column.type)
        or pa.types.is_boolean(column.type)
    )
    if column.type in (pa.binary(), pa.string()) or (
        is_numeric and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
