"""Helpers for running vectorised code on size-limited batches inside Spark tasks.

Arrow batches are stored off-heap, with several copies per task. These helpers therefore lower the session's
maximum batch size from Spark's default of 64 MiB to ``BYTES_PER_BATCH``, unless it was set explicitly.
"""

import gc
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.llm.ragged import lengths_to_offsets

MEBIBYTE = 1 << 20
ROWS_PER_BATCH = 4096
BYTES_PER_BATCH = 4 * MEBIBYTE
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


class WorkerSingleton:
    """Lazily calls ``build()`` once per Python worker and caches the result across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], Any]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            # Free large objects from earlier jobs that may be kept alive only by reference cycles.
            gc.collect()
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]


def sanitise_text(text: str | Column) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def iter_batch_slices(
    texts: pa.Array, max_bytes: int, most_rows: int = ROWS_PER_BATCH
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` within the byte and row limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + most_rows)
        yield slice(start, end)
        start = end


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = 2 * MEBIBYTE,
    most_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only ``input_col`` is sent to Python.

    ``func`` receives size-limited slices of ``input_col``, which must be a string or binary column with no nulls.
    """
    _limit_batch_bytes(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply_to_slices(values: pa.Array) -> pa.Array:
        batches = (
            _to_record_batch(func(values[batch_slice]), arrow_schema)
            for batch_slice in iter_batch_slices(values, max_bytes, most_rows)
        )
        return pa.concat_arrays(
            [
                pa.array([], pa.struct(arrow_schema)),
                *(batch.to_struct_array() for batch in batches),
            ]
        )

    result = F.arrow_udf(apply_to_slices, result_type)(input_col)
    return df.withColumns({name: result[name] for name in result_type.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields sequences of columns, which are cast to ``schema``."""
    _limit_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func(key, rows)`` to each group and return its output rows. ``rows`` excludes the key columns.

    Groups share Arrow batches, which keeps overhead low even with millions of small groups.
    """
    n_keys = len(keys)

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        groups = itertools.groupby(rows, lambda row: row[:n_keys])
        results = (
            result
            for key, group in groups
            for result in func(key, (row[n_keys:] for row in group))
        )
        for result_batch in itertools.batched(results, ROWS_PER_BATCH):
            yield [list(column) for column in zip(*result_batch)]

    keyed_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    return map_batches(
        keyed_df.repartition(*keys).sortWithinPartitions(*keys), apply_to_groups, schema
    )


def _limit_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BYTES_PER_BATCH)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the memory used to compute these columns.
    pa.default_memory_pool().release_unused()
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
