"""Apply a user-defined accumulator to each key's rows in order.

Spark shuffles and sorts the rows, spilling as needed, and passes them to Python in batches. If the
accumulator defines ``merge``, hot keys are split into slices and aggregated in parallel.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from gaugeline.functions.accumulators import TableAccumulator
from gaugeline.functions.folding import (
    ARGUMENTS_COLUMN,
    EMIT_COLUMN,
    GROUP_START_COLUMN,
    STATE_COLUMN,
    fold_batches,
    fold_unsorted,
    report_rows,
    report_saved,
)
from gaugeline.functions.user import make_arrow_udf
from gaugeline.operators.changelog import report_messages
from gaugeline.operators.running import (
    Latest,
    ColumnNames,
    RunningAggregate,
    ordered_window,
    with_running_aggregate,
    summarise,
)
from gaugeline.operators.slicing import CARRIED, SLICE, slice_hot_keys
from gaugeline.storage.locations import materialize

REPORT = "report"


class Fold(RunningAggregate):
    """An ``accumulator`` applied to ``arguments``, which are column names or SQL expressions."""

    columns = (STATE_COLUMN,)
    in_python = True

    def __init__(self, accumulator: TableAccumulator, *arguments: str):
        if not arguments:
            raise ValueError("an accumulator needs at least one argument")
        self.can_split = accumulator.merge is not None
        self.result_schema = StructType.fromDDL(accumulator.result_schema)
        self._accumulator = accumulator
        self._arguments = [
            F.expr(expr).alias(f"_{index}") for index, expr in enumerate(arguments)
        ]

    def lift(self, df):
        return df.withColumns(
            {
                ARGUMENTS_COLUMN: F.struct(*self._arguments),
                STATE_COLUMN: F.lit(None).cast("binary"),
            }
        )

    def scan(self, df, group_cols, order_cols):
        return self._states(df, group_cols, order_cols, every_row=True)

    def total(self, df, group_cols, order_cols):
        """Return each group's final state, pre-aggregating per task or per slice if the accumulator allows it."""
        if self.can_split and not self._accumulator.order_matters:
            output_schema = df.select(*group_cols, STATE_COLUMN).schema
            fold_partition = partial(
                fold_unsorted, self._accumulator, to_arrow_schema(output_schema)
            )
            df = df.select(*group_cols, STATE_COLUMN, ARGUMENTS_COLUMN).mapInArrow(
                fold_partition, output_schema
            )
            order_cols = [STATE_COLUMN]
        elif self.can_split and SLICE not in group_cols:
            slices = slice_hot_keys(df, group_cols, order_cols)
            if slices.busy is not None or slices.tasks is not None:
                df = self._states(
                    slices.spread(group_cols), [*group_cols, SLICE], order_cols
                )
                order_cols = [SLICE]
        return self._states(df, group_cols, order_cols)

    def emit(self, df, group_cols, order_cols):
        """Return ``REPORT``, the array of accumulator results after each input row."""
        report_field = StructField(REPORT, ArrayType(self.result_schema))
        render = partial(report_rows, self._accumulator)
        return self._fold(
            df,
            group_cols,
            order_cols,
            [*group_cols, *order_cols, CARRIED],
            report_field,
            render,
            every_row=True,
        )

    def results(self, states_df: DataFrame, keys: ColumnNames) -> DataFrame:
        """Return the accumulator's result rows for each key's serialized state."""
        report_udf = make_arrow_udf(
            partial(report_saved, self._accumulator), ArrayType(self.result_schema)
        )
        return states_df.select(*keys, F.inline(report_udf(STATE_COLUMN)))

    def _states(
        self,
        df: DataFrame,
        group_cols: ColumnNames,
        order_cols: ColumnNames,
        every_row: bool = False,
    ) -> DataFrame:
        passthrough_cols = [*group_cols, *order_cols] if every_row else group_cols
        return self._fold(
            df,
            group_cols,
            order_cols,
            passthrough_cols,
            StructField(STATE_COLUMN, BinaryType()),
            cloudpickle.dumps,
            every_row,
        )

    def _fold(
        self,
        df: DataFrame,
        group_cols: ColumnNames,
        order_cols: ColumnNames,
        passthrough_cols: ColumnNames,
        output_field: StructField,
        render: Callable[[Any], Any],
        every_row: bool,
    ) -> DataFrame:
        """Fold each group in order, returning ``passthrough_cols`` and the rendered state for every row or only the last."""
        window = ordered_window(group_cols, order_cols)
        is_first = F.row_number().over(window) == 1
        is_last = F.lead(F.lit(False), default=True).over(window)
        flagged_df = df.withColumns(
            {
                GROUP_START_COLUMN: is_first,
                EMIT_COLUMN: F.lit(True) if every_row else is_last,
            }
        )
        if ARGUMENTS_COLUMN not in df.columns:
            # All rows are partial states, so their arguments are never read and a placeholder is enough.
            flagged_df = flagged_df.withColumn(ARGUMENTS_COLUMN, F.struct(F.lit(0)))
        sorted_df = flagged_df.sortWithinPartitions(*group_cols, *order_cols).select(
            *passthrough_cols,
            GROUP_START_COLUMN,
            EMIT_COLUMN,
            STATE_COLUMN,
            ARGUMENTS_COLUMN,
        )
        output_schema = StructType(
            [*sorted_df.select(*passthrough_cols).schema, output_field]
        )
        return sorted_df.mapInArrow(
            partial(
                fold_batches, self._accumulator, render, to_arrow_schema(output_schema)
            ),
            output_schema,
        )


def latest_report() -> Latest:
    """Return the aggregate that ``report_messages`` uses to determine which rows each report retracts."""
    return Latest(F.col(REPORT), F.size(REPORT))


def aggregate(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], fold: Fold
) -> DataFrame:
    """Return the accumulator's final result rows for each key."""
    return fold.results(summarise(df, keys, order_cols, fold), keys)


def aggregate_changelog(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], fold: Fold
) -> DataFrame:
    """Return a changelog in which each input row retracts its key's previous report and inserts the new one."""
    reports_df = materialize(with_running_aggregate(df, keys, order_cols, fold))
    return report_messages(
        with_running_aggregate(reports_df, keys, order_cols, latest_report()),
        keys,
        order_cols,
    )
