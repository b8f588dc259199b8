"""Row-based windows: calculations over the current row and a fixed number of preceding rows.

Hot keys are split into slices, and each slice gets a copy of the preceding rows that its frames overlap.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gaugeline.operators.ranking import top_k_rows
from gaugeline.operators.relational import run_sql
from gaugeline.operators.running import ordered_window
from gaugeline.operators.slicing import (
    CARRIED,
    SLICE,
    slice_hot_keys,
    single_slice_per_key,
    union_carried_rows,
)


@dataclass(frozen=True)
class RowWindow:
    """A per-key window over the current row and up to ``preceding`` earlier rows by ``order``, which must be unique.

    Pass the DataFrame through ``prepare``, then compute over ``frame`` with ``select`` or ``select_sql``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    preceding: int

    @property
    def ordering(self) -> WindowSpec:
        """The window spec without a frame, for ``lag`` with an offset of at most ``preceding``."""
        return ordered_window([*self.keys, SLICE], self.order)

    @property
    def frame(self) -> WindowSpec:
        return self.ordering.rowsBetween(-self.preceding, 0)

    @property
    def definition(self) -> str:
        """The SQL window definition equivalent to ``frame``."""
        partition_by = ", ".join([*self.keys, SLICE])
        order_by = ", ".join(self.order)
        return f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS {self.preceding} PRECEDING"

    def prepare(
        self,
        df: DataFrame,
        previous_tail_df: DataFrame | None = None,
        quiet: bool = False,
    ) -> DataFrame:
        """Slice ``df`` and add each slice's overlap rows. ``previous_tail_df`` is the ``tail`` of earlier input.

        Set ``quiet`` to skip hot key detection when the input is already known to be too small to have any.
        """
        df = union_carried_rows(df, previous_tail_df)
        slices = (
            single_slice_per_key(df)
            if quiet
            else slice_hot_keys(df, self.keys, self.order)
        )
        if slices.busy is None or self.preceding == 0:
            return slices.spread(self.keys)
        # Copy each row to the later slices whose frames include it. Only the last rows of a slice can qualify.
        following_frame = ordered_window(self.keys, self.order).rowsBetween(
            1, self.preceding
        )
        overlap_df = (
            self._last_rows(slices.busy, [*self.keys, SLICE])
            .withColumn(
                "_borrowers",
                F.array_remove(
                    F.collect_set(SLICE).over(following_frame), F.col(SLICE)
                ),
            )
            .withColumn(SLICE, F.explode("_borrowers"))
            .drop("_borrowers")
        )
        return slices.spread(self.keys, overlap_df)

    def select(self, prepared_df: DataFrame, *columns: Column | str) -> DataFrame:
        """Compute ``columns`` on the output of ``prepare``, then drop the carried rows."""
        return _drop_carried_rows(prepared_df.select(CARRIED, *columns))

    def select_sql(
        self, prepared_df: DataFrame, select_list: str, window_name: str
    ) -> DataFrame:
        """Like ``select``, but for a SQL select list whose aggregates use ``OVER <window_name>``."""
        sql_text = f"SELECT {CARRIED}, {select_list} FROM {window_name}_rows WINDOW {window_name} AS ({self.definition})"
        return _drop_carried_rows(
            run_sql(sql_text, {f"{window_name}_rows": prepared_df})
        )

    def tail(self, df: DataFrame) -> DataFrame:
        """Return each key's last ``preceding`` rows, which the frames of later rows may include."""
        return self._last_rows(df, self.keys)

    def _last_rows(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return top_k_rows(
            df, group_cols, [F.desc(name) for name in self.order], self.preceding
        ).drop("rank")


def _drop_carried_rows(df: DataFrame) -> DataFrame:
    return df.where(~F.col(CARRIED)).drop(CARRIED)


def sensor_window(size: int) -> RowWindow:
    """Return a window over a sensor's latest ``size`` readings by event time, breaking ties by arrival order."""
    return RowWindow(["id"], ["ts", "seq"], size - 1)


def moving_average(window: RowWindow, prepared_df: DataFrame) -> DataFrame:
    """Return each reading's ``seq``, ``id`` and ``ts`` with the ``cnt`` and ``avg_temperature`` of its frame."""
    count = F.count("id").over(window.frame).alias("cnt")
    mean = F.avg("temperature").over(window.frame).alias("avg_temperature")
    return window.select(prepared_df, "seq", "id", "ts", count, mean)


def moving_average_by_sql(window: RowWindow, prepared_df: DataFrame) -> DataFrame:
    """Compute ``moving_average`` in SQL using a named window."""
    select_list = "seq, id, ts, count(id) OVER recent AS cnt, avg(temperature) OVER recent AS avg_temperature"
    return window.select_sql(prepared_df, select_list, "recent")
