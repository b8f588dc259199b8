"""Running aggregates: for each row, an aggregate of its key's rows up to and including that row.

Hot keys use a parallel prefix scan. Each slice is reduced to a partial aggregate, the partial aggregates
are accumulated, and each slice is then seeded with one carried row holding the state of all earlier
slices. In streaming, an additional carried row holds the state of all earlier micro-batches.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeline.functions.sums import (
    ALL_DIGIT_POSITIONS,
    extract_digit,
    non_finite_or_zero,
    combine_digit_sums,
)
from gaugeline.operators.ranking import top_k_rows
from gaugeline.operators.slicing import (
    CARRIED,
    SLICE,
    slice_hot_keys,
    single_slice_per_key,
    union_carried_rows,
)

ColumnNames = Sequence[str]


def cumulative_window(group_cols: ColumnNames, order_cols: ColumnNames) -> WindowSpec:
    """Return a window whose frame spans a group's first row to the current row."""
    return ordered_window(group_cols, order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def ordered_window(group_cols: ColumnNames, order_cols: ColumnNames) -> WindowSpec:
    """Return an ordered window per group. Carried state rows sort first because their ``order_cols`` are null."""
    return Window.partitionBy(*group_cols).orderBy(*order_cols)


def previous(name: str) -> Column:
    """Return the previous row's ``name`` aggregate in ``with_running_aggregate`` output, or null if there is none."""
    return F.col(f"previous_{name}")


class RunningAggregate(ABC):
    """An aggregate of consecutive rows whose state, stored in ``columns``, can be merged with the next state."""

    columns: ColumnNames
    can_split = True
    in_python = False

    @abstractmethod
    def lift(self, df: DataFrame) -> DataFrame:
        """Add the state ``columns``, initialized from each row individually."""

    @abstractmethod
    def scan(
        self, df: DataFrame, group_cols: ColumnNames, order_cols: ColumnNames
    ) -> DataFrame:
        """Merge each row's state with all preceding states in its group."""

    @abstractmethod
    def total(
        self, df: DataFrame, group_cols: ColumnNames, order_cols: ColumnNames
    ) -> DataFrame:
        """Merge each group's states into one row of ``group_cols`` and ``columns``."""

    def emit(
        self, df: DataFrame, group_cols: ColumnNames, order_cols: ColumnNames
    ) -> DataFrame:
        """Return each row with its current and ``previous`` aggregate values."""
        previous_cols = {
            f"previous_{name}": F.lag(name).over(ordered_window(group_cols, order_cols))
            for name in self.columns
        }
        return self.scan(df, group_cols, order_cols).withColumns(previous_cols)


def with_running_aggregate(
    df: DataFrame,
    keys: ColumnNames,
    order_cols: ColumnNames,
    aggregate: RunningAggregate,
    initial_state_df: DataFrame | None = None,
    quiet: bool = False,
) -> DataFrame:
    """Add the running ``aggregate`` to each row. ``order_cols`` must be unique per key and never null.

    ``initial_state_df`` holds each key's state from earlier rows, as returned by ``summarise``. Set ``quiet``
    to skip hot key detection when the input is already known to be too small to have any.
    """
    states_df = union_carried_rows(aggregate.lift(df), initial_state_df)
    slices = (
        slice_hot_keys(states_df, keys, order_cols)
        if aggregate.can_split and not quiet
        else single_slice_per_key(states_df)
    )
    seeds_df = None
    if slices.busy is not None:
        cumulative_df = aggregate.scan(
            aggregate.total(slices.busy, [*keys, SLICE], order_cols), keys, [SLICE]
        )
        shifted_df = cumulative_df.withColumn(
            SLICE, F.lead(SLICE).over(ordered_window(keys, [SLICE]))
        )
        seeds_df = shifted_df.where(F.col(SLICE).isNotNull())
    seeded_df = slices.spread(keys, seeds_df)
    return (
        aggregate.emit(seeded_df, [*keys, SLICE], order_cols)
        .where(~F.col(CARRIED))
        .drop(CARRIED, SLICE)
    )


def summarise(
    df: DataFrame,
    keys: ColumnNames,
    order_cols: ColumnNames,
    aggregate: RunningAggregate,
    initial_state_df: DataFrame | None = None,
    quiet: bool = False,
) -> DataFrame:
    """Return each key's state after applying ``df`` to ``initial_state_df``. See ``with_running_aggregate`` for ``quiet``."""
    states_df = union_carried_rows(aggregate.lift(df), initial_state_df)
    if quiet and aggregate.in_python:
        return aggregate.total(
            single_slice_per_key(states_df).rows, [*keys, SLICE], order_cols
        ).drop(SLICE)
    return aggregate.total(states_df, keys, order_cols)


class Totals(RunningAggregate):
    """Running sums, minima and maxima, e.g. ``Totals(n=(F.sum, F.lit(1)), newest=(F.max, F.col("ts")))``."""

    def __init__(self, **aggregates: tuple[Callable[[str], Column], Column]):
        self.columns = list(aggregates)
        self._values = {name: value for name, (_, value) in aggregates.items()}
        self._combined = {
            name: agg_func(name) for name, (agg_func, _) in aggregates.items()
        }

    def lift(self, df):
        return df.withColumns(self._values)

    def scan(self, df, group_cols, order_cols):
        frame = cumulative_window(group_cols, order_cols)
        return df.withColumns(
            {name: value.over(frame) for name, value in self._combined.items()}
        )

    def total(self, df, group_cols, order_cols):
        return df.groupBy(*group_cols).agg(
            *(value.alias(name) for name, value in self._combined.items())
        )


class Count(Totals):
    """Running row count ``n``."""

    def __init__(self):
        super().__init__(n=(F.sum, F.lit(1).cast("bigint")))


class Average(Totals):
    """Running row count ``n`` and the state needed for an order-independent ``mean`` of the non-null values.

    The sum uses one column per digit position; ``collect_digit_positions`` finds those that a dataset needs.
    """

    def __init__(
        self, value: Column, digit_positions: Sequence[int] = ALL_DIGIT_POSITIONS
    ):
        self._places = digit_positions
        super().__init__(
            n=(F.sum, F.lit(1).cast("bigint")),
            counted=(F.sum, value.isNotNull().cast("bigint")),
            non_finite=(F.sum, non_finite_or_zero(value)),
            **{
                f"digits_{position}": (F.sum, extract_digit(value, position))
                for position in digit_positions
            },
        )

    def emit(self, df, group_cols, order_cols):
        total = combine_digit_sums(
            (position, F.col(f"digits_{position}")) for position in self._places
        )
        total = F.when(F.col("non_finite") == 0, total).otherwise(F.col("non_finite"))
        previous_cols = {
            f"previous_{name}": F.lag(name).over(ordered_window(group_cols, order_cols))
            for name in ("n", "mean")
        }
        averaged_df = self.scan(df, group_cols, order_cols).withColumn(
            "mean", F.try_divide(total, "counted")
        )
        return averaged_df.withColumns(previous_cols)

    @staticmethod
    def mean(get_column: Callable[[str], Column] = F.col) -> Column:
        """Return the mean including the current row, or excluding it if ``get_column`` is ``previous``."""
        return get_column("mean")


class Latest(RunningAggregate):
    """The most recent value, ``latest``, and the running sum of row weights, ``n``."""

    columns = ("n", "latest")

    def __init__(self, value: Column, weight: Column | int = 1):
        self._values = {"n": F.lit(weight).cast("bigint"), "latest": value}

    def lift(self, df):
        return df.withColumns(self._values)

    def scan(self, df, group_cols, order_cols):
        return df.withColumn(
            "n", F.sum("n").over(cumulative_window(group_cols, order_cols))
        )

    def total(self, df, group_cols, order_cols):
        latest = F.max_by("latest", F.struct(*order_cols))
        return df.groupBy(*group_cols).agg(
            F.sum("n").alias("n"), latest.alias("latest")
        )


class TopTwo(RunningAggregate):
    """Running row count ``n`` and top two values, ``highest`` and ``runner_up``, which are null until filled."""

    columns = ("n", "highest", "runner_up")

    def __init__(self, value: Column):
        self._values = {
            "n": F.lit(1).cast("bigint"),
            "highest": value,
            "runner_up": F.lit(None).cast("double"),
        }

    def lift(self, df):
        return df.withColumns(self._values)

    def scan(self, df, group_cols, order_cols):
        # The lesser of each state's maximum and the preceding maximum is a runner-up candidate. Keep the largest.
        frame = cumulative_window(group_cols, order_cols)
        previous_max = F.max("highest").over(
            ordered_window(group_cols, order_cols).rowsBetween(
                Window.unboundedPreceding, -1
            )
        )
        candidate = F.when(
            F.col("_leader").isNotNull() & F.col("highest").isNotNull(),
            F.least("_leader", "highest"),
        )
        running_cols = {
            "n": F.sum("n").over(frame),
            "highest": F.greatest("_leader", "highest"),
            "runner_up": F.max(F.greatest(candidate, "runner_up")).over(frame),
        }
        return (
            df.withColumn("_leader", previous_max)
            .withColumns(running_cols)
            .drop("_leader")
        )

    def total(self, df, group_cols, order_cols):
        top_df = top_k_rows(
            df.select(*group_cols, "highest", "runner_up"),
            group_cols,
            [F.desc("highest")],
            2,
        )
        counts_df = df.groupBy(*group_cols).agg(F.sum("n").alias("n"))
        runner_up = F.when(F.col("rank") == 1, F.col("runner_up")).otherwise(
            F.col("highest")
        )
        return (
            top_df.unionByName(counts_df, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(
                F.sum("n").alias("n"),
                F.max("highest").alias("highest"),
                F.max(runner_up).alias("runner_up"),
            )
        )


class Balance(RunningAggregate):
    """The running sum of deltas, ``balance``, and its minimum after any delta, ``lowest``."""

    columns = ("balance", "lowest")

    def __init__(self, delta: Column):
        self._step = delta.cast("bigint")

    def lift(self, df):
        return df.withColumns({"balance": self._step, "lowest": self._step})

    def scan(self, df, group_cols, order_cols):
        frame = cumulative_window(group_cols, order_cols)
        opening_balance = F.col("_opening")
        running_cols = {
            "balance": opening_balance + F.col("balance"),
            "lowest": F.min(opening_balance + F.col("lowest")).over(frame),
        }
        opening_balance_df = df.withColumn(
            "_opening", F.sum("balance").over(frame) - F.col("balance")
        )
        return opening_balance_df.withColumns(running_cols).drop("_opening")

    def total(self, df, group_cols, order_cols):
        closing_balance = F.max_by("balance", F.struct(*order_cols)).alias("balance")
        return (
            self.scan(df, group_cols, order_cols)
            .groupBy(*group_cols)
            .agg(closing_balance, F.min("lowest").alias("lowest"))
        )
