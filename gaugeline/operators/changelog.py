"""Changelogs: results that change, told as messages that add or withdraw a row.

A message has the flag ``is_add``. When a reading changes a key's result, the old rows are withdrawn and
the new ones added, so adds minus withdrawals always equal the current result. Rows in a distributed table
have no order, so ``change_seq`` numbers each key's messages from 1.

The ``*_messages`` functions take the output of ``running``, from a table or from a micro-batch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.ranking import UNFILLED_RANK
from gaugeline.operators.running import Average, Balance, previous, running

IS_ADD = "is_add"
# The columns that come before the result in a sensor's message. ``seq`` is that of the causing reading.
MESSAGE_HEAD = "id string, change_seq bigint, seq bigint, is_add boolean"


def message_sign() -> Column:
    """1 for an add and -1 for a withdrawal."""
    return F.when(F.col(IS_ADD), 1).otherwise(-1)


def count_messages(counted: DataFrame, key: str = "id") -> DataFrame:
    """The changelog of ``cnt`` per key, from a running ``Count``. The null key stays at 0."""

    def result(column: Callable[[str], Column]) -> list[Column]:
        return [
            F.struct(F.when(F.col(key).isNull(), 0).otherwise(column("n")).alias("cnt"))
        ]

    return _replace_on_each_row(
        counted.where(F.col(key).isNotNull() | (F.col("n") == 1)), key, result
    )


def average_messages(averaged: DataFrame, key: str = "id") -> DataFrame:
    """The changelog of ``avg_temperature`` per key, from a running ``Average``."""
    return _replace_on_each_row(
        averaged,
        key,
        lambda column: [F.struct(Average.mean(column).alias("avg_temperature"))],
    )


def top_two_messages(ranked: DataFrame, key: str = "id") -> DataFrame:
    """The changelog of both padded ranks per key, from a running ``TopTwo``. Every row resends both."""

    def result(column: Callable[[str], Column]) -> list[Column]:
        return [
            F.struct(
                F.coalesce(column(name), F.lit(UNFILLED_RANK)).alias("temperature"),
                F.lit(rank).alias("rank"),
            )
            for rank, name in enumerate(("highest", "runner_up"), start=1)
        ]

    return _replace_on_each_row(ranked, key, result)


def top_two_change_messages(ranked: DataFrame, key: str = "id") -> DataFrame:
    """From a running ``TopTwo``, messages for just the ranks whose value a row changes or first fills."""
    ranks = dict(enumerate(("highest", "runner_up"), start=1))
    changed = {
        rank: ~F.col(name).eqNullSafe(previous(name)) for rank, name in ranks.items()
    }
    candidates = [
        F.struct(
            F.lit(rank).alias("rank"),
            F.lit(is_add).alias(IS_ADD),
            F.when(changed[rank], value).alias("temperature"),
        )
        for rank, name in ranks.items()
        for is_add, value in ((False, previous(name)), (True, F.col(name)))
    ]
    return (
        ranked.where(changed[1] | changed[2])
        .select("seq", key, F.inline(F.array(*candidates)))
        .where(F.col("temperature").isNotNull())
        .select("seq", "rank", IS_ADD, key, "temperature")
    )


def report_messages(
    reports: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The changelog of results of any size, from a running ``Latest`` of row arrays weighted by size."""
    withdrawn = F.coalesce(previous("latest"), F.array())
    sent = F.coalesce(2 * previous("n") - F.size(withdrawn), F.lit(0))
    return _messages(reports, keys, order, withdrawn, F.col("latest"), sent)


def _replace_on_each_row(
    scanned: DataFrame,
    key: str,
    result: Callable[[Callable[[str], Column]], list[Column]],
) -> DataFrame:
    """Messages for a result with a fixed number of rows, which ``result`` builds from a summary."""
    added = result(F.col)
    first = F.col("n") == 1
    withdrawn = F.when(first, F.array()).otherwise(F.array(*result(previous)))
    sent = F.when(first, 0).otherwise((2 * F.col("n") - 3) * len(added))
    return _messages(scanned, [key], ["seq"], withdrawn, F.array(*added), sent)


def _messages(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    withdrawn: Column,
    added: Column,
    sent: Column,
) -> DataFrame:
    """One message per element of the two arrays, numbered on from the ``sent`` messages before them."""
    place = F.col("_place")
    return (
        rows.select(
            *keys,
            *order,
            sent.alias("_sent"),
            withdrawn.alias("_old"),
            added.alias("_new"),
        )
        .withColumn("_withdrawals", F.size("_old"))
        .select("*", F.posexplode(F.concat("_old", "_new")).alias("_place", "_row"))
        .select(
            *keys,
            (F.col("_sent") + place + 1).alias("change_seq"),
            *order,
            (place >= F.col("_withdrawals")).alias(IS_ADD),
            "_row.*",
        )
    )


def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """The fewest messages that turn the table ``old`` into ``new``. Repeated rows count separately."""
    messages = old.withColumn(IS_ADD, F.lit(False)).unionByName(
        new.withColumn(IS_ADD, F.lit(True))
    )
    columns = [f"`{name}`" for name in new.columns]
    net = (
        messages.groupBy(*columns)
        .agg(F.sum(message_sign()).alias("_net"))
        .where(F.col("_net") != 0)
    )
    # Repeating in two steps keeps the arrays short even for a row with billions of copies.
    block = 10_000
    size = F.abs("_net")
    return (
        net.withColumn("_done", F.explode(F.sequence(F.lit(0), size - 1, F.lit(block))))
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(F.lit(1), F.least(F.lit(block), size - F.col("_done")))
            ),
        )
        .select((F.col("_net") > 0).alias(IS_ADD), *columns)
    )


def net_copies(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``copies``, the adds minus the withdrawals of each distinct row. It may be zero or negative."""
    return messages.groupBy(*columns).agg(F.sum(message_sign()).alias("copies"))


def fold_changelog(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table that a log describes: each distinct row that is left, with its number of ``copies``."""
    return net_copies(messages, columns).where(F.col("copies") > 0)


def mark_orphans(
    messages: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``is_orphan``: true for a withdrawal that finds no copy of its row when it arrives.

    Ignoring orphans keeps the number of copies at or above zero. That happens exactly when the plain sum
    of adds and withdrawals falls below zero and below every earlier value of it.
    """
    record_low = F.col("balance") < F.least(F.lit(0), previous("lowest"))
    balances = running(messages, columns, order, Balance(message_sign()))
    return balances.select(*messages.columns, record_low.alias("is_orphan"))
