"""Select the top-k or latest rows of each group.

These operators reduce their input before the shuffle, so a hot key shuffles only a few rows per task.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentinel for unfilled ranks in padded rankings: the most negative finite double.
UNFILLED_RANK = -sys.float_info.max


def top_k_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each key by ``order_cols``, with a 1-based ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row of each key by ``order_cols``. Rows that tie must be exact duplicates."""
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    latest_values = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def top_k_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    k: int,
    copies: str | None = None,
    padding: float | None = None,
) -> DataFrame:
    """Return the ``k`` highest non-null values of each key with their ``rank``. Ties get consecutive ranks.

    ``copies`` optionally names a column of positive occurrence counts. Unfilled ranks are set to ``padding``,
    or omitted if it is None.
    """
    weighted_df = df.select(
        *keys, value_col, (F.col(copies) if copies else F.lit(1)).alias("_copies")
    )
    rank_window = Window.partitionBy(*keys).orderBy("rank")
    top_df = top_k_rows(weighted_df, keys, [F.desc(value_col)], k).withColumn(
        "_reach", F.sum("_copies").over(rank_window) if copies else F.col("rank")
    )
    rank_values = [
        F.max(F.when(F.col("_reach") >= rank, F.col(value_col)))
        for rank in range(1, k + 1)
    ]
    ranked_df = (
        top_df.groupBy(*keys)
        .agg(F.array(*rank_values).alias("_ranks"))
        .select(*keys, F.posexplode("_ranks").alias("_place", value_col))
        .select(
            *keys,
            F.coalesce(value_col, F.lit(padding)).alias(value_col),
            (F.col("_place") + 1).alias("rank")
        )
    )
    return ranked_df.where(F.col(value_col).isNotNull())
