"""Strategies for merging updates into the existing rows of a ``MergeTable``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.ranking import get_latest_rows
from gaugeline.operators.relational import union_labelled

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def semi_join_on_keys(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in ``updates_df``, using null-safe equality."""
    return _null_safe_key_join(target_df, updates_df, keys, "left_semi")


def anti_join_on_keys(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _null_safe_key_join(target_df, updates_df, keys, "left_anti")


def _null_safe_key_join(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    updated_keys_df = (
        updates_df.select(*keys).distinct().toDF(*(f"_updated_{key}" for key in keys))
    )
    return target_df.join(
        updated_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_updated_{key}")) for key in keys],
        how,
    )


def upsert_merge(keys: Sequence[str]) -> Merge:
    """Return a merge that upserts rows by key. It expects at most one update per key."""
    return lambda target_df, updates_df: get_latest_rows(
        union_labelled("_new", {0: target_df, 1: updates_df}), keys, ["_new"]
    )


def keep_latest_merge(keys: Sequence[str], order_cols: Sequence[str]) -> Merge:
    """Return a merge that keeps each key's latest row by ``order_cols``, regardless of duplicates or arrival order."""
    return lambda target_df, updates_df: get_latest_rows(
        target_df.unionByName(updates_df), keys, order_cols
    )


def aggregate_merge(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> Merge:
    """Return a merge that combines partial aggregates, e.g. ``aggregate_merge(["id"], cnt=F.sum, peak=F.max)``."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    return (
        lambda target_df, updates_df: target_df.unionByName(updates_df)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
