"""Projection, filtering, grouping and SQL for both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.errors import UnknownColumnError


def select_and_rename(df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select ``columns`` in order, followed by renamed ones, e.g. ``select_and_rename(df, "id", at="ts")``."""
    return df.select(
        *columns, *(F.col(source).alias(name) for name, source in aliases.items())
    )


def sensor_temperatures(readings: DataFrame, sensor_id: str) -> DataFrame:
    """Return the ``id`` and ``temperature`` of one sensor's readings."""
    return readings.select("id", "temperature").where(F.col("id") == sensor_id)


def count_per_key(df: DataFrame, key: str) -> DataFrame:
    """Count the rows per ``key`` as ``cnt``. Null keys form their own group with a count of 0."""
    return df.groupBy(key).agg(F.count(key).alias("cnt"))


def run_sql(
    sql_text: str, views: Mapping[str, DataFrame], **parameters: Any
) -> DataFrame:
    """Register ``views`` as temporary views and run ``sql_text``, binding its ``:name`` parameters."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return next(iter(views.values())).sparkSession.sql(sql_text, parameters or None)


def select_and_filter(
    df: DataFrame, projection: str, condition: str | None = None
) -> DataFrame:
    """Apply a SQL select list, then filter the result. Unknown columns raise ``UnknownColumnError`` immediately."""
    try:
        # Escape braces, since ``sql`` uses string formatting to substitute the DataFrame.
        select_list = projection.replace("{", "{{").replace("}", "}}")
        projected_df = df.sparkSession.sql(
            f"SELECT {select_list}\nFROM {{rows}}", rows=df
        )
        return (
            projected_df
            if condition is None
            else projected_df.where(
                F.expr(_validate_condition(projected_df, condition))
            )
        )
    except AnalysisException as error:
        if (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise UnknownColumnError(error.getMessage().splitlines()[0]) from error
        raise


def _validate_condition(projected_df: DataFrame, condition: str) -> str:
    """Check that ``condition`` uses only projected columns. A filter can resolve dropped columns; a select cannot."""
    projected_df.select(F.expr(condition))
    return condition


def lateral_join(
    df: DataFrame,
    function_call: Column,
    aliases: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Join each row to the rows that a table function returns for it, without a shuffle.

    ``aliases`` renames the function's columns. A row for which the function returns nothing is dropped,
    or kept once with nulls if ``outer`` is set.
    """
    generator = F.inline_outer(function_call) if outer else F.inline(function_call)
    return df.select("*", generator.alias(*aliases) if aliases else generator)


def union_labelled(label_col: str, dfs_by_label: Mapping[Any, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, recording each one's label in ``label_col``."""
    union_df, *remaining_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df
