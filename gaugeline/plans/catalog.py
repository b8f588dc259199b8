"""Registry for looking up built-in queries and their DuckDB SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans import (
    changelogs,
    files,
    line_jobs,
    models,
    relational,
    reports,
    stream_windows,
    streams,
    topics,
    user_functions,
    user_queries,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    line_jobs,
    files,
    topics,
    relational,
    user_functions,
    user_queries,
    windows,
    stream_windows,
    streams,
    changelogs,
    reports,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def duckdb_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the query ``name``, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
