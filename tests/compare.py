"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.plans.inputs import SCHEMAS


def run_duckdb(tables_dir: str | Path, query: str) -> pa.Table:
    """Run ``query`` on the sensor tables in ``tables_dir``, each a Parquet file or a directory of Parquet files."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*map(_values, table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual, expected = to_sorted_rows(result), sort_rows(expected)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _rows_match(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(actual)} rows for {len(expected)} expected; first differences: {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, tables_dir: str | Path, query: str) -> None:
    actual = result.toArrow()
    expected = run_duckdb(tables_dir, query)
    assert _column_types(actual) == _column_types(expected)
    assert_rows(actual, to_sorted_rows(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return [
            None if micros is None else micros // 10**6
            for micros in column.cast("int64").to_pylist()
        ]
    return column.to_pylist()


def _sort_key(row: tuple) -> tuple:
    """Compare floats last and at reduced precision, so that rounding errors do not affect the order."""
    exact_key = [
        (value is None, value)
        for value in (0 if isinstance(value, float) else value for value in row)
    ]
    return exact_key, [
        f"{value + 0.0123456789:.6e}" for value in row if isinstance(value, float)
    ]


def _rows_match(got: tuple, wanted: tuple) -> bool:
    return got == wanted or (
        len(got) == len(wanted) and all(map(_values_match, got, wanted))
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
