"""Every catalog query with reference SQL returns the same columns and rows as DuckDB."""

import pytest

from gaugeline.plans.catalog import QUERIES, duckdb_sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def outcomes(run_ahead, new_session, small_tables, odd_tables, empty_tables):
    def check_query(name: str, tables: str) -> None:
        tables_dir = {"small": small_tables, "odd": odd_tables, "empty": empty_tables}[
            tables
        ]
        spark = new_session(slice_rows=10 if tables == "odd" else None)
        if tables == "odd":
            spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        assert_matches_sql(
            QUERIES[name](spark, tables_dir), tables_dir, duckdb_sql(name)
        )

    return run_ahead(test_query_matches_sql, check_query)


@pytest.mark.parametrize("name", [name for name in QUERIES if duckdb_sql(name)])
@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_query_matches_sql(request, outcomes, name, tables):
    outcomes[request.node.name].result()
