"""The cumulative output of a streaming SQL query matches its batch result under every execution strategy."""

import json

import pytest

from gaugeline.errors import (
    SchemaMismatchError,
    UnsupportedQueryError,
    UpdatingResultError,
)
from gaugeline.functions.accumulators import Accumulator
from gaugeline.functions.strings import SplitWords
from gaugeline.jobs.ordered_sql import run_accumulator_query, run_row_window_query
from gaugeline.jobs.user_sql import (
    NamedStream,
    insert_query,
    run_queries,
    run_query,
    run_window_query,
)
from gaugeline.operators.changelog import IS_ADD
from gaugeline.operators.relational import lateral_join, run_sql
from gaugeline.plans import user_functions
from gaugeline.plans.inputs import CHANGES, READINGS, SCHEMAS, open_table_feed, table
from gaugeline.sources.feeds import DeliveryFeed, TextFeed, Until
from tests.compare import assert_rows, to_sorted_rows, run_duckdb

APPEND_ONLY_QUERIES = {
    "filter": "SELECT seq, word FROM readings, LATERAL split_words(id) WHERE temperature > 40",
    "join": "SELECT r.seq, c.is_add AS kind FROM readings r JOIN changes c ON r.id = c.id AND r.seq = c.seq",
    "same_names": "SELECT a.id, b.id FROM readings a JOIN changes b ON a.seq = b.seq",
}
UPDATING_QUERIES = {
    "count": "SELECT id, count(*) FROM readings GROUP BY id",
    "dotted": "SELECT id, avg(temperature * 1.8) FROM readings WHERE temperature < 99 GROUP BY id",
    "computed_key": "SELECT count(*), length(id) % 3 AS kind, temperature FROM readings GROUP BY ALL",
    "hidden_key": "SELECT id, count(*) FROM readings GROUP BY id, seq % 2",
    "rollup": "SELECT id, count(*) FROM readings GROUP BY ROLLUP(id)",
    "percentile": "SELECT id, percentile_approx(temperature, 0.5) FROM readings WHERE temperature < 99 GROUP BY id",
    "keyed_having": "SELECT id, count(*) AS cnt FROM readings GROUP BY id HAVING cnt < 8",
    "own_flag": "SELECT is_add, count(*) FROM changes GROUP BY is_add",
    "having": "SELECT count(*) AS cnt FROM readings GROUP BY id HAVING cnt < 8",
    "top": "SELECT id, count(*) AS cnt FROM readings GROUP BY id ORDER BY cnt DESC, id LIMIT 6",
    "nested": "SELECT cnt, count(*) AS ids FROM (SELECT id, count(*) AS cnt FROM readings GROUP BY id) GROUP BY cnt",
    "distinct": "SELECT count(DISTINCT id) AS ids FROM readings",
    "over": "SELECT seq, count(*) OVER (PARTITION BY id) AS cnt FROM readings",
    "outer": "SELECT c.seq, r.id FROM changes c LEFT JOIN readings r USING (seq)",
    "subquery": "SELECT seq FROM readings WHERE seq = (SELECT max(seq) FROM readings)",
}
BATCH_ONLY_QUERIES = {"nested", "distinct", "over", "outer", "subquery"}


def apply_changelog(changelog_df):
    return (
        changelog_df.where(IS_ADD)
        .drop(IS_ADD, "batch_no")
        .exceptAll(changelog_df.where(f"NOT {IS_ADD}").drop(IS_ADD, "batch_no"))
    )


@pytest.fixture(scope="module")
def outcomes(run_ahead, new_session, odd_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("continuous")

    def check_batch_parity(name: str) -> None:
        spark = new_session()
        query = (APPEND_ONLY_QUERIES | UPDATING_QUERIES)[name]
        functions = {"split_words": SplitWords("_")}
        reevaluate = name in BATCH_ONLY_QUERIES
        readings_df = table(spark, odd_tables)
        for delivery_filter in ("delivery <= 2", "delivery != 7"):
            streams = [
                NamedStream(
                    "readings", DeliveryFeed(readings_df.where(delivery_filter))
                ),
                NamedStream("changes", open_table_feed(spark, odd_tables, CHANGES)),
            ]
            output_df = run_queries(
                streams, {name: query}, str(root / name), functions, reevaluate
            )[name]
        expected_df = run_sql(
            query,
            {
                "readings": readings_df.where(delivery_filter),
                "changes": table(spark, odd_tables, CHANGES),
            },
        )
        assert (IS_ADD in output_df.columns) == (name in UPDATING_QUERIES)
        assert_rows(
            apply_changelog(output_df) if name in UPDATING_QUERIES else output_df,
            to_sorted_rows(expected_df),
        )

    return run_ahead(test_output_adds_up_to_the_result_at_rest, check_batch_parity)


@pytest.mark.parametrize("name", APPEND_ONLY_QUERIES | UPDATING_QUERIES)
def test_output_adds_up_to_the_result_at_rest(request, outcomes, name):
    outcomes[request.node.name].result()


def test_runs_concurrent_queries_over_three_streams(spark, odd_tables):
    output_df = user_functions.continuous_user_sql(spark, odd_tables)
    expected_change_types = [
        ("converted", True),
        ("faults", True),
        ("word_counts", True),
        ("word_counts", False),
    ]
    assert_rows(output_df.select("query", IS_ADD).distinct(), expected_change_types)
    counts = [
        json.loads(row.result_row)
        for row in apply_changelog(output_df.where("query = 'word_counts'")).collect()
    ]
    expected = run_duckdb(
        odd_tables,
        f"SELECT word, count(*) FROM ({user_functions.LATERAL_SPLIT_SQL}) GROUP BY word",
    )
    assert_rows(expected, [(count["word"], count["cnt"]) for count in counts])


@pytest.fixture
def readings(spark):
    """Return a feed of three deliveries where sensor b advances the watermark, making sensor a's last reading late."""
    rows = [
        (1, "a", 105, 1.0, 1),
        (2, "a", 101, 2.0, 1),
        (3, "b", 111, 0.0, 2),
        (4, "a", 107, 6.0, 2),
    ]
    rows += [(5, "a", 120, 8.0, 3), (6, "a", 109, 9.0, 3)]
    return DeliveryFeed(spark.createDataFrame(rows, SCHEMAS[READINGS]), Until.ENDED)


def test_full_reevaluation_requires_opt_in(readings, tmp_path):
    with pytest.raises(UnsupportedQueryError, match="reevaluate"):
        run_query(readings, str(tmp_path), sql=UPDATING_QUERIES["distinct"])


def test_filtered_out_rows_and_end_of_stream_close_windows(readings, tmp_path):
    query = "SELECT window.end, count(*) FROM readings WHERE id = 'a' GROUP BY window(ts, '10 seconds')"
    assert_rows(
        run_window_query(readings, str(tmp_path), sql=query),
        [(110, 3, 2), (130, 1, None)],
    )


def test_chained_window_aggregations_count_all_rows(readings, tmp_path):
    query = """SELECT window.end, sum(cnt)
        FROM (SELECT window AS short, count(*) AS cnt FROM readings WHERE seq < 6 GROUP BY window(ts, '10 seconds'))
        GROUP BY window(short, '1 minute')"""
    assert_rows(
        run_query(readings, str(tmp_path), sql=query, time_column="ts"),
        [(120, 4), (180, 1)],
    )


def test_row_window_emits_each_row_once_and_retains_only_frame_state(
    spark, readings, tmp_path
):
    query = """select seq, sum(temperature) over w from readings where temperature <> 1
        window w as (partition by id order by ts rows between 1 preceding and current row)"""
    sums_df = run_query(readings, str(tmp_path), sql=query, time_column="ts")
    assert_rows(sums_df, [(2, 2, 1), (4, 8, 2), (3, 0, 3), (5, 14, None)])
    state_df = spark.read.parquet(
        str(max((tmp_path / "_state" / "recent").glob("version=*")))
    )
    assert_rows(state_df.select("seq"), [(5,)])


@pytest.mark.parametrize(
    "text",
    [
        "SELECT count(*) OVER () FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts ROWS 1 PRECEDING)",
        "SELECT count(*) OVER w FROM readings WINDOW w AS (PARTITION BY id ORDER BY temperature ROWS 1 PRECEDING)",
        "SELECT count(*) OVER w FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts)",
    ],
)
def test_rejects_row_windows_requiring_unbounded_state(readings, tmp_path, text):
    with pytest.raises(UnsupportedQueryError):
        run_row_window_query(readings, str(tmp_path), sql=text)


def test_sql_combines_accumulator_with_builtin_aggregates(readings, tmp_path):
    class ConcatValues(Accumulator):
        result_schema = "trail string"

        def start(self):
            return ""

        def add(self, state, value):
            return f"{state}{value:.0f}"

        def report(self, state):
            return (state,)

    query = """SELECT id, count(*), max(trail)
        FROM trail_of(TABLE(readings) PARTITION BY (id, window_end) ORDER BY (ts, seq), 'temperature')
        GROUP BY id, window_end"""
    result_df = run_accumulator_query(
        readings, str(tmp_path), {"trail_of": ConcatValues()}, sql=query
    )
    assert_rows(result_df, [("a", 3, "216"), ("b", 1, "0"), ("a", 1, "8")])


@pytest.mark.parametrize("sink", ["csv", "topic"])
def test_insert_writes_windowed_counts_and_rejects_incompatible_queries(
    spark, tmp_path, sink
):
    def run_insert(query: str, **options):
        feed = TextFeed(spark, str(tmp_path / "feed.txt"), Until.ENDED)
        return insert_query(
            feed,
            str(tmp_path / "out"),
            sql=query,
            columns="id string, n bigint",
            sink=sink,
            **options,
        )

    # The last line is intentionally malformed.
    (tmp_path / "feed.txt").write_text("a,1,2\na,9,2\na,10,2\noops\n")
    with pytest.raises(UpdatingResultError):
        run_insert("SELECT id, count(*) FROM readings GROUP BY id")
    with pytest.raises(SchemaMismatchError):
        run_insert("SELECT id, temperature FROM readings")
    assert not list(tmp_path.rglob("batch=*"))
    counts_df = run_insert(
        "SELECT id, count(*) FROM readings GROUP BY id, window(ts, '10 seconds')",
        time_column="ts",
    )
    assert_rows(counts_df, [("a", 2), ("a", 1)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("line"),
        [("oops",)],
    )


def test_column_name_does_not_collide_with_function_variable(spark):
    df = spark.createDataFrame([("a_b_",), ("",)], "pieces string")
    assert_rows(
        lateral_join(df, SplitWords("_")("pieces")).select("word"),
        [("a",), ("b",), ("",)],
    )
