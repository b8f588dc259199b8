"""Tests that check queries against hand-calculated results on small, synthetic boundary cases."""

import math
import sys

import pytest

from gaugeline.plans.catalog import QUERIES
from gaugeline.plans.inputs import CHANGES, LINES, MESSAGES, READINGS
from tests.compare import assert_rows
from tests.tables import write_table

A, B, UNFILLED = "a_x", "b_x", -sys.float_info.max
ADD, WITHDRAW = True, False

# Reading 2 advances the watermark to 110, exactly the window end of reading 3 and the event time of readings 4 and 5.
FEED_ROWS = [
    (1, A, 105, 10.0, 1),
    (2, B, 111, 20.0, 1),
    (3, A, 109, 20.0, 2),
    (4, A, 110, 30.5, 2),
    (5, A, 110, 30.5, 2),
    (6, None, 119, math.nan, 2),
    (7, B, 0, None, 2),
]
CHANGELOG_ROWS = [
    (1, WITHDRAW, A, 1, 9.0),
    (2, ADD, A, 2, 9.0),
    (3, ADD, A, 1, 4.0),
    (4, ADD, A, 1, 4.0),
    (5, ADD, A, 1, 1.0),
    (6, ADD, None, 1, math.inf),
    (7, ADD, None, 1, 0.0),
    (8, WITHDRAW, B, 1, 3.0),
    (9, ADD, B, 1, math.nan),
]
# Offset 6 is fetched twice, and offset 11 is deliberately malformed.
FETCHED_MESSAGES = [
    (0, 5, b"a,10,1"),
    (0, 6, b"a,19,4"),
    (0, 6, b"a,19,4"),
    (0, 9, b"a,20,7"),
    (0, 11, b"?"),
]
FETCHED_MESSAGES.append((3, 2, b"a,10,NaN"))
TOPIC = [
    (offset, partition, 0, None, payload)
    for partition, offset, payload in FETCHED_MESSAGES
]

EXPECTED_FEED_RESULTS = {
    "watermark_trace": [
        *[(1, A, 105, None, 0), (2, B, 111, 104, 0), (3, A, 109, 110, 1)],
        *[(4, A, 110, 110, 0), (5, A, 110, 110, 0), (6, None, 119, 110, 0)],
    ],
    "late_data_drop": [
        (A, 110, 1, 1),
        (A, 120, 2, 0),
        (B, 120, 1, 0),
        (None, 120, 1, 0),
    ],
    "watermark_delay_tradeoff": [
        (0, 6, 1, 1),
        (1, 6, 1, 1),
        *((n, 6, 0, 0) for n in (2, 5, 10, 30, 60, 300, 3600)),
    ],
    "delivery_watermarks": [(1, None, 2, 0), (2, 110, 4, 1)],
    "window_hottest_sensors": [
        *[(106, 1, A, 10.0), (110, 1, A, 20.0)],
        *[(114, 1, A, 30.5), (114, 2, B, 20.0), (118, 1, A, 30.5), (118, 2, B, 20.0)],
    ],
    "window_top_two": [
        *[(A, 110, 20.0, 1), (A, 110, 10.0, 2), (A, 120, 30.5, 1), (A, 120, 30.5, 2)],
        *[
            (B, 120, 20.0, 1),
            (B, 120, UNFILLED, 2),
            (None, 120, UNFILLED, 1),
            (None, 120, UNFILLED, 2),
        ],
    ],
    "id_word_rollup": [("a", 1, 4, 22.75), ("b", 1, 2, 20.0), ("x", 2, 6, 22.2)],
    "leaderboard_changelog": [
        *[(1, 1, ADD, B, 20.0), (2, 1, WITHDRAW, B, 20.0), (2, 1, ADD, A, 30.5)],
        *[(1, 2, ADD, A, 10.0), (2, 2, WITHDRAW, A, 10.0), (2, 2, ADD, B, 20.0)],
    ],
    "rollup_cascade": [
        *[
            (10, A, 110, 2, 10.0, 20.0, 15.0),
            (10, A, 120, 2, 30.5, 30.5, 30.5),
            (10, B, 120, 1, 20.0, 20.0, 20.0),
        ],
        *[(60, A, 120, 4, 10.0, 30.5, 22.75), (60, B, 120, 1, 20.0, 20.0, 20.0)],
        *[(3600, A, 3600, 4, 10.0, 30.5, 22.75), (3600, B, 3600, 1, 20.0, 20.0, 20.0)],
        *[
            (86400, A, 86400, 4, 10.0, 30.5, 22.75),
            (86400, B, 86400, 1, 20.0, 20.0, 20.0),
        ],
    ],
    "stream_window_corrections": [
        *[(1, A, 110, ADD, 1), (1, B, 120, ADD, 1)],
        *[(2, A, 110, WITHDRAW, 1), (2, A, 110, ADD, 2), (2, A, 120, ADD, 2)],
    ],
    "top_two_changes_only": [
        *[(1, 1, ADD, A, 10.0), (2, 1, ADD, B, 20.0)],
        *[(3, 1, WITHDRAW, A, 10.0), (3, 1, ADD, A, 20.0), (3, 2, ADD, A, 10.0)],
        *[
            (4, 1, WITHDRAW, A, 20.0),
            (4, 1, ADD, A, 30.5),
            (4, 2, WITHDRAW, A, 10.0),
            (4, 2, ADD, A, 20.0),
        ],
        *[(5, 2, WITHDRAW, A, 20.0), (5, 2, ADD, A, 30.5)],
    ],
    "stream_jump_alerts": [(4, A, 110, 30.5, 20.0)],
    "stream_latest_upsert": [(A, 5, 110, 30.5), (B, 2, 111, 20.0)],
}
# Maps each query name to (input table, input rows, expected rows).
EXAMPLES = {
    name: (READINGS, FEED_ROWS, expected)
    for name, expected in EXPECTED_FEED_RESULTS.items()
} | {
    "feed_quality_report": (
        READINGS,
        [*FEED_ROWS, (8, B, 110, 1.0, 2)],
        [
            (A, 4, 0, 0, 1, 0, 105, 110),
            (B, 3, 1, 1, 0, 1, 110, 111),
            (None, 1, 0, 1, 0, 0, 119, 119),
        ],
    ),
    # "Aa" and "BB" both hash to 31 * 65 + 97 = 2112, or 2597.76 after scaling by 1.23.
    "id_hash_collisions": (
        READINGS,
        list(enumerate(["Aa", "Aa", "BB", "Ab", None])),
        [("Aa", 2597, 2, 2), ("BB", 2597, 2, 1)],
    ),
    "retractable_average": (CHANGES, CHANGELOG_ROWS, [(A, 3, 3.0), (None, 1, 0.0)]),
    "retractable_top_two": (
        CHANGES,
        CHANGELOG_ROWS,
        [(A, 4.0, 1), (A, 4.0, 2), (None, math.inf, 1), (None, 0.0, 2)],
    ),
    "topic_offset_audit": (
        MESSAGES,
        TOPIC,
        [(0, 5, 11, 4, 1, 2, 3), (3, 2, 2, 1, 0, 0, 0)],
    ),
    "topic_window_summary": (
        MESSAGES,
        TOPIC,
        [("a", 20, 3, 1.0, 4.0, 3.0), ("a", 30, 1, 7.0, 7.0, 7.0)],
    ),
    "line_fault_report": (
        LINES,
        [
            (1, "f", "a,1,2,more"),
            (4, "f", "a,x,y"),
            (5, "f", ""),
            (6, "f", "a,1,"),
            (7, "g", "a,1,NaN"),
        ],
        [("f", 4, 1, 1, 1, 4), ("g", 1, 0, 0, 0, None)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(run_ahead, new_session, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def check_example(name: str) -> None:
        table_name, rows, expected = EXAMPLES[name]
        write_table(base_dir / name / f"{table_name}.parquet", table_name, rows)
        assert_rows(QUERIES[name](new_session(), str(base_dir / name)), expected)

    return run_ahead(test_worked_example, check_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(request, outcomes, name):
    outcomes[request.node.name].result()
