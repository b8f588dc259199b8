"""Ordered operators match a sequential reference implementation regardless of how hot keys are sliced."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gaugeline.analytics.quantiles import exact_quantiles
from gaugeline.analytics.series import (
    WINDOWS_PER_BLOCK,
    find_overheating,
    resample_readings,
)
from gaugeline.functions.accumulators import ExponentialSmoothing
from gaugeline.functions.sums import collect_digit_positions
from gaugeline.operators.changelog import (
    average_messages,
    diff_tables,
    materialize_changelog,
    flag_orphan_retractions,
)
from gaugeline.operators.folds import Fold, aggregate
from gaugeline.operators.moving import RowWindow
from gaugeline.operators.ranking import top_k_values
from gaugeline.operators.running import Average, TopTwo, with_running_aggregate
from gaugeline.operators.slicing import (
    SLICE,
    SLICES_PER_PARTITION,
    skew_aware_join,
    slice_hot_keys,
)
from gaugeline.readings import NUMBERED_READING_SCHEMA
from tests.compare import assert_rows

_rng = random.Random(5)
ROWS = [
    (
        seq,
        _rng.choice(["busy"] * 4 + ["b", None]),
        _rng.choice([None, 1.5, round(_rng.uniform(-9, 9), 3)]),
    )
    for seq in sorted(_rng.sample(range(-50, 2**40), 90))
]


def shuffled_df(spark):
    return spark.createDataFrame(
        random.Random(1).sample(ROWS, len(ROWS)), "seq bigint, id string, t double"
    )


def get_cumulative_values():
    """Yield each row's ``seq`` and the values for its key up to and including that row."""
    values_by_key = defaultdict(list)
    for seq, key, value in ROWS:
        values_by_key[key].append(value)
        yield seq, list(values_by_key[key])


def drop_nulls(values):
    return [value for value in values if value is not None]


@pytest.mark.parametrize(
    "order", ["id", "id * id * id", "if(id < 10, id, 4000000000000 + id)"]
)
def test_slice_size_is_bounded_when_many_rows_share_key_and_timestamp(
    new_session, order
):
    df = (
        new_session(slice_rows=100)
        .range(120_000)
        .selectExpr(
            "if(id % 3 = 0, -1, id % 5000) AS sensor", "7 AS ts", f"{order} AS seq"
        )
    )
    slices = slice_hot_keys(df, ["sensor"], ["ts", "seq"])
    max_slice_size = (
        slices.rows.groupBy("sensor", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 2.5 * 120_000 / (8 * SLICES_PER_PARTITION)
    assert_rows(slices.busy.groupBy("sensor").count(), [(-1, 40_000)])


def test_unskewed_keys_are_not_sliced(spark):
    assert (
        slice_hot_keys(
            spark.range(100_000).selectExpr("id % 500 AS sensor", "id"),
            ["sensor"],
            ["id"],
        ).busy
        is None
    )


def test_hot_key_is_sliced_even_in_small_input(new_session):
    df = new_session(slice_rows=10).range(25).selectExpr("0 AS sensor", "id")
    assert (
        slice_hot_keys(df, ["sensor"], ["id"]).rows.select(SLICE).distinct().count()
        == 3
    )


def test_sliced_fold_matches_unsliced_fold_within_tolerance(new_session):
    def compute_smoothed(slice_rows):
        df = shuffled_df(new_session(slice_rows)).dropna(subset="t")
        return {
            row.id: row.smoothed
            for row in aggregate(df, ["id"], ["seq"], fold).collect()
        }

    fold = Fold(ExponentialSmoothing(0.1), "t")
    assert compute_smoothed(3) == pytest.approx(
        compute_smoothed(None), rel=0, abs=1e-13
    )


def test_running_average_is_exact_at_any_magnitude(spark_either_way):
    values = [
        2e6,
        3.4e38,
        0.0005,
        -3.4e38,
        -2e6,
        5e-324,
        -0.0005,
        1.7e308,
        2.0**-14,
        -1.7e308,
        2.0**26 - 2.0**-27,
    ]
    df = spark_either_way.createDataFrame(list(enumerate(values)), "seq int, t double")
    averaged_df = with_running_aggregate(
        df, [], ["seq"], Average(F.col("t"), collect_digit_positions(df, F.col("t")))
    )
    means = [
        mean for _, mean in sorted(averaged_df.select("seq", Average.mean()).collect())
    ]
    assert means == pytest.approx(
        [math.fsum(values[:n]) / n for n in range(1, len(values) + 1)], rel=1e-15, abs=0
    )


def test_running_top_two(spark_either_way):
    ranked_df = with_running_aggregate(
        shuffled_df(spark_either_way), ["id"], ["seq"], TopTwo(F.col("t"))
    )
    expected = [
        (seq, len(values), *(sorted(drop_nulls(values), reverse=True) + [None] * 2)[:2])
        for seq, values in get_cumulative_values()
    ]
    assert_rows(ranked_df.select("seq", "n", "highest", "runner_up"), expected)


def test_running_average_is_identical_with_and_without_slicing(new_session):
    def build_changelog(slice_rows):
        return average_messages(
            with_running_aggregate(
                shuffled_df(new_session(slice_rows)),
                ["id"],
                ["seq"],
                Average(F.col("t")),
            )
        )

    unsliced_df = build_changelog(None)
    sliced_df = build_changelog(3)
    assert set(unsliced_df.collect()) == set(sliced_df.collect())
    expected_means = [
        (
            seq,
            (
                math.fsum(drop_nulls(values)) / len(drop_nulls(values))
                if drop_nulls(values)
                else None
            ),
        )
        for seq, values in get_cumulative_values()
    ]
    assert_rows(
        sliced_df.where("is_add").select("seq", "avg_temperature"), expected_means
    )
    assert_rows(
        materialize_changelog(sliced_df, ["id", "avg_temperature"]).select(
            "id", "copies"
        ),
        [("busy", 1), ("b", 1), (None, 1)],
    )


def test_running_average_handles_extreme_values(spark):
    series = {
        "tiny": [1e-300, 3e-300],
        "huge": [1e300, 1.0],
        "inf": [math.inf, 1.0],
        "both": [math.inf, -math.inf],
    }
    df = spark.createDataFrame(
        [(key, *row) for key in series for row in enumerate(series[key])],
        "id string, seq int, t double",
    )
    final_df = (
        with_running_aggregate(df, ["id"], ["seq"], Average(F.col("t")))
        .where("seq = 1")
        .select("id", Average.mean())
    )
    assert {key: repr(mean) for key, mean in final_df.collect()} == {
        key: repr(sum(v) / 2) for key, v in series.items()
    }


@pytest.mark.parametrize("preceding", [0, 1, 4])
def test_row_window_spans_slices_smaller_than_frame(spark_either_way, preceding):
    window = RowWindow(["id"], ["seq"], preceding)
    frames_df = window.select(
        window.prepare(shuffled_df(spark_either_way)),
        "seq",
        F.collect_list("t").over(window.frame),
    )
    assert_rows(
        frames_df,
        [
            (seq, drop_nulls(values[-preceding - 1 :]))
            for seq, values in get_cumulative_values()
        ],
    )


def test_orphan_retractions_do_not_cancel_later_inserts(spark_either_way):
    changelog = [
        (seq, key, value is not None and value > 1) for seq, key, value in ROWS
    ]
    row_counts, expected_orphans = Counter(), []
    for seq, key, is_add in changelog:
        if is_add or row_counts[key]:
            row_counts[key] += 1 if is_add else -1
        else:
            expected_orphans.append((seq,))
    flagged_df = flag_orphan_retractions(
        spark_either_way.createDataFrame(
            changelog, "seq bigint, id string, is_add boolean"
        ),
        ["id"],
        ["seq"],
    )
    assert expected_orphans
    assert_rows(flagged_df.where("is_orphan").select("seq"), expected_orphans)


def test_exact_quantiles(spark_either_way):
    quantiles_df = exact_quantiles(
        shuffled_df(spark_either_way).dropna(subset="t"),
        ["id"],
        "t",
        low=Fraction(1, 10),
        mid=Fraction(1, 2),
    )
    groups = {
        key: sorted(drop_nulls(value for _, row_key, value in ROWS if row_key == key))
        for key in ("busy", "b", None)
    }
    assert_rows(
        quantiles_df,
        [
            (key, len(v), v[-(-len(v) // 10) - 1], v[-(-len(v) // 2) - 1])
            for key, v in groups.items()
        ],
    )


def test_skew_aware_join_matches_hot_and_regular_keys(spark_either_way):
    lookup_df = spark_either_way.createDataFrame(
        [("busy", 1), ("b", 2), ("unused", 3)], "id string, code int"
    )
    joined_df = skew_aware_join(
        shuffled_df(spark_either_way), lookup_df, ["id"]
    ).select("seq", "code")
    assert_rows(
        joined_df, [(seq, {"busy": 1, "b": 2}[key]) for seq, key, _ in ROWS if key]
    )


def test_overheating_across_slices_is_one_episode(spark_either_way):
    temperatures = (
        [0.0] * 3 + [200.0] * 20 + [0.0] * 4 + [300.0] + [-900.0] + [50.0] * 9
    )
    rows = [
        (100 - n, "a", 1000 + n, temperature)
        for n, temperature in enumerate(temperatures)
    ]
    episodes_df = find_overheating(
        spark_either_way.createDataFrame(rows, NUMBERED_READING_SCHEMA), limit=40
    )
    assert_rows(
        episodes_df,
        [
            (97, "a", 1003, 1024, 22, 200.0),
            (73, "a", 1027, 1027, 1, 300.0),
            (69, "a", 1031, 1037, 7, 50.0),
        ],
    )


def test_resampling_interpolates_only_short_gaps_across_blocks(spark):
    boundary = 10 * WINDOWS_PER_BLOCK
    df = spark.createDataFrame(
        [
            (1, "a", boundary - 20, 0.0),
            (2, "a", boundary + 10, 3.0),
            (3, "a", boundary + 50, 9.0),
        ],
        NUMBERED_READING_SCHEMA,
    )
    expected = [(-10, 1, 0.0), (0, 0, 1.0), (10, 0, 2.0), (20, 1, 3.0), (60, 1, 9.0)]
    assert_rows(
        resample_readings(df, 10, longest_gap=2),
        [("a", boundary + offset, *rest) for offset, *rest in expected],
    )


def test_top_k_gives_ties_distinct_ranks_and_pads_missing_ranks(spark):
    df = spark.createDataFrame(
        [("a", 5.0, 2), ("a", 9.0, 1), ("a", 1.0, 4), ("b", 2.0, 1), ("c", None, 5)],
        "id string, t double, n int",
    )
    top_values = {"a": [9.0, 5.0, 5.0], "b": [2.0, -1.0, -1.0], "c": [-1.0] * 3}
    expected = [
        (key, value, rank)
        for key, values in top_values.items()
        for rank, value in enumerate(values, 1)
    ]
    assert_rows(top_k_values(df, ["id"], "t", 3, copies="n", padding=-1.0), expected)
    assert_rows(
        top_k_values(df, ["id"], "t", 3, copies="n"),
        [row for row in expected if row[1] > 0],
    )


def test_diff_tables_counts_duplicate_rows(spark):
    old_df = spark.range(25_003).selectExpr("least(id, 3) AS value")
    new_df = spark.createDataFrame([(0,), (1,), (1,), (3,), (None,)], "value bigint")
    counts_df = diff_tables(old_df, new_df).groupBy("is_add", "value").count()
    assert_rows(
        counts_df, [(True, 1, 1), (True, None, 1), (False, 2, 1), (False, 3, 24_999)]
    )
