"""Anomaly scoring of readings against each sensor's recent measurements and long-term statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.moving import RowWindow
from gaugeline.operators.running import Totals, previous
from gaugeline.readings import is_measurement

SCORES_SCHEMA = (
    "spike_score double, drift_score double, stuck_score double, verdict string"
)

# Number of consecutive readings that must deviate to count as drift. Also the warm-up length.
RECENT_READING_COUNT = 5
# Noise floor in degrees, so that a small change on a constant sensor is not flagged as a spike.
MIN_SPREAD = 0.5
SPIKE_THRESHOLD = 6.0
DRIFT_THRESHOLD = 3.0
# Expected second-smallest absolute difference between five consecutive Gaussian samples, in standard deviations.
TYPICAL_STEP = 0.8
# Long-term statistics use integer hundredths of a degree, clamped to these bounds, so that sums are exact.
UNITS_PER_DEGREE = 100
MAX_DEGREES = 10_000.0


def anomaly_window(lookback_rows: int) -> RowWindow:
    if lookback_rows < 2 * RECENT_READING_COUNT:
        raise ValueError(f"memory must be at least {2 * RECENT_READING_COUNT} readings")
    return RowWindow(["id"], ["seq"], lookback_rows)


def score_recent(window: RowWindow, prepared_df: DataFrame) -> DataFrame:
    """Score measurements prepared for ``anomaly_window`` and add the window's ``latest`` and ``oldest`` values.

    - ``spike_score``: the absolute z-score relative to the lookback window.
    - ``stuck_score``: the fraction of the lookback window covered by the current run of identical values.
    """
    lookback_rows = window.preceding
    value = F.col("temperature")
    row_number = F.row_number().over(window.ordering)
    lookback_window = window.ordering.rowsBetween(-lookback_rows, -1)
    stats_df = prepared_df.withColumns(
        {
            "place": row_number,
            "changed_at": F.when(
                ~value.eqNullSafe(F.lag(value).over(window.ordering)), row_number
            ),
            "level": F.avg(value).over(lookback_window),
            "square": F.avg(value * value).over(lookback_window),
            "latest": F.array(
                *(
                    F.lag(value, i).over(window.ordering)
                    for i in range(RECENT_READING_COUNT)
                )
            ),
            "oldest": F.array(
                *(
                    F.lag(value, lookback_rows - i).over(window.ordering)
                    for i in range(RECENT_READING_COUNT)
                )
            ),
        }
    )
    stddev = F.sqrt(
        F.greatest(F.col("square") - F.col("level") ** 2, F.lit(MIN_SPREAD**2))
    )
    rows_since_change = F.col("place") - F.max("changed_at").over(window.ordering)
    return window.select(
        stats_df,
        "seq",
        "id",
        "temperature",
        F.when(F.col("place") >= RECENT_READING_COUNT, F.col("latest")).alias("latest"),
        F.when(F.col("place") > lookback_rows, F.col("oldest")).alias("oldest"),
        F.when(
            F.col("place") > RECENT_READING_COUNT,
            F.abs(value - F.col("level")) / stddev,
        )
        .otherwise(0.0)
        .alias("spike_score"),
        (F.least(rows_since_change, F.lit(lookback_rows)) / lookback_rows).alias(
            "stuck_score"
        ),
    )


def long_term_stats() -> Totals:
    """Return running aggregates for a sensor's all-time level and noise, and its level range before the lookback.

    All are based on medians of values and of consecutive differences, so they are robust to a single spike.
    Unlike a variance, this noise estimate does not grow as the level drifts.
    """
    latest = F.col("latest")
    abs_diffs = F.array(
        *(F.abs(latest[i] - latest[i + 1]) for i in range(RECENT_READING_COUNT - 1))
    )

    def to_fixed_point(degrees: Column) -> Column:
        clamped = F.greatest(F.lit(-MAX_DEGREES), F.least(F.lit(MAX_DEGREES), degrees))
        return F.when(
            latest.isNotNull(), F.rint(clamped * UNITS_PER_DEGREE).cast("bigint")
        ).otherwise(0)

    return Totals(
        learned=(F.sum, latest.isNotNull().cast("bigint")),
        levels=(F.sum, to_fixed_point(_median("latest"))),
        steps=(F.sum, to_fixed_point(F.sort_array(abs_diffs)[1])),
        lowest=(F.min, _median("oldest")),
        highest=(F.max, _median("oldest")),
    )


def classify_anomalies(df: DataFrame) -> DataFrame:
    """Add ``drift_score`` and ``verdict`` to the output of ``score_recent``, given the running ``long_term_stats``.

    ``drift_score`` is how far *all* of the latest values lie to one side of the sensor's all-time level, in
    standard deviations of its noise. It is 0 within the sensor's historical range, as in a daily cycle,
    whereas a ramp keeps leaving that range. The ``verdict`` is 'learning' during warm-up, then 'spike',
    'stuck', 'drift' or 'normal'.
    """
    divisor = previous("learned") * UNITS_PER_DEGREE
    level = F.try_divide(previous("levels"), divisor)
    noise = F.greatest(
        F.try_divide(previous("steps"), divisor) / TYPICAL_STEP, F.lit(MIN_SPREAD)
    )
    shift = F.greatest(
        F.array_min("latest") - level, level - F.array_max("latest"), F.lit(0.0)
    )
    verdict = (
        F.when(F.col("learned") <= 1, "learning")
        .when(F.col("spike_score") > SPIKE_THRESHOLD, "spike")
        .when(F.col("stuck_score") == 1, "stuck")
        .when(F.col("drift_score") > DRIFT_THRESHOLD, "drift")
        .otherwise("normal")
    )
    suppress_drift = (F.col("learned") <= RECENT_READING_COUNT) | _median(
        "latest"
    ).between(F.col("lowest"), F.col("highest"))
    scored_df = df.withColumn(
        "drift_score", F.when(suppress_drift, 0.0).otherwise(shift / noise)
    )
    score_cols = "spike_score", "drift_score", "stuck_score"
    return scored_df.select(
        "seq", "id", "temperature", *score_cols, verdict.alias("verdict")
    )


def get_unusable_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that cannot be scored or used for training, with ``verdict`` set to 'unusable'."""
    return readings.where(~is_measurement().eqNullSafe(True)).withColumn(
        "verdict", F.lit("unusable")
    )


def _median(array_col: str) -> Column:
    return F.sort_array(array_col)[RECENT_READING_COUNT // 2]
