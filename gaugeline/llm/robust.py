"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

The estimate is the mean and covariance of the ``support`` fraction of a group with the smallest covariance
determinant. Starting from the medians, each concentration step (Rousseeuw and Van Driessen, 1999) refits on
the rows nearest to the previous estimate, until the determinant converges.

Each step is one pass over all rows. It pre-aggregates moments into narrow distance buckets (rings) before the
shuffle, then takes buckets nearest first, giving the last a partial weight. No group's rows are ever sorted or
collected into a single task.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.joins import fits_broadcast
from gaugeline.operators.slicing import skew_aware_join
from gaugeline.storage.locations import materialize

RINGS_PER_DOUBLING = 8
# Stop iterating when no group's log-determinant decreases by more than this.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 20
# Size of one estimate row, in units of about 32 bytes.
ESTIMATE_ROW_WEIGHT = 16


def fit_robust_covariance(
    points: DataFrame, floors: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Estimate each ``cohort``'s ``size``, ``centre``, row-major ``precision`` matrix and ``log_determinant``.

    ``points`` has the columns ``cohort`` and ``point``, an array of doubles; neither may contain nulls. ``floors``
    are per-feature standard deviations whose squares are added to the covariance diagonal, which keeps the
    matrix invertible for constant features and tiny groups.
    """
    dimensions = len(floors)
    # Rounding limits the number of distinct values the exact median keeps in memory.
    medians = F.array(
        *(F.median(F.round(F.col("point")[i], 2)) for i in range(dimensions))
    )
    initial_centres = points.groupBy("cohort").agg(
        F.count("*").alias("size"), medians.alias("centre")
    )
    estimates = materialize(
        _add_precision_matrix(
            initial_centres, F.array_repeat(F.lit(0.0), dimensions**2), floors
        )
    )
    join_estimates = choose_join_strategy(estimates)
    estimates = estimates.withColumn("log_determinant", F.lit(math.inf))
    for _ in range(MAX_ITERATIONS):
        estimates = materialize(
            _run_concentration_step(join_estimates(points, estimates), floors, support)
        )
        if estimates.where(
            F.col("previous") - F.col("log_determinant") > CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    return estimates.drop("previous")


def choose_join_strategy(
    estimates: DataFrame,
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that joins on ``cohort``: a broadcast join if ``estimates`` is small, else a skew-aware one."""
    if fits_broadcast(estimates, ESTIMATE_ROW_WEIGHT):
        return lambda left, right: left.join(F.broadcast(right), "cohort")
    return lambda left, right: skew_aware_join(left, right, ["cohort"])


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
    deltas = [f"(point[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def chi_squared_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-squared CDF at ``x`` using the series expansion of the incomplete gamma function."""
    half_x, shape = x / 2, dof / 2
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i, dimensions)]


def _run_concentration_step(
    points: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Compute the next estimates from points already joined with their cohort's current estimate."""
    axes = range(len(floors))
    moments = {f"mean_{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"product_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(len(axes))
    }
    distance_bucket = F.floor(
        RINGS_PER_DOUBLING * F.log2(squared_distance(len(axes)) + 0.01)
    ).alias("ring")
    bucket_stats = points.groupBy(
        "cohort", "size", F.col("log_determinant").alias("previous"), distance_bucket
    ).agg(
        F.count("*").alias("rows"),
        *(F.expr(f"sum({moment}) AS {name}") for name, moment in moments.items()),
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("cohort").orderBy("ring")
    ) - F.col("rows")
    support_size = F.ceil(support * F.col("size"))
    weight = (
        F.least(
            F.lit(1.0),
            F.greatest(F.lit(0.0), (support_size - preceding_rows) / F.col("rows")),
        )
        / support_size
    )
    support_stats = bucket_stats.withColumn("weight", weight).groupBy(
        "cohort", "size", "previous"
    )
    support_stats = support_stats.agg(
        *(F.expr(f"sum(weight * {name}) AS {name}") for name in moments)
    )

    # Consistency correction: trimming a normal distribution to the support shrinks its covariance by this factor.
    correction = support / chi_squared_cdf(
        chi_squared_quantile(support, len(axes)), len(axes) + 2
    )
    cov_terms = (
        f"{correction}D * (product_{min(i, j)}_{max(i, j)} - mean_{i} * mean_{j})"
        for i in axes
        for j in axes
    )
    estimates = support_stats.withColumn(
        "centre", F.array(*(f"mean_{i}" for i in axes))
    )
    return _add_precision_matrix(
        estimates, F.expr(f"array({', '.join(cov_terms)})"), floors
    ).drop(*moments)


def _add_precision_matrix(
    groups: DataFrame, covariance: Column, floors: Sequence[float]
) -> DataFrame:
    """Add the ``precision`` and ``log_determinant`` of the regularised covariance, using the sweep operator."""
    size = len(floors)
    ridge = F.lit(
        [floors[i] ** 2 if i == j else 0.0 for i in range(size) for j in range(size)]
    )
    pivot = f"state.cells[k * {size + 1}]"
    sweep_expr = f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', scatter, 'log_determinant', 0D),
        (state, k) -> named_struct(
            'cells', transform(state.cells, (cell, n) -> CASE
                WHEN n = k * {size + 1} THEN -1 / cell
                WHEN n DIV {size} = k OR n % {size} = k THEN cell / {pivot}
                ELSE cell - state.cells[n - n % {size} + k] * state.cells[k * {size} + n % {size}] / {pivot}
            END),
            'log_determinant', state.log_determinant + ln({pivot})))"""
    output_cols = {
        "precision": F.transform("swept.cells", lambda x: -x),
        "log_determinant": F.col("swept.log_determinant"),
    }
    regularised = groups.withColumn(
        "scatter", F.zip_with(covariance, ridge, lambda x, y: x + y)
    )
    return (
        regularised.withColumn("swept", F.expr(sweep_expr))
        .withColumns(output_cols)
        .drop("scatter", "swept")
    )
