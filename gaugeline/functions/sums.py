"""Deterministic, order-independent summation of doubles.

A retraction must match the retracted average bit for bit, even if it is computed by another task or in
another micro-batch. Floating-point addition depends on order, so it cannot guarantee that. However, every finite
double is an integer multiple of 2^-1074. That integer is split into digits of ``BITS_PER_DIGIT`` bits, and the
digits at each position are summed as integers, which is exact at any magnitude. Only the total is rounded.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allows 8 * 10^12 digits to be summed without overflowing a 64-bit integer.
BITS_PER_DIGIT = 20
MIN_EXPONENT = -1074
ALL_DIGIT_POSITIONS = range(math.ceil((1024 - MIN_EXPONENT) / BITS_PER_DIGIT))
# The 53 significand bits of a double lie within this range around floor(log2(abs(value))).
BITS_BELOW, BITS_ABOVE = 53, 1


def collect_digit_positions(df: DataFrame, value: Column) -> list[int]:
    """Collect the positions where any value may have a nonzero digit. Other positions do not affect the sum."""
    return sorted(
        df.select(F.explode(digit_positions(value)).alias("place"))
        .agg(F.collect_set("place"))
        .first()[0]
    )


def digit_positions(value: Column) -> Column:
    """Return the three or four positions that may hold a nonzero digit, or null for zero, NaN and infinities."""
    highest_bit = F.floor(F.log2(F.abs(value))) - MIN_EXPONENT
    min_position = F.greatest(
        F.floor((highest_bit - BITS_BELOW) / BITS_PER_DIGIT), F.lit(0)
    )
    return F.when(
        _is_finite(value) & (value != 0),
        F.sequence(min_position, F.floor((highest_bit + BITS_ABOVE) / BITS_PER_DIGIT)),
    )


def extract_digit(value: Column, position: Column | int) -> Column:
    """Return the digit at ``position`` with the sign of ``value``, or 0 if the value is not finite."""
    return F.when(
        _is_finite(value),
        (value % _place_value(position + 1) / _place_value(position)).cast("bigint"),
    ).otherwise(0)


def non_finite_or_zero(value: Column) -> Column:
    """Keep NaN and infinities, whose floating-point sum is order-independent, and map everything else to 0."""
    return F.when(~_is_finite(value), value).otherwise(0.0)


def combine_digit_sums(digit_sums: Iterable[tuple[int, Column]]) -> Column:
    """Combine (position, digit sum) pairs into a double, adding high positions first so they cancel exactly."""
    terms = (
        F.coalesce(total, F.lit(0)) * _place_value(position)
        for position, total in sorted(digit_sums, key=lambda pair: -pair[0])
    )
    return sum(terms, F.lit(0.0))


def aggregate_digit_sums(position_column: str, sum_column: str) -> Column:
    """Aggregate one row per digit position into a double, as ``combine_digit_sums`` does for columns."""
    sums_desc = F.sort_array(
        F.collect_list(F.struct(position_column, sum_column)), asc=False
    )
    return F.aggregate(
        sums_desc,
        F.lit(0.0),
        lambda acc, row: acc + row[sum_column] * _place_value(row[position_column]),
    )


def _place_value(position: Column | int) -> Column:
    return F.pow(F.lit(2.0), F.lit(position * BITS_PER_DIGIT + MIN_EXPONENT))


def _is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf
