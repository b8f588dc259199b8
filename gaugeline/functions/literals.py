"""String parsing and formatting of values, with stricter rules than Spark's casts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampType,
)

# Numeric formats accepted in feeds. Integers allow no padding; floats may be surrounded by control
# characters or spaces. The possessive quantifiers keep matching linear on very long fields.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
FLOAT_PATTERN = (
    r"\A[\x00-\x20]*+[+-]?"
    r"(?:NaN|Infinity|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
    r"[\x00-\x20]*+\z"
)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is not a valid literal of that type."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), value)
    if isinstance(data_type, DoubleType | FloatType):
        return F.when(text.rlike(FLOAT_PATTERN), value)
    return value


def format_value(value: Column, data_type: DataType) -> Column:
    """Format ``value`` as a string that round-trips through ``parse_value``. Nulls are preserved."""
    if isinstance(data_type, DoubleType):
        return format_double(value)
    if isinstance(data_type, TimestampType):
        return format_instant(value)
    return value.cast("string")


def format_double(value: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, e.g. ``21.0``, ``1.5E7``, ``NaN`` or ``-Infinity``.

    Before Java 19, a cast can produce extra digits in scientific notation (``1.9999999999999998E23`` for 2E23),
    so values in that range are tried with 15, 16 and 17 significant digits. Because of double rounding, the
    16-digit candidate may be off by one in its last digit, so both adjacent values are tried too.
    """
    magnitude = F.abs(value)
    can_cast = (
        magnitude.between(1e-3, 1e7)
        | magnitude.isin(0.0, float("inf"))
        | F.isnan(value)
        | value.isNull()
    )
    digits_15, digits_16, digits_17 = (
        F.format_string(f"%.{decimals}E", value) for decimals in (14, 15, 16)
    )
    mantissa = F.substring_index(digits_16, "E", 1).try_cast("decimal(17,15)")
    exponent = F.substring_index(digits_16, "E", -1)
    neighbours = [
        F.concat_ws("E", mantissa + F.lit(Decimal(step).scaleb(-15)), exponent)
        for step in (-1, 1)
    ]
    candidates = [digits_15, digits_16, *neighbours, digits_17]
    shortest = F.coalesce(
        *(F.when(text.try_cast("double") == value, text) for text in candidates)
    )
    normalized = F.regexp_replace(shortest, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2")
    return F.coalesce(F.when(~can_cast, normalized), value.cast("string"))


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp in UTC, e.g. ``2024-02-28 06:00:10Z``, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.concat(
        F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast("string"),
        F.lit("Z"),
    )


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
