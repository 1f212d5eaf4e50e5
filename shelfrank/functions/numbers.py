"""Strict number parsing, and arithmetic that avoids errors and precision loss on edge cases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Holds the difference or the product of two 64-bit integers exactly.
WIDE_INTEGER = "decimal(38,0)"

# Spark's casts also accept 'NaN', '1d', hexadecimal and control characters, so validate with a regex first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(value: Column | str) -> Column:
    """Return a filter condition matching doubles that are not null, NaN or infinite."""
    return F.abs(value) < float("inf")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign. Return null for other text or if ``data_type`` overflows."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces. Return null if invalid."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def parse_truncated(text: Column, data_type: str) -> Column:
    """Parse a decimal into an integer type, truncating toward zero. Return null if invalid or out of range.

    Without an exponent the digits are cast directly, because a double cannot represent every 64-bit integer.
    """
    integer_part = F.regexp_replace(
        F.substring_index(F.trim(text), ".", 1), r"\A[+-]?\z", "0"
    )
    as_double = text.try_cast("double")
    has_exponent = text.contains("e") | text.contains("E")
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(~has_exponent, integer_part.try_cast(data_type))
        .when(F.abs(as_double) < 2.0**63, as_double.try_cast(data_type))
    )


def format_number(value: Column) -> Column:
    """Format a double as a string that round-trips exactly, omitting the decimals of whole numbers."""
    return (
        F.when(value != F.rint(value), value.cast("string"))
        .when(F.abs(value) < 2.0**63, value.cast("bigint").cast("string"))
        .otherwise(F.format_string("%.0f", value))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if either operand is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers exactly, rounding toward negative infinity. ``denominator`` must be positive."""
    quotient = F.call_function("div", numerator, F.lit(denominator))
    return quotient - (numerator % denominator < 0).cast("bigint")


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide integers exactly, rounding half to even.

    Floating-point division can land just off a tie and round in the wrong direction.
    """
    quotient = floor_divide(numerator, denominator)
    twice_remainder = F.pmod(numerator, denominator) * 2
    rounds_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 != 0)
    )
    return quotient + rounds_up.cast("bigint")


def seconds_to_days(seconds: Column) -> Column:
    """Convert seconds to whole days, rounding down. For a Unix timestamp this is the UTC epoch day."""
    return floor_divide(seconds, SECONDS_PER_DAY)


def deterministic_uniform(key: str, seed: int) -> Column:
    """Return a uniform pseudo-random value in [0, 1) that depends only on the key and the seed.

    Unlike ``rand`` and ``sample``, it is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2.0**53
