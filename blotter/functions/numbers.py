"""Strict number parsing and safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?"


def parse_integer(
    text: Column, data_type: str = "bigint", padding: str = " "
) -> Column:
    """Parse an optionally signed integer, returning null if it is invalid or out of range.

    The value must fit ``data_type``. The ``padding`` regex may repeat on either side of it.
    """
    pattern = rf"\A{padding}*{_INTEGER_PATTERN}{padding}*\z"
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def is_decimal(text: Column) -> Column:
    """Check whether the text is a plain decimal: no exponent, separators, NaN or infinity."""
    return text.rlike(rf"\A *{_DECIMAL_PATTERN} *\z")


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number as a double, allowing leading and trailing spaces."""
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_money(text: Column) -> Column:
    """Parse an amount such as ``$41,250``. Dollar signs and commas are optional."""
    return parse_decimal(F.replace(F.replace(text, F.lit(",")), F.lit("$")))


def parse_dollar_marked(text: Column) -> Column:
    """Parse the amount after the first dollar sign, or return null if there is no dollar sign."""
    return parse_decimal(
        F.split_part(F.replace(text, F.lit(",")), F.lit("$"), F.lit(2))
    )


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_valid_divisor(value: Column) -> Column:
    """Check whether a value is non-null, finite and non-zero. Never null."""
    return value.isNotNull() & is_finite(value) & (value != 0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the denominator is null, zero or not finite."""
    return F.when(is_finite(denominator), F.try_divide(numerator, denominator))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the range ``[lower, upper]``. The value must not be null."""
    return F.greatest(F.lit(lower), F.least(F.lit(upper), value))


def wilson_lower_bound(rate: Column, sample_size: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval (95% confidence by default)."""
    z_sq_over_n = z * z / sample_size
    margin = F.sqrt(z_sq_over_n * (rate * (1 - rate) + z_sq_over_n / 4))
    return F.when(
        rate > 0, (rate + z_sq_over_n / 2 - margin) / (1 + z_sq_over_n)
    ).otherwise(0.0)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two counts and round half to even, using decimal arithmetic so ties are exact."""
    ratio = F.try_divide(
        numerator.cast("decimal(19, 0)"), denominator.cast("decimal(19, 0)")
    )
    return F.bround(ratio, scale).cast("double")
