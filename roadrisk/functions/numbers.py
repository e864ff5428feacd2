"""Arithmetic and number parsing that never fail on dirty values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
PLAIN_DECIMAL_PATTERN = rf"^{_DECIMAL_PATTERN}\z"
NUMBER_PATTERN = rf"^{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?\z"

# Doubles of this magnitude or greater have no fractional part.
_DOUBLE_INTEGRAL_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def round_half_up(value: Column, digits: int) -> Column:
    """Round with ``floor(x * 10^digits + 0.5) / 10^digits`` in doubles, so other tools can reproduce it exactly."""
    scale = 10.0**digits
    needs_rounding = F.abs(value) < _DOUBLE_INTEGRAL_THRESHOLD / scale
    return F.when(needs_rounding, F.floor(value * scale + 0.5) / scale).otherwise(value)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded to two decimal places, or null if ``denominator`` is 0."""
    return round_half_up(F.try_divide(numerator * 100.0, denominator), 2)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if ``denominator`` is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null if invalid."""
    return finite_or_null(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))
