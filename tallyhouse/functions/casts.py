"""Strict casts from strings. Each returns null for invalid input.

Spark's built-in casts are more lenient than the feeds allow (``7d`` and ``nan`` parse as
doubles, and a date alone parses as a timestamp), so the format is validated first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Accepted formats for integers, numbers and sale timestamps.
_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_SALE_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\.\d{1,6}\z"


def to_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. ``7.0`` is rejected."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite double with an optional decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def to_number_or_zero(text: Column) -> Column:
    """Parse a number, treating the empty string as 0."""
    return when(text == "", 0.0).otherwise(to_number(text))


def to_numeric_string(text: Column, number: Column) -> Column:
    """Return a parsed number's source string, for rounding to a decimal without floating-point error."""
    # Treat tiny values as zero: rounding 1e-999999999 would need about a billion digits.
    return when(F.abs(number) < 1e-30, "0").when(number.isNotNull(), text)


def to_sale_time(text: Column) -> Column:
    """Parse a valid ``year-month-day hour:minute:second.fraction`` timestamp; the fraction is required."""
    return when(text.rlike(_SALE_TIME_PATTERN), text.try_cast("timestamp_ntz"))
