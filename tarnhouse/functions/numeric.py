"""Strict number parsing and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN or infinite values and null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if `denominator` is 0."""
    return F.when(denominator != 0, numerator / denominator)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero. The result is exact even beyond double precision."""
    return F.call_function("div", dividend, divisor)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def parse_number(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent.

    Stricter than a cast, which also accepts `NaN`, ` 1` and `1d`.
    """
    pattern = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
    return F.when(text.rlike(pattern), text.try_cast("double"))


def parse_plain_decimal(text: Column) -> Column:
    """Parse a number with an optional minus sign and decimal separator (point or comma)."""
    pattern = r"\A-?\d++(?:[.,]\d++)?\z"
    return F.when(
        text.rlike(pattern), F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    )
