"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range `[low, high]`. `value` must not be null."""
    return least(greatest(value, lit(low)), lit(high))


def midpoint(lower: Column, upper: Column) -> Column:
    """Compute the median from the lower and upper middle values."""
    return when(lower == upper, lower).otherwise((lower + upper) / 2)
