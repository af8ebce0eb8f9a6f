"""Numeric helpers."""

from pyspark.sql import Column, functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, the way pandas displays.

    The value is scaled by 10**digits, rounded to the nearest integer with
    ties to even, and scaled back.  Spark's ``round`` rounds ties away from
    zero, which differs on values such as 0.125.
    """
    scale = float(10 ** digits)
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def is_valid_number(col: Column | str) -> Column:
    """True for a non-null value that is not NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)
