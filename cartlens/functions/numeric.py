"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 4) -> Column:
    """Round by scaling then rounding halves to even, as ``rint(x * 10^p) / 10^p``.

    This matches how the scaled float rounds (0.00015 gives 0.0001), which
    Spark's ``round`` and ``bround`` on the decimal value do not.  Infinity
    stays infinite and -0.0 becomes 0.0.
    """
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """One double division, null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_ratio(num_a: Column, num_b: Column, den_a: Column, den_b: Column) -> Column:
    """(num_a * num_b) / (den_a * den_b) of counts, as one double division of exact
    products; null if the divisor is 0."""
    dec = "decimal(38,0)"
    num = (num_a.cast(dec) * num_b.cast(dec)).cast("double")
    den = (den_a.cast(dec) * den_b.cast(dec)).cast("double")
    return num / F.nullif(den, F.lit(0.0))
