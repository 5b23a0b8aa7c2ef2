"""Exact rounding of means and rates.

Means are computed as an exact decimal quotient of a sum over a count and
rounded once, so results do not depend on partitioning or summation order.
Marts round halves to even; the SQL reports round halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quotient(numerator: Column, denominator: Column, num_scale: int) -> Column:
    # decimal(22+s, s) / decimal(20, 0) keeps at least 16 fractional digits,
    # enough to tell an exact half from its neighbours for row counts up to ~10**13.
    num = numerator.cast(f"decimal({22 + num_scale},{num_scale})")
    den = denominator.cast("decimal(20,0)")
    return F.try_divide(num, den)


def exact_ratio(numerator: Column, denominator: Column, num_scale: int = 2) -> Column:
    """Unrounded numerator / denominator as a decimal; null on a zero denominator."""
    return _quotient(numerator, denominator, num_scale)


def ratio_half_even(numerator: Column, denominator: Column, scale: int = 2, num_scale: int = 2) -> Column:
    """numerator / denominator rounded to ``scale`` places, halves to even, as a double."""
    return F.bround(_quotient(numerator, denominator, num_scale), scale).cast("double")


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2, num_scale: int = 2) -> Column:
    """numerator / denominator rounded to ``scale`` places, halves away from zero, as a double."""
    return F.round(_quotient(numerator, denominator, num_scale), scale).cast("double")


def money(col: Column) -> Column:
    """A two-place amount held as a double, back as an exact decimal."""
    return col.cast("decimal(20,2)")
