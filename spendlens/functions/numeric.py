"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places, halves to even, as NumPy does:
    scale, round to the nearest integer, unscale (``rint(x * 10^d) / 10^d``).

    Spark's ``round`` rounds halves up and ``bround`` rounds the exact
    decimal value; both disagree with NumPy on binary fractions.
    """
    c = F.col(c) if isinstance(c, str) else c
    factor = float(10**digits)
    return F.rint(c.cast("double") * F.lit(factor)) / F.lit(factor)


def money(c: Column | str) -> Column:
    """An exact decimal sum reported as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def nearest(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of whole decimals rounded to the nearest
    whole number, halves to even, exactly.  The denominator is positive.

    The remainder is compared with half the denominator, as a decimal quotient
    cut after some places can look like a half that it is not.
    """
    whole = "decimal(38,0)"
    rest = F.pmod(numerator.cast(whole), denominator.cast(whole))
    floor = ((numerator - rest) / denominator).cast(whole)
    up = (2 * rest > denominator) | ((2 * rest == denominator) & (floor % 2 != 0))
    return (floor + F.when(up, 1).otherwise(0)).cast(whole)
