"""Rates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermesh.functions.text import col_of


def round_half_even(x, places: int) -> Column:
    """Round the scaled double half-to-even (6.25 -> 6.2), unlike Spark's round (half-up)."""
    scale = float(10**places)
    return F.rint(col_of(x) * F.lit(scale)) / F.lit(scale)


def pct_or_null(num, den, places: int) -> Column:
    """num / den * 100 rounded, null when the denominator is 0 or null."""
    den = col_of(den)
    return F.when(den != 0, round_half_even(col_of(num) / den * 100.0, places))


def pct_or_zero(num, den, places: int) -> Column:
    """num / den * 100 rounded, 0 when the denominator is 0."""
    den = col_of(den)
    return F.when(den != 0, round_half_even(col_of(num) / den * 100.0, places)).otherwise(F.lit(0.0))


def pct_of_at_least_one(num, den, places: int) -> Column:
    """num / max(den, 1) * 100 rounded."""
    return round_half_even(col_of(num) / F.greatest(col_of(den), F.lit(1)) * 100.0, places)
