"""Numeric text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermesh.functions.text import strip

# Optional sign, digits, optional fraction, optional exponent. Anything else (thousands
# separators, letters, percent signs, NaN, empty text) is not a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def parse_number(c) -> Column:
    """The number rule: trimmed text matching NUMBER_PATTERN as a double, else null.

    Spark's own cast accepts forms such as ``12d`` or ``NaN``, so the pattern gates it.
    """
    t = strip(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_number_text(c, zero_is_null: bool = False) -> Column:
    """A number-rule value with no fraction written as integer text ('560034.0' -> '560034')."""
    n = parse_number(c)
    whole = F.when(n == F.floor(n), n.try_cast("long").cast("string"))
    if zero_is_null:
        whole = F.when(n != 0, whole)
    return whole


def whole_number(c) -> Column:
    """A number-rule value with no fraction as a long, else null."""
    n = parse_number(c)
    return F.when(n == F.floor(n), n.try_cast("long"))
