"""Grouped measures whose results do not depend on partitioning.

Money is summed as ``decimal(38,6)``: decimal addition is associative, so the total is the
same whatever order partial aggregates are combined in, unlike a double sum. What a decimal of
that size can't hold (huge values and digits beyond the sixth place) is summed as doubles beside
it; for money that part is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sums of smaller values stay within decimal(38,6) for any number of rows.
DECIMAL_BELOW = 1e15


def _total(c: Column) -> Column:
    """Sum of the non-null values as a double; null when there are none."""
    value = c.cast("double")
    exact = F.when(F.abs(value) < DECIMAL_BELOW, value.try_cast("decimal(38,6)"))
    rest = value - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def exact_sum(c) -> Column:
    """Sum skipping nulls, 0 when every value is null, as a double."""
    return F.coalesce(_total(F.col(c) if isinstance(c, str) else c), F.lit(0.0))


def exact_mean(c) -> Column:
    """Mean of the non-null values (the exact sum over their count), null when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.count(c)
    return F.when(n > 0, _total(c) / n)


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def long_sum(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")
