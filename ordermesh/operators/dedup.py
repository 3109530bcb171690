"""Order-dependent deduplication without windows.

"Keep the first row per key" is written as an aggregation of ``min(struct(order..., row...))``
rather than ``row_number()`` over a window: the aggregation runs a partial stage on the map
side, so a key that holds a large share of the rows (a null id, a hot shop) collapses to one
row per input partition before the shuffle instead of landing whole in one task. The order
columns come first in the struct, so the comparison is by file order; identical copies of a
line compare equal and either may win.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACK = "_row"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg, columns=None) -> DataFrame:
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordered = [c for c in order if c in columns] + [c for c in columns if c not in order]
    packed = F.struct(*[F.col(c) for c in ordered])
    out = df.groupBy(*keys).agg(agg(packed).alias(_PACK))
    return out.select(*keys, *[F.col(f"{_PACK}.{c}").alias(c) for c in columns])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns=None) -> DataFrame:
    """The whole first row per key in ``order``; null keys form one group."""
    return _pick(df, keys, order, F.min, columns)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns=None) -> DataFrame:
    """The whole last row per key in ``order``; null keys form one group."""
    return _pick(df, keys, order, F.max, columns)


def first_non_null(value, order: Sequence[str]):
    """Aggregate: the first non-null value in ``order`` (deterministic, unlike ``first``)."""
    v = F.col(value) if isinstance(value, str) else value
    packed = F.struct(*[F.col(c) for c in order], v.alias("_v"))
    return F.min(F.when(v.isNotNull(), packed)).getField("_v")
