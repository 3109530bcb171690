"""Join building blocks.

Lookups against dimensions are plain equi-joins: with adaptive execution on, Spark measures
the dimension's shuffle output at run time and switches to a broadcast hash join only when
it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond that it stays a
shuffled join. No broadcast is forced on a side whose size is not bounded.

A side that is read straight from files is another matter: Spark goes by the files' size, and a few
columns of compressed Parquet take many times that in memory. ``unbounded`` marks such a side where
it grows with the data, so that it never passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unbounded(side: DataFrame) -> DataFrame:
    """``side`` as the smaller side of a join that is shuffled however small its files are."""
    return side.hint("merge")


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: dict[str, str]) -> DataFrame:
    """Many-to-one left join adding ``columns`` (dim name -> output name); a miss gives null.

    ``dim`` must hold one row per key, so the join never multiplies fact rows.
    """
    d = dim.select(F.col(dim_key).alias("_lk"), *[F.col(s).alias(t) for s, t in columns.items()])
    return fact.join(d, fact[fact_key] == d["_lk"], "left").drop("_lk")


def anti_join_null_safe(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows whose key is absent from ``right``; a null key matches a null key."""
    keys = right.select(F.col(right_key).alias("_ak")).distinct()
    return left.join(unbounded(keys), left[left_key].eqNullSafe(keys["_ak"]), "left_anti")


def union_by_name(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
