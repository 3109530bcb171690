"""Bounded as-of matching: for each probe row, the nearest event within a time horizon.

Matching every probe (a campaign read) with every event (an order) of the same key and then
filtering by time emits all pairs of a key, which explodes for a hot key such as a shared
dummy phone. Here both sides are cut into hour buckets per key. A bucket's window partition
holds the probes and events of that key-hour plus one summary row per neighbouring hour
within the horizon (that hour's earliest or latest event), so a running min or max over the
partition yields the exact nearest event and no task ever sees more than one key-hour.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: Column) -> Column:
    """Whole hours since the epoch of a zone-less timestamp (independent of the session zone)."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def nearest_within(probes: DataFrame, events: DataFrame, keys: Sequence[str], probe_ts: str,
                   event_ts: str, horizon_hours: int, direction: str = "next",
                   out_col: str = "match_ts") -> DataFrame:
    """Add ``out_col`` to every probe row: the matching event time, or null.

    ``direction="next"``: the earliest event t with probe_ts <= t <= probe_ts + horizon.
    ``direction="prev"``: the latest event t with probe_ts - horizon <= t <= probe_ts.
    Both ends are inclusive. Probe rows keep all their columns; probes with a null time or key
    get null.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    k = int(math.ceil(horizon_hours))
    step = -1 if direction == "next" else 1
    pick = F.min if direction == "next" else F.max
    payload_cols = probes.columns

    def missing(ts: str) -> Column:
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys], F.col(ts).isNull())

    ev = (
        events.where(~missing(event_ts))
        .select(*[F.col(c) for c in keys], F.col(event_ts).alias("_t"))
        .withColumn("_b", hour_bucket(F.col("_t")))
    )
    summary = (
        ev.groupBy(*keys, "_b").agg(pick("_t").alias("_t"))
        .withColumn("_d", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn("_b", F.col("_b") + F.lit(step) * F.col("_d"))
        .drop("_d")
    )
    ev_side = ev.unionByName(summary).withColumn("_kind", F.lit(1))
    pr = (
        probes.withColumn("_payload", F.struct(*[F.col(c) for c in payload_cols]))
        .select(*[F.col(c) for c in keys], F.col(probe_ts).alias("_t"), "_payload")
        .where(~missing("_t"))
        .withColumn("_b", hour_bucket(F.col("_t")))
        .withColumn("_kind", F.lit(0))
    )
    both = pr.unionByName(ev_side, allowMissingColumns=True)
    # Events tie-break before probes at equal times so that an event at exactly the probe's
    # time is seen by the running aggregate.
    if direction == "next":
        order = [F.col("_t").desc(), F.col("_kind").desc()]
    else:
        order = [F.col("_t").asc(), F.col("_kind").desc()]
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = pick(F.when(F.col("_kind") == 1, F.col("_t"))).over(w)
    horizon = F.make_dt_interval(F.lit(0), F.lit(horizon_hours))
    if direction == "next":
        ok = F.col("_m") <= F.col("_t") + horizon
    else:
        ok = F.col("_m") >= F.col("_t") - horizon
    matched = (
        both.withColumn("_m", running)
        .where(F.col("_kind") == 0)
        .select("_payload.*", F.when(ok, F.col("_m")).alias(out_col))
    )
    unmatched = probes.where(missing(probe_ts))
    return matched.unionByName(unmatched.withColumn(out_col, F.lit(None).cast("timestamp_ntz")))


def count_until(points: DataFrame, events: DataFrame, key: str, ts: str, out_col: str) -> DataFrame:
    """Add to every point how many events of its key happened up to its time, that moment included.

    ``ts`` names the time of both; null keys and times match nothing and are left out. A running
    count within a key's hour is added to that of the hours before, so no task holds all rows of a key.
    """
    known = F.col(key).isNotNull() & F.col(ts).isNotNull()
    counted = events.where(known).groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n"))
    both = points.where(known).select(key, ts, F.struct(*points.columns).alias("_point")) \
        .unionByName(counted, allowMissingColumns=True).withColumn("_b", hour_bucket(F.col(ts)))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(key, "_b").agg(F.sum("_n").alias("_n")) \
        .select(key, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    hour = Window.partitionBy(key, "_b").orderBy(ts, F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("_n", F.coalesce(F.sum("_n").over(hour), F.lit(0))).where(F.col("_point").isNotNull()) \
        .join(hours, [key, "_b"]).select("_point.*", (F.col("_before") + F.col("_n")).alias(out_col))
