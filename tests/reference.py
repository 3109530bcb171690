"""Run reference SQL in DuckDB over the feed tables and compare with a Spark result."""

import datetime as dt
import math

import duckdb

FEEDS = ("wa_order_lines", "app_orders", "app_funnel_events", "wa_funnel_events", "campaign_reports", "shop_master")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str, dt.date)) and type(v).__name__ in ("Decimal",):
        return round(float(v), 6)
    return v


def normalized(cols, rows, order):
    idx = [cols.index(c) for c in order]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


def assert_same(spark_df, root: str, sql: str):
    cols, rows = duckdb_rows(root, sql)
    spark_cols = spark_df.columns
    assert sorted(cols) == sorted(spark_cols), (cols, spark_cols)
    got = normalized(spark_cols, [tuple(r) for r in spark_df.collect()], spark_cols)
    want = normalized(cols, rows, spark_cols)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
