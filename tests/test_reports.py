"""Reports without reference SQL, checked against exact brute-force answers or invariants."""

import math

import pytest
from pyspark.sql import functions as F

from ordermesh import jobs
from ordermesh.plans import funnels, quality
from ordermesh.sources.feeds import read_feed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_reach_within_stated_error(spark, root):
    exact = {(r.platform, r.order_date): (r.orders, r.customers) for r in
             jobs.fact_orders(spark, root).where("customer_contact IS NOT NULL AND order_date IS NOT NULL")
             .groupBy("platform", "order_date").agg(F.count(F.lit(1)).alias("orders"),
                                                    F.countDistinct("customer_contact").alias("customers")).collect()}
    approx = {(r.platform, r.order_date): (r.orders, r.customers) for r in jobs.approx_platform_reach(spark, root).collect()}
    assert set(approx) == set(exact)
    for k, (orders, customers) in approx.items():
        e_orders, e_customers = exact[k]
        assert orders == e_orders and customers <= orders
        assert abs(customers - e_customers) <= max(0.05 * e_customers, 2)


def test_read_latency_quantiles_within_rank_bounds(spark, root):
    fact = jobs.fact_campaigns(spark, root).where(
        "campaign_id IS NOT NULL AND sent_at IS NOT NULL AND read_at IS NOT NULL AND read_at >= sent_at")
    minutes = F.expr("timestampdiff(MICROSECOND, sent_at, read_at)") / 60_000_000.0
    lat = {}
    for r in fact.select("campaign_id", minutes.alias("m")).collect():
        lat.setdefault(r.campaign_id, []).append(r.m)
    got = {r.campaign_id: r for r in jobs.campaign_read_latency(spark, root).collect()}
    assert set(got) == set(lat)
    for cid, values in lat.items():
        values.sort()
        n = len(values)
        assert got[cid].readers == n
        for q, v in ((0.5, got[cid].median_read_minutes), (0.9, got[cid].p90_read_minutes)):
            rank = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            allowed = set(values[max(0, rank - 1 - tol):rank + tol])
            assert any(abs(v - a) < 1e-9 for a in allowed), (cid, q)


def brute_prefixes(spark, root):
    """For each app export, the longer export whose first lines equal all of its lines."""
    events = read_feed(spark, root, "app_funnel_events").toPandas()
    content = [c for c in events.columns if c not in ("src_file", "src_line")]
    files = {f: g.sort_values("src_line") for f, g in events.groupby("src_file")}
    out = {}
    for a, ga in files.items():
        rows_a = [tuple(None if v != v else v for v in r) for r in ga[content].itertuples(index=False)]
        if list(ga.src_line) != list(range(1, len(ga) + 1)):
            out[a] = None
            continue
        hits = []
        for b, gb in files.items():
            if b == a or len(gb) <= len(ga):
                continue
            head = gb[gb.src_line <= len(ga)].sort_values("src_line")
            rows_b = [tuple(None if v != v else v for v in r) for r in head[content].itertuples(index=False)]
            if rows_b == rows_a:
                hits.append(b)
        out[a] = min(hits) if hits else None
    return out


def test_high_water_load_stores_each_event_once(spark, root):
    if not all(v is not None for f, v in brute_prefixes(spark, root).items() if f.endswith("_a.csv")):
        pytest.skip("the earlier export is not a prefix of the later one in this data")
    loaded = jobs.funnel_high_water_load(spark, root)
    fact = jobs.fact_funnel(spark, root)
    cols = [c for c in loaded.columns if c != "src_file"]
    assert loaded.count() == fact.count()
    key = lambda df: {(funnels_series(r.src_file), r.row_id) for r in df.select("src_file", "row_id").collect()}
    assert key(loaded) == key(fact)
    a = {tuple(r) for r in loaded.select(*cols).collect()}
    b = {tuple(r) for r in fact.select(*cols).collect()}
    assert a == b
    # Loading the same exports again on top of what is stored appends nothing.
    events = read_feed(spark, root, "app_funnel_events")
    stored = funnels.high_water_rows(events)
    assert funnels.high_water_rows(events, stored=stored).count() == 0


def funnels_series(name):
    return name.rsplit("_", 1)[0]


def test_repeated_deliveries_and_prefixes(spark, root):
    rows = {(r.feed, r.src_file): r for r in jobs.repeated_deliveries(spark, root).collect()}
    expected = brute_prefixes(spark, root)
    app = sorted(f for feed, f in rows if feed == "app_funnel_events")
    assert set(app) == set(expected)
    for f in app:
        r = rows[("app_funnel_events", f)]
        assert r.total_rows >= r.lines and r.deliveries >= 1
        assert r.prefix_of == expected[f]
    assert all(r.prefix_of is None for (feed, _), r in rows.items() if feed != "app_funnel_events")


def test_order_line_quality_counts_lines(spark, root):
    lines = jobs.order_line_quality(spark, root)
    wa = read_feed(spark, root, "wa_order_lines")
    total = lines.where("feed = 'wa'").agg(F.sum("lines"), F.sum("repeated_lines")).first()
    assert total[0] == wa.dropDuplicates(["src_file", "src_line"]).count()
    assert total[0] + total[1] == wa.count()


def test_prefix_chain_and_near_misses(spark):
    from ordermesh.plans.quality import export_prefixes

    def export(name, actions):
        return [(a, f"2026-01-01 00:00:{i:02d}", name, i + 1) for i, a in enumerate(actions)]

    base = ["PDP", "PLP", "ORDER", None, "PDP"]
    rows = (export("s_a.csv", base[:2]) + export("s_b.csv", base[:4]) + export("s_c.csv", base)
            + export("s_d.csv", ["PDP", "PLP", "CHECKOUT", None, "PDP", "PDP"])  # differs at line 3
            + [("PDP", "2026-01-01 00:00:00", "s_gap.csv", 1), ("PLP", "2026-01-01 00:00:01", "s_gap.csv", 3)])
    df = spark.createDataFrame(rows, "action string, event_ts string, src_file string, src_line long")
    got = {r.src_file: r.prefix_of for r in export_prefixes(df, block_size=2).collect()}
    assert got == {"s_a.csv": "s_b.csv", "s_b.csv": "s_c.csv"}


def test_value_in_a_neighbouring_column_makes_no_prefix(spark):
    rows = [("app_1", 1, "x", None), ("app_2", 1, None, "x"), ("app_2", 2, "y", "y"), ("app_3", 1, "x", None), ("app_3", 2, "z", "z")]
    events = spark.createDataFrame(rows, "src_file string, src_line long, customer_number string, shop_id string")
    found = {tuple(r) for r in quality.export_prefixes(events).collect()}
    assert found == {("app_1", "app_3")}
