"""Generic operators checked against brute-force Python on small generated rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ordermesh.operators.asof import count_until, nearest_within
from ordermesh.operators.dedup import first_non_null, keep_first, keep_last
from ordermesh.operators.joins import anti_join_null_safe
from ordermesh.operators.measures import exact_sum
from ordermesh.operators.rowid import dense_row_id
from ordermesh.sources.feeds import distinct_lines


def rows_of(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_keep_first_and_last_match_brute_force(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["a", "b", None, "hot"]), f"f{rnd.randint(0, 3)}", i, rnd.choice(["x", None, "y"]))
            for i in range(300)]
    df = spark.createDataFrame(data, "k string, src_file string, src_line long, v string").repartition(5)
    first = rows_of(keep_first(df, ["k"], ["src_file", "src_line"]), ["k", "src_file", "src_line", "v"])
    last = rows_of(keep_last(df, ["k"], ["src_file", "src_line"]), ["k", "src_file", "src_line", "v"])
    by_key = {}
    for row in data:
        by_key.setdefault(row[0], []).append(row)
    exp_first = {min(v, key=lambda r: (r[1], r[2])) for v in by_key.values()}
    exp_last = {max(v, key=lambda r: (r[1], r[2])) for v in by_key.values()}
    assert first == exp_first
    assert last == exp_last


def test_first_non_null(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, None), ("a", 3, "later"), ("b", 1, None)],
                               "k string, src_line long, v string")
    got = dict(df.groupBy("k").agg(first_non_null("v", ["src_line"]).alias("v")).collect())
    assert got == {"a": "late", "b": None}


def test_dense_row_id_is_gap_free_in_line_order(spark):
    rnd = random.Random(3)
    data = [(f"file{f}", line) for f in range(3) for line in rnd.sample(range(1, 500), 60 + 20 * f)]
    df = spark.createDataFrame(data, "src_file string, src_line long").repartition(7)
    got = dense_row_id(df, "src_file", "src_line", block_size=8).collect()
    for f in range(3):
        lines = sorted(line for ff, line in data if ff == f"file{f}")
        mine = sorted((r.src_line, r.row_id) for r in got if r.src_file == f"file{f}")
        assert mine == list(zip(lines, range(len(lines))))


def brute_next(probes, events, horizon):
    out = []
    for key, t in probes:
        cands = [e for k, e in events if k == key and key is not None and t is not None
                 and t <= e <= t + dt.timedelta(hours=horizon)]
        out.append((key, t, min(cands) if cands else None))
    return sorted(out, key=str)


def brute_prev(probes, events, horizon):
    out = []
    for key, t in probes:
        cands = [e for k, e in events if k == key and key is not None and t is not None
                 and t - dt.timedelta(hours=horizon) <= e <= t]
        out.append((key, t, max(cands) if cands else None))
    return sorted(out, key=str)


def test_nearest_within_matches_brute_force_including_edges(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    keys = ["p1", "p2", "hot", None]
    events = [(rnd.choice(keys), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 4))) for _ in range(400)]
    probes = [(rnd.choice(keys), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 4))) for _ in range(150)]
    # Edge cases: an event exactly at the probe, exactly 24 hours later, and one second past.
    probes += [("edge", base), ("edge2", base), ("edge3", base), ("p1", None)]
    events += [("edge", base), ("edge2", base + dt.timedelta(hours=24)),
               ("edge3", base + dt.timedelta(hours=24, seconds=1))]
    pdf = spark.createDataFrame(probes, "k string, t timestamp_ntz")
    edf = spark.createDataFrame(events, "k string, e timestamp_ntz")
    nxt = nearest_within(pdf, edf, ["k"], "t", "e", 24, "next")
    got = sorted([(r.k, r.t, r.match_ts) for r in nxt.collect()], key=str)
    assert got == brute_next(probes, events, 24)
    prv = nearest_within(pdf, edf, ["k"], "t", "e", 24, "prev")
    got = sorted([(r.k, r.t, r.match_ts) for r in prv.collect()], key=str)
    assert got == brute_prev(probes, events, 24)


def test_anti_join_null_matches_null(spark):
    left = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    right = spark.createDataFrame([(None,), ("b",), ("b",)], "r string")
    assert [r.k for r in anti_join_null_safe(left, right, "k", "r").collect()] == ["a"]


def test_exact_sum_does_not_depend_on_partitioning(spark):
    rnd = random.Random(5)
    data = [(rnd.choice(["x", "y"]), rnd.choice([0.1, 0.2, 0.7, 1e6 + 0.01, None])) for _ in range(2000)]
    df = spark.createDataFrame(data, "g string, v double")
    results = set()
    for n in (1, 3, 8, 17):
        agg = df.repartition(n).groupBy("g").agg(exact_sum("v").alias("s")).orderBy("g").collect()
        results.add(tuple((r.g, r.s) for r in agg))
    assert len(results) == 1
    all_null = spark.createDataFrame([("z", None)], "g string, v double")
    assert all_null.groupBy("g").agg(exact_sum("v").alias("s")).first().s == 0.0


def test_sums_keep_huge_and_tiny_values(spark):
    from ordermesh.operators.measures import exact_mean, exact_sum

    rows = spark.createDataFrame([(5.0,), (1e33,), (None,)], "v double")
    assert rows.agg(exact_sum("v"), exact_mean("v")).first() == (1e33 + 5, (1e33 + 5) / 2)
    assert spark.createDataFrame([(5.0,), (1e-7,)], "v double").agg(exact_sum("v")).first()[0] == 5.0000001
    assert rows.where("v is null").agg(exact_sum("v"), exact_mean("v")).first() == (0.0, None)


def test_phones_in_scientific_notation_of_any_size(spark):
    from ordermesh.functions.phones import clean_phone

    # Made-up phone cells.
    texts = {"9.8e20": "0000000000", "9.800000001E9": "9800000001", "9.19800000001e+11": "9800000001", "98e-1": None, "9.8000000015e9": "9800000001"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.p for r in rows.select("t", clean_phone("t").alias("p")).collect()} == texts


def test_count_until_matches_brute_force(spark):
    start = dt.datetime(2026, 3, 1)
    rng = random.Random(5)
    moments = lambda n: [(rng.choice(["a", "b", None]), start + dt.timedelta(minutes=30 * rng.randrange(200))) for _ in range(n)]
    points, events = moments(60), moments(300)
    kind = "k string, t timestamp_ntz"
    got = count_until(spark.createDataFrame(points, kind), spark.createDataFrame(events, kind), "k", "t", "n").collect()
    want = [(k, t, sum(a == k and b <= t for a, b in events)) for k, t in points if k]
    assert sorted(map(tuple, got)) == sorted(want)


def test_lines_are_spread_before_copies_are_dropped(spark):
    rows = spark.createDataFrame([("a.csv", 1, "x"), ("a.csv", 1, "x"), ("a.csv", 2, "x")], "src_file string, src_line long, v string")
    lines = distinct_lines(rows.coalesce(1))
    assert sorted(map(tuple, lines.collect())) == [("a.csv", 1, "x"), ("a.csv", 2, "x")]
    plan = distinct_lines(rows.coalesce(1))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_order_ids_read_from_files_are_not_sent_to_every_task(spark, tmp_path, capsys):
    spark.createDataFrame([("a",), (None,)], "order_id string").write.parquet(f"{tmp_path}/orders")
    stored = spark.read.parquet(f"{tmp_path}/orders")
    left = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    absent = anti_join_null_safe(left, stored, "id", "order_id")
    absent.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert [r.id for r in absent.collect()] == ["b"]
