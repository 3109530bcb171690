"""Warehouse runs: stored tables equal one-shot builds; re-sent files and reruns add nothing."""

import pytest
from pyspark.sql import functions as F

from ordermesh import jobs
from ordermesh.plans import warehouse
from ordermesh.sources.feeds import feed_schema
from ordermesh.sources.store import TableStore
from tests.golden import golden_feeds


def as_set(df, drop=()):
    cols = sorted(c for c in df.columns if c not in drop)
    return {tuple(r) for r in df.select(*cols).collect()}


def split_delivery(spark, src_root, out_root, keep):
    """Write the tables of ``src_root`` restricted to files for which ``keep(name, file)`` holds."""
    for name in ("wa_order_lines", "app_orders", "app_funnel_events", "wa_funnel_events", "campaign_reports"):
        df = spark.read.parquet(f"{src_root}/{name}.parquet")
        files = sorted(r.src_file for r in df.select("src_file").distinct().collect())
        chosen = [f for f in files if keep(name, f, files)]
        df.where(F.col("src_file").isin(chosen)).write.parquet(f"{out_root}/{name}.parquet")
    return out_root


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_stored_tables_equal_queries(spark, small, tmp_path):
    wh = str(tmp_path / "wh")
    counts = {r.table_name: r.rows for r in warehouse.warehouse_refresh(spark, small, wh).collect()}
    assert set(counts) == set(warehouse.TABLES)
    for name in ("fact_orders", "fact_order_geo", "dim_customers", "dim_restaurants", "agg_platform_daily",
                 "fact_funnel", "fact_funnel_wa", "agg_customer_behavior", "agg_funnel_conversion"):
        stored = warehouse.stored_table(spark, wh, name)
        built = getattr(jobs, name)(spark, small)
        assert as_set(stored) == as_set(built), name
        assert counts[name] == built.count()
    stored = warehouse.stored_table(spark, wh, "fact_campaigns")
    assert as_set(stored, ["loaded_at"]) == as_set(jobs.fact_campaigns(spark, small), ["loaded_at"])


def test_incremental_runs_equal_one_shot(spark, small, tmp_path):
    one = str(tmp_path / "one")
    warehouse.warehouse_refresh(spark, small, one)
    inc = str(tmp_path / "inc")
    # First delivery: the first half of each feed's files; second: everything, so the first
    # half is re-sent; then the second delivery again, as a rerun.
    first = split_delivery(spark, small, str(tmp_path / "d1"),
                           lambda n, f, files: files.index(f) < max(1, len(files) // 2))
    warehouse.warehouse_refresh(spark, first, inc)
    warehouse.warehouse_refresh(spark, small, inc)
    final = {r.table_name: r.rows for r in warehouse.warehouse_refresh(spark, small, inc).collect()}
    for name in warehouse.TABLES:
        # Appending above a series' mark keeps the label of the export that first carried a
        # row, while a one-shot build labels every row with the newest export.
        drop = {"fact_campaigns": ["loaded_at"], "fact_funnel": ["src_file"]}.get(name, [])
        a = warehouse.stored_table(spark, inc, name)
        b = warehouse.stored_table(spark, one, name)
        assert as_set(a, drop) == as_set(b, drop), name
        assert final[name] == b.count()


def lines(spark, feed, rows):
    """Feed rows made up for a test: column values by name, all others null."""
    schema = feed_schema(feed)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def app_events(spark, numbers):
    return lines(spark, "app_funnel_events", [
        {"src_file": "app_1", "src_line": n, "action": "PDP", "event_ts": f"2025-01-01 10:00:{n:02d},5", "shop_id": "S1",
         "customer_number": "9876543210"} for n in numbers])


@pytest.mark.parametrize("parts", [([1, 2, 3], [4, 5, 6, 7]), ([4, 5, 6, 7], [1, 2, 3])])
def test_export_arriving_in_two_parts_is_stored_whole(spark, tmp_path, parts):
    for numbers in parts:
        warehouse.WarehouseRun(spark, {"app_funnel_events": app_events(spark, numbers)}, str(tmp_path), parts=("funnel",)).run(report=False)
    stored = warehouse.stored_table(spark, str(tmp_path), "fact_funnel")
    assert sorted((r.row_id, r.timestamp.second) for r in stored.collect()) == [(n - 1, n) for n in range(1, 8)]


def test_partial_run_leaves_other_groups_lines_new(spark, small, tmp_path):
    warehouse.WarehouseRun(spark, small, str(tmp_path / "wh"), parts=("orders",)).run(report=False)
    warehouse.WarehouseRun(spark, small, str(tmp_path / "wh"), parts=("funnel_wa", "campaigns")).run(report=False)
    for name in ("dim_customers", "fact_orders", "fact_funnel_wa"):
        assert as_set(warehouse.stored_table(spark, str(tmp_path / "wh"), name)) == as_set(getattr(jobs, name)(spark, small)), name


def test_events_before_orders_get_their_restaurant_names(spark, small, tmp_path):
    for parts in (("funnel_wa",), ("orders",)):
        warehouse.WarehouseRun(spark, small, str(tmp_path / "wh"), parts=parts).run(report=False)
    assert as_set(warehouse.stored_table(spark, str(tmp_path / "wh"), "fact_funnel_wa")) == as_set(jobs.fact_funnel_wa(spark, small))


def test_failed_replace_keeps_the_stored_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in (3, 4, 5):
        store.replace("t", spark.range(n))
        assert store.read("t").count() == n
    with pytest.raises(Exception, match="broken"):
        store.replace("t", spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")), staged=True)
    assert store.read("t").count() == 5


def test_partition_without_rows_becomes_empty(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(6).withColumn("part", (F.col("id") % 3).cast("int"))
    store.overwrite_partitions("t", rows, ["part"])
    store.overwrite_partitions("t", rows.where("id = 0"), ["part"], rows.where("part < 2").select("part").distinct())
    assert {r.id for r in store.read("t").collect()} == {0, 2, 5}


def test_audits_of_dropped_events_follow_the_stored_exports(spark, tmp_path):
    # The export's second part and another export arrive later; each export has one row over all its lines.
    bad = lines(spark, "app_funnel_events", [{"src_file": "app_2", "src_line": 1, "action": "SEARCH"}])
    for batch in (app_events(spark, [1, 2, 3]), app_events(spark, [4, 5]).unionByName(bad)):
        warehouse.WarehouseRun(spark, {"app_funnel_events": batch}, str(tmp_path), parts=("funnel",)).run(report=False)
    stored = warehouse.stored_table(spark, str(tmp_path), "app_funnel_rejects")
    assert sorted((r.src_file, r.total_rows, r.kept_rows, r.bad_ts, r.bad_action) for r in stored.collect()) == [("app_1", 5, 5, 0, 0), ("app_2", 1, 0, 1, 1)]


def app_orders(spark, file, orders):
    """App orders made up for a test: (order id, day, value, phone)."""
    return lines(spark, "app_orders", [
        {"src_file": file, "src_line": n, "order_id": order, "created": f"2025-01-{day:02d} 10:00:00", "amount_paid_by_customer": value,
         "order_status": "Completed", "shop_id": "S1", "restaurant_name": "Corner Kitchen", "customer_contact": phone}
        for n, (order, day, value, phone) in enumerate(orders)])


class StopsBeforeAggregates(warehouse.WarehouseRun):
    def _write_aggregates(self):
        raise RuntimeError("stopped")


def test_only_groups_with_changed_orders_are_built_anew(spark, tmp_path):
    root, parts = str(tmp_path), ("orders", "aggregates")
    first = app_orders(spark, "app_1", [("A1", 1, "100", "9876543210"), ("A2", 2, "200", "9876543211"), ("A3", 3, "300", "9876543212")])
    warehouse.WarehouseRun(spark, {"app_orders": first}, root, parts=parts).run(report=False)
    store = TableStore(spark, f"{root}/tables")
    # A mark on every stored day shows later which of them were left as they are.
    store.replace("agg_platform_daily", store.read("agg_platform_daily").withColumn("gmv", F.lit(-1.0)))

    # An order line takes the place of the app's order A2 and moves it to the fourth; A4 is new on the third.
    moved = lines(spark, "wa_order_lines", [{"src_file": "wa_1", "src_line": 0, "pos_order_id": "A2", "created": "2025-01-04 10:00:00",
                                             "total_order_value": "250", "provider_id": "S1", "seller_name": "Corner Kitchen"}])
    second = {"app_orders": app_orders(spark, "app_2", [("A4", 3, "50", "9876543210")]), "wa_order_lines": moved}
    with pytest.raises(RuntimeError, match="stopped"):
        StopsBeforeAggregates(spark, second, root, parts=parts).run(report=False)
    warehouse.WarehouseRun(spark, second, root, parts=parts).run(report=False)

    days = {r.order_date.day: r.gmv for r in store.read("agg_platform_daily").collect()}
    assert days == {1: -1.0, 3: 350.0, 4: 250.0}
    facts = store.read("fact_orders")
    for name in ("agg_restaurant_daily", "agg_customer_behavior"):
        build, _ = warehouse.ORDER_AGGREGATES[name]
        assert as_set(store.read(name)) == as_set(build(facts)), name
    assert store.read(warehouse.CHANGED_GROUPS).where("pending").isEmpty()


def test_only_phones_with_changed_orders_are_matched_again(spark, tmp_path):
    root, parts = str(tmp_path), ("campaigns", "funnel_wa", "aggregates")
    feeds, store = golden_feeds(spark), TableStore(spark, f"{tmp_path}/tables")
    events = feeds["wa_funnel_events"].withColumn("src_file", F.concat("customer_number", F.lit(".csv")))
    early, late = (events.where(F.col("customer_number").startswith(n)) for n in ("919800000002", "919800000001"))

    def load(feed, rows):
        warehouse.WarehouseRun(spark, {feed: rows}, root, parts=parts).run(report=False)
        return {r.mobile_number[-1]: r.converted for r in store.read(warehouse.CAMPAIGN_READERS).collect()} if feed == "wa_funnel_events" else None

    load("campaign_reports", feeds["campaign_reports"])
    assert load("wa_funnel_events", early) == {"1": False, "2": True, "3": False}
    # The third phone is marked as converted: it stays so, as nothing of it arrives.
    readers = store.read(warehouse.CAMPAIGN_READERS)
    store.replace(warehouse.CAMPAIGN_READERS, readers.withColumn("converted", F.col("converted") | F.col("mobile_number").endswith("3")))
    assert load("wa_funnel_events", late) == {"1": True, "2": True, "3": True}
    assert [r.orders_after_24h for r in store.read("agg_campaign_performance").collect()] == [3]


def test_partitioned_writes_gather_each_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 400, 1, 8).withColumn("part", F.col("id") % 5)
    store.append("added", rows, ["part"])
    store.overwrite_partitions("rewritten", rows, ["part"])
    for name in ("added", "rewritten"):
        assert store.count(name) == 400
        assert len(store.read(name).inputFiles()) == 5


def test_changed_customers_are_not_sent_to_every_task(spark, tmp_path, capsys):
    columns = "customer_contact string, order_date date, n long"
    for name, rows in {"stored": [("1", None, 1), ("2", None, 1), (None, None, 1)], "facts": [("1", None, 5), (None, None, 7)], "changed": [("1", None, 0), (None, None, 0)]}.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}")
    stored, facts, changed = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("stored", "facts", "changed"))
    found = warehouse.refreshed_groups(stored, facts, changed, lambda rows: rows, ["customer_contact"])
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert {(r.customer_contact, r.n) for r in found.collect()} == {("1", 5), ("2", 1), (None, 7)}
