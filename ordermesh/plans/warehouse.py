"""The warehouse run: build the thirteen tables from a delivery and keep them current.

Layout of a warehouse folder::

    raw/<feed>          every distinct delivered line so far (the landing zone)
    tables/<table>      the dimension, fact and aggregate tables

A run is idempotent. It works out which delivered lines are new (not yet landed), rebuilds
only what those lines can change, writes the tables and lands the new lines last; a run that
crashes part way is simply run again:

* order facts are stored in order-id hash buckets; the buckets holding an order id of a new
  line, or an order of a shop whose lookup entry changed, are recomputed from all lines of
  those buckets and rewritten with dynamic partition overwrite (so an order line arriving
  after an app row of the same order replaces it);
* app funnel rows are stored per export, above the mark that the series' other exports reach;
  an export that a later delivery completes is numbered and stored anew;
* WhatsApp funnel facts are stored per delivered file; files with new lines or with a shop whose
  name changed are rebuilt whole; campaign facts are appended, each report file once;
* dimensions are merged from their stored winners and the new lines;
* order aggregates compute anew only the days, shops and customers whose orders changed. These groups
  are noted before the facts are written and struck off once the aggregates are stored, so neither
  a crash nor a run without aggregates loses one;
* which readers of a campaign went on to order is stored by phone, and only phones with new reads or
  changed orders are matched again, noted in the same way;
* the conversion funnel and the campaigns' totals are rebuilt from the stored facts and readers.

A run limited to some table groups lands only the feeds of those groups, so a later run still
finds the lines of the others new.

After every run the stored tables equal a one-shot build over all distinct lines so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.config import V6, Options
from ordermesh.operators.joins import unbounded
from ordermesh.plans import campaigns, funnels, marts, orders, shops
from ordermesh.sources.feeds import LINE, Feeds, distinct_lines
from ordermesh.sources.storage import cut_lineage, temporary_copies
from ordermesh.sources.store import TableStore

TABLES = [
    "dim_restaurants", "dim_customers", "fact_orders", "fact_order_items", "fact_order_geo",
    "fact_funnel", "fact_funnel_wa", "fact_campaigns", "agg_platform_daily", "agg_restaurant_daily",
    "agg_funnel_conversion", "agg_customer_behavior", "agg_campaign_performance",
]
ORDER_FEEDS = {"wa_order_lines": "pos_order_id", "app_orders": "order_id"}
EVENT_FEEDS = ("app_funnel_events", "wa_funnel_events", "campaign_reports")
BUCKET = "order_bucket"
# Stored winners (with their file positions) of the shop lookup and the customer dimension.
SHOP_POSITIONS = "_restaurant_map_positions"
CUSTOMER_POSITIONS = "_customer_positions"
# Groups of the order aggregates whose orders changed since the aggregates were stored.
CHANGED_GROUPS = "_changed_order_groups"
GROUP_KEYS = ["restaurant_name", "shop_id", "platform", "order_date", "customer_contact"]
# Phones with reads or orders that the stored readers of campaigns do not reflect yet.
CHANGED_PHONES = "_changed_campaign_phones"
CAMPAIGN_READERS = "_campaign_readers"
ORDER_AGGREGATES = {
    "agg_platform_daily": (marts.agg_platform_daily, ["platform", "order_date"]),
    "agg_restaurant_daily": (marts.agg_restaurant_daily, ["restaurant_name", "shop_id", "platform", "order_date"]),
    "agg_customer_behavior": (marts.agg_customer_behavior, ["customer_contact"]),
}


def order_bucket(order_id, buckets: int) -> F.Column:
    """Hash bucket of an order id; null ids share one bucket."""
    c = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.pmod(F.xxhash64(F.coalesce(c, F.lit("\u0000"))), F.lit(buckets)).cast("int")


def changed_groups(before: DataFrame, after: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """``keys`` of the rows that only one of two states holds, compared by ``columns``; each combination once."""
    rows = before.select(*columns, F.lit(-1).alias("_n")).unionByName(after.select(*columns, F.lit(1).alias("_n")))
    return rows.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0").select(*keys).distinct()


def refreshed_groups(stored: DataFrame, facts: DataFrame, changed: DataFrame, build, keys: list[str]) -> DataFrame:
    """The aggregate ``stored`` with its ``changed`` groups built anew from ``facts``, all others as they are."""
    groups = changed.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    if "order_date" in keys:
        # Two plain dates let the scan pass over files that hold other days only.
        first, last = groups.agg(F.min("_order_date"), F.max("_order_date")).first()
        facts = facts.where(F.col("order_date").isNull() | F.col("order_date").between(F.lit(first), F.lit(last)))
    if {"shop_id", "customer_contact"} & set(keys):
        groups = unbounded(groups)
    return stored.join(groups, same, "left_anti").unionByName(build(facts.join(groups, same, "left_semi")))


PARTS = ("orders", "funnel", "funnel_wa", "campaigns", "dimensions", "aggregates")
# The table group that uses up each feed's new lines.
USED_BY = {"wa_order_lines": "orders", "app_orders": "orders", "app_funnel_events": "funnel",
           "wa_funnel_events": "funnel_wa", "campaign_reports": "campaigns"}


class WarehouseRun:
    """One idempotent run over a delivery.

    ``delivery`` is a folder of feed tables, or a mapping from feed name to DataFrame (a
    streaming micro-batch); feeds missing from a mapping count as empty. ``parts`` limits the
    run to some table groups (``PARTS``; order facts and dimensions are always built together, as
    both come from the order feeds); ``high_water`` makes the app funnel keep every
    export's new rows (continuous loading) instead of only the newest export per series.
    """

    def __init__(self, spark: SparkSession, delivery, warehouse_root: str,
                 options: Options = V6, run_ts: F.Column | None = None, buckets: int = 64,
                 parts=PARTS, high_water: bool = False):
        self.spark = spark
        self.options = options
        self.run_ts = run_ts
        self.buckets = buckets
        self.parts = set(parts)
        if self.parts & {"orders", "dimensions"}:
            self.parts |= {"orders", "dimensions"}
        self.high_water = high_water
        if isinstance(delivery, str):
            feeds = Feeds(spark, delivery)
            self._delivered = {f: feeds.get(f) for f in [*ORDER_FEEDS, *EVENT_FEEDS]}
            self.active = list(self._delivered)
        else:
            self.active = [f for f in [*ORDER_FEEDS, *EVENT_FEEDS] if f in delivery]
            from ordermesh.sources.feeds import empty_feed
            self._delivered = {f: delivery[f] if f in delivery else empty_feed(spark, f)
                               for f in [*ORDER_FEEDS, *EVENT_FEEDS]}
        self.active = [f for f in self.active if USED_BY[f] in self.parts]
        self.raw = TableStore(spark, f"{warehouse_root.rstrip('/')}/raw")
        self.tables = TableStore(spark, f"{warehouse_root.rstrip('/')}/tables")

    # -- landing ---------------------------------------------------------------------------
    def _new_lines(self, feed: str) -> DataFrame:
        """Delivered lines not landed before.

        A small index of landed file names keeps the common case cheap: lines are only compared with
        the landed lines of re-sent files.
        """
        delivered = distinct_lines(self._delivered[feed])
        if feed in ORDER_FEEDS:
            delivered = delivered.withColumn(BUCKET, order_bucket(ORDER_FEEDS[feed], self.buckets))
        landed = self.raw.read(feed)
        index = self.raw.read(f"{feed}_files")
        if landed is not None and index is not None:
            resent = self._delivered[feed].select("src_file").distinct().join(index, "src_file", "left_semi")
            landed = landed.join(resent, "src_file", "left_semi")
        if landed is not None:
            delivered = delivered.join(unbounded(landed.select(*LINE)), list(LINE), "left_anti")
        return cut_lineage(delivered, f"new-{feed}")

    def _all_lines(self, feed: str, new: DataFrame) -> DataFrame:
        landed = self.raw.read(feed)
        return new if landed is None else landed.unionByName(new, allowMissingColumns=True)

    def run(self, report: bool = True) -> DataFrame | None:
        """Bring the stored tables up to date; with ``report`` the rows per table."""
        with temporary_copies(self.spark):
            self._run()
        if not report:
            return None
        rows = [(t, self.tables.count(t)) for t in TABLES]
        return self.spark.createDataFrame(rows, "table_name string, rows long")

    def _run(self) -> None:
        new = {f: self._new_lines(f) for f in self.active}
        for f in [*ORDER_FEEDS, *EVENT_FEEDS]:
            if f not in new:
                new[f] = self._delivered[f].limit(0)
                if f in ORDER_FEEDS:
                    new[f] = new[f].withColumn(BUCKET, order_bucket(ORDER_FEEDS[f], self.buckets))
        every = {f: self._all_lines(f, new[f]) for f in new}

        shop_map = changed_shops = dim_rest = None
        if self.parts & {"orders", "funnel_wa"}:
            # Merge the stored winners with the new lines only; no rescan of landed lines.
            positions = cut_lineage(shops.restaurant_map_positioned(
                new["wa_order_lines"], new["app_orders"], self.tables.read(SHOP_POSITIONS)), "restaurant-map")
            shop_map = positions.select(*shops.RESTAURANT_MAP_COLUMNS)
            dim_rest = shops.dim_restaurants(shop_map)
            changed_shops = self._changed_shops(dim_rest)

        if "orders" in self.parts:
            self._write_orders(new, every, shop_map, changed_shops)
        if "funnel" in self.parts:
            self._write_app_funnel(new, every)
        # Stored events follow a changed restaurant name also when only orders are loaded.
        if "funnel_wa" in self.parts or ("orders" in self.parts and self.tables.read("fact_funnel_wa") is not None):
            self._write_wa_funnel(new, every, shop_map, changed_shops)
        if "campaigns" in self.parts:
            self._write_campaigns(new, every)
        if dim_rest is not None:
            # The stored lookup is also what the next run compares against to find changed shops.
            self.tables.replace("dim_restaurants", dim_rest, staged=True)
            self.tables.replace(SHOP_POSITIONS, positions, staged=True)
        if "dimensions" in self.parts:
            customers = cut_lineage(orders.customers_positioned(
                new["wa_order_lines"], new["app_orders"], self.options, self.tables.read(CUSTOMER_POSITIONS)),
                "customers")
            self.tables.replace("dim_customers", customers.select(*orders.DIM_CUSTOMERS_COLUMNS), staged=True)
            self.tables.replace(CUSTOMER_POSITIONS, customers, staged=True)
        if "aggregates" in self.parts:
            self._write_aggregates()

        for feed in self.active:
            # The file index first: after a crash between the two writes, a rerun still checks
            # those files line by line instead of landing their lines again.
            self.raw.append(f"{feed}_files", new[feed].select("src_file").distinct())
            self.raw.append(feed, new[feed], [BUCKET] if feed in ORDER_FEEDS else None)

    def _changed_shops(self, dim_rest: DataFrame) -> DataFrame:
        """Shops whose lookup entry is new or differs from the stored dimension."""
        stored_dim = self.tables.read("dim_restaurants")
        if stored_dim is None:
            return dim_rest.select("shop_id")
        old = stored_dim.select("shop_id", F.col("restaurant_name").alias("_n"), F.col("seller_pincode").alias("_p"))
        cmp = dim_rest.join(old, "shop_id", "full")
        return cmp.where(~F.col("restaurant_name").eqNullSafe(F.col("_n"))
                         | ~F.col("seller_pincode").eqNullSafe(F.col("_p"))).select("shop_id")

    # -- facts -----------------------------------------------------------------------------
    def _write_orders(self, new, every, shop_map, changed_shops) -> None:
        """Order facts: rewrite buckets that hold a stored order touched by this run, append the rest.

        A bucket is rewritten (from all its lines) when a new line carries an order id that is
        already stored, or a stored order belongs to a shop whose lookup entry changed. Every
        other new order is new as a whole and is appended from the new lines alone, so a run
        over fresh orders never reads the landed history.
        """
        ids = new["wa_order_lines"].select(F.col("pos_order_id").alias("_id"), BUCKET).unionByName(
            new["app_orders"].select(F.col("order_id").alias("_id"), BUCKET)).distinct()
        stored = self.tables.read("fact_orders")
        if stored is None:
            touched = ids.select(BUCKET).limit(0)
        else:
            known = stored.select(F.col("order_id").alias("_sid"), F.col(BUCKET).alias("_sb"))
            again = ids.join(unbounded(known), ids["_id"].eqNullSafe(known["_sid"]) & (ids[BUCKET] == known["_sb"]),
                             "left_semi").select(BUCKET)
            moved = stored.join(changed_shops, "shop_id", "left_semi").select(BUCKET)
            touched = again.unionByName(moved)
        touched = cut_lineage(touched.distinct(), "order-buckets")

        def facts(wa, app):
            base = orders.order_base(wa, app, shop_map, self.options) \
                .withColumn(BUCKET, order_bucket("order_id", self.buckets))
            base = cut_lineage(base, "order-base")
            items = orders.fact_order_items(wa, app, self.options) \
                .withColumn(BUCKET, order_bucket("order_id", self.buckets))
            geo = orders.fact_order_geo(base).withColumn(BUCKET, order_bucket("order_id", self.buckets))
            return base.select(*orders.FACT_ORDERS_COLUMNS, BUCKET), items, geo

        names = ("fact_orders", "fact_order_items", "fact_order_geo")
        added = facts(*(new[f].join(touched, BUCKET, "left_anti") for f in ORDER_FEEDS))
        if touched.isEmpty():
            self._note_changes(stored, touched, added[0])
        else:
            rewritten = facts(*(every[f].join(touched, BUCKET, "left_semi") for f in ORDER_FEEDS))
            self._note_changes(stored, touched, rewritten[0].unionByName(added[0]))
            for name, df in zip(names, rewritten):
                self.tables.overwrite_partitions(name, df, [BUCKET], touched)
        for name, df in zip(names, added):
            self.tables.append(name, df, [BUCKET])

    def _note_changes(self, stored: DataFrame | None, touched: DataFrame, after: DataFrame) -> None:
        """Note the groups of the order aggregates that this run changes."""
        noted = self.tables.read(CHANGED_GROUPS)
        if stored is None:
            before = after.limit(0)
        else:
            # Without notes, nothing tells which stored orders the aggregates hold: all groups count as changed.
            before = stored if noted is None else stored.join(touched, BUCKET, "left_semi")
        self._note(CHANGED_GROUPS, changed_groups(before, after, orders.FACT_ORDERS_COLUMNS, GROUP_KEYS))

    def _note(self, name: str, changed: DataFrame) -> None:
        """Add ``changed`` to the noted rows that stored results still lack."""
        noted = self.tables.read(name)
        changed = changed.withColumn("pending", F.lit(True))
        if noted is not None:
            changed = changed.unionByName(noted.where("pending")).distinct()
        self.tables.replace(name, changed)

    def _noted(self, name: str) -> DataFrame | None:
        noted = self.tables.read(name)
        return None if noted is None else noted.where("pending").drop("pending")

    def _strike_off(self, name: str) -> None:
        """Empty a list of noted rows; one row that is not pending stays, as no table is replaced by nothing."""
        noted = self.tables.read(name)
        if noted is not None and not noted.where("pending").isEmpty():
            self.tables.replace(name, noted.limit(1).withColumn("pending", F.lit(False)))

    def _write_audit(self, name: str, audit: DataFrame) -> None:
        """Enter the counts of the run's exports in a stored audit, one row an export."""
        audit = cut_lineage(audit, name)
        stored = self.tables.read(name)
        if stored is not None:
            audit = stored.join(audit.select("src_file"), "src_file", "left_anti").unionByName(audit)
        self.tables.replace(name, audit)

    def _write_app_funnel(self, new, every) -> None:
        files = new["app_funnel_events"].select("src_file").distinct()
        events = every["app_funnel_events"]
        self._write_audit("app_funnel_rejects", funnels.app_funnel_reject_audit(events.join(files, "src_file", "left_semi")))
        if not self.high_water:
            events = funnels.newest_exports(events)
        events = events.join(files, "src_file", "left_semi")
        stored = self.tables.read("fact_funnel")
        if stored is not None:
            stored = stored.join(files, "src_file", "left_anti")
        rows = funnels.high_water_rows(events, self.options, stored)
        self.tables.overwrite_partitions("fact_funnel", rows, ["src_file"])

    def _write_wa_funnel(self, new, every, shop_map, changed_shops) -> None:
        files = new["wa_funnel_events"].select("src_file")
        exports = every["wa_funnel_events"].join(files.distinct(), "src_file", "left_semi")
        self._write_audit("wa_funnel_rejects", funnels.wa_funnel_reject_audit(exports, self.options))
        stored_wa = self.tables.read("fact_funnel_wa")
        if stored_wa is not None:
            files = files.unionByName(stored_wa.join(changed_shops, "shop_id", "left_semi").select("src_file"))
        files = files.distinct()
        events = every["wa_funnel_events"].join(files, "src_file", "left_semi")
        fact = cut_lineage(funnels.fact_funnel_wa(events, shop_map, self.options), "wa-events")
        before = fact.limit(0) if stored_wa is None else stored_wa.join(files, "src_file", "left_semi")
        matched = ["mobile_number", "campaign_id", "timestamp"]
        self._note(CHANGED_PHONES, changed_groups(campaigns.wa_orders(before), campaigns.wa_orders(fact), matched, matched[:1])
                   .where("mobile_number is not null"))
        self.tables.overwrite_partitions("fact_funnel_wa", fact, ["src_file"], staged=True)

    def _write_campaigns(self, new, every) -> None:
        files = new["campaign_reports"].select("src_file").distinct()
        stored = self.tables.read("fact_campaigns")
        if stored is not None:
            # A report file already stored is not loaded again.
            files = files.join(stored.select("src_file").distinct(), "src_file", "left_anti")
        reports = every["campaign_reports"].join(files, "src_file", "left_semi")
        lines = campaigns.campaign_lines(reports, self.run_ts, self.options)
        lines = cut_lineage(lines.select(*campaigns.FACT_CAMPAIGNS_COLUMNS, "src_line", "src_file"), "campaign-lines")
        self._note(CHANGED_PHONES, campaigns.reader_probes(lines, self.options).select("mobile_number").distinct())
        # Reports are many and small, and none is written twice: a folder for each would cost more than its lines.
        self.tables.append("fact_campaigns", lines)

    def _write_aggregates(self) -> None:
        t = self.tables
        fo = t.read("fact_orders")
        if fo is not None:
            changed = self._noted(CHANGED_GROUPS)
            for name, (build, keys) in ORDER_AGGREGATES.items():
                stored = t.read(name)
                if stored is None or changed is None:
                    t.replace(name, build(fo))
                elif not changed.isEmpty():
                    t.replace(name, refreshed_groups(stored, fo, changed, build, keys))
            self._strike_off(CHANGED_GROUPS)
        ff = t.read("fact_funnel")
        if ff is not None:
            t.replace("agg_funnel_conversion", funnels.agg_funnel_conversion(ff, self.options.keep_null_shop))
        fc = t.read("fact_campaigns")
        fw = t.read("fact_funnel_wa")
        if fc is not None and fw is not None:
            t.replace("agg_campaign_performance", campaigns.campaign_performance(fc, self._campaign_readers(fc, fw)))
            self._strike_off(CHANGED_PHONES)

    def _campaign_readers(self, lines: DataFrame, events: DataFrame) -> DataFrame:
        """The stored readers of campaigns, after matching the phones noted as changed again."""
        stored, phones = self.tables.read(CAMPAIGN_READERS), self._noted(CHANGED_PHONES)
        if stored is None or phones is None:
            readers = campaigns.campaign_readers(lines, events, self.options)
        elif phones.isEmpty():
            return stored
        else:
            phones = unbounded(phones)
            again = campaigns.campaign_readers(
                lines.join(phones, "mobile_number", "left_semi"),
                events.join(unbounded(phones.withColumnRenamed("mobile_number", "customer_contact")), "customer_contact", "left_semi"), self.options)
            readers = stored.join(phones, "mobile_number", "left_anti").unionByName(again)
        readers = cut_lineage(readers, "campaign-readers")
        self.tables.replace(CAMPAIGN_READERS, readers, staged=True)
        return readers


def warehouse_refresh(spark: SparkSession, delivery_root, warehouse_root: str,
                      options: Options = V6, run_ts: F.Column | None = None) -> DataFrame:
    """Build (or bring up to date) the thirteen tables from one delivery; rows per table."""
    return WarehouseRun(spark, delivery_root, warehouse_root, options, run_ts).run()


def stored_table(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    """A stored warehouse table with its public columns (storage-only columns dropped)."""
    df = TableStore(spark, f"{warehouse_root.rstrip('/')}/tables").read(name)
    if name == "fact_campaigns":
        return df.select(*campaigns.FACT_CAMPAIGNS_COLUMNS)
    return df.drop(BUCKET)
