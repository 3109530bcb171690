"""The older warehouse runs, kept for stores that still follow their rules.

* The nine-table run is driven by the master shop list: the restaurant dimension is the
  master list plus new app shops (``dim_restaurants_lookup``), orders take their restaurant
  names from it, the WhatsApp prefix is ``GF``, four status spellings are known and the app funnel gets a reject audit table. There are no WhatsApp
  funnel or campaign tables.
* The thirteen-table intermediate run reads campaign reports from Excel workbooks and ranks
  TOFU level with VIEW_CATALOG; its scheduled days are dates. Otherwise it builds the same tables as
  the current run.

In both the order flags are booleans and customers' mean order values are not rounded. Both write with replace semantics into a warehouse folder and return rows per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.config import V3, V5
from ordermesh.plans import campaigns, funnels, marts, orders, shops
from ordermesh.sources.feeds import Feeds
from ordermesh.sources.storage import cut_lineage
from ordermesh.sources.store import TableStore


def boolean_flags(fact: DataFrame) -> DataFrame:
    return fact.withColumns({c: F.col(c) == 1 for c in ("is_cancelled", "has_coupon")})


def v3_tables(feeds: Feeds) -> dict[str, DataFrame]:
    """The nine tables (and the reject audit) of the master-list-driven run."""
    opts = V3
    lookup = shops.dim_restaurants_lookup(feeds.shop_master, feeds.app_orders, feeds.wa_order_lines)
    names = lookup.select("shop_id", "restaurant_name", F.col("pincode").alias("seller_pincode"))
    base = cut_lineage(orders.order_base(feeds.wa_order_lines, feeds.app_orders, names, opts), "v3-orders")
    fact = base.select(*orders.FACT_ORDERS_COLUMNS, F.col("pincode_raw").alias("delivery_pincode"))
    fact_funnel = funnels.fact_funnel(feeds.app_funnel_events, opts).drop("funnel_source")
    return {
        "dim_restaurants": lookup,
        "dim_customers": orders.dim_customers(feeds.wa_order_lines, feeds.app_orders, opts),
        "fact_orders": boolean_flags(fact),
        "fact_order_items": orders.fact_order_items(feeds.wa_order_lines, feeds.app_orders, opts),
        "fact_funnel": fact_funnel,
        "agg_platform_daily": marts.agg_platform_daily(fact),
        "agg_restaurant_daily": marts.agg_restaurant_daily(fact),
        "agg_funnel_conversion": funnels.agg_funnel_conversion(fact_funnel),
        "agg_customer_behavior": marts.agg_customer_behavior(fact, mean_places=None),
        "funnel_reject_audit": funnels.app_funnel_reject_audit(feeds.app_funnel_events),
    }


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], warehouse_root: str) -> DataFrame:
    store = TableStore(spark, warehouse_root)
    for name, df in tables.items():
        store.replace(name, df)
    rows = [(name, store.count(name)) for name in tables]
    return spark.createDataFrame(rows, "table_name string, rows long")


def warehouse_refresh_v3(spark: SparkSession, delivery_root: str, warehouse_root: str) -> DataFrame:
    """The nine-table run; fails when the master shop list is missing."""
    feeds = Feeds(spark, delivery_root)
    feeds.get("shop_master", required=True)
    return write_tables(spark, v3_tables(feeds), warehouse_root)


def v5_tables(feeds: Feeds, campaign_reports: DataFrame, run_ts=None) -> dict[str, DataFrame]:
    """The thirteen tables of the intermediate run; campaign reports come from workbooks."""
    opts = V5
    shop_map = cut_lineage(shops.restaurant_map(feeds.wa_order_lines, feeds.app_orders), "v5-shops")
    base = cut_lineage(orders.order_base(feeds.wa_order_lines, feeds.app_orders, shop_map, opts), "v5-orders")
    fact_orders = orders.fact_orders(base)
    fact_funnel = funnels.fact_funnel(feeds.app_funnel_events, opts)
    fact_wa = cut_lineage(funnels.fact_funnel_wa(feeds.wa_funnel_events, shop_map, opts), "v5-wa")
    lines = campaigns.workbook_lines(campaign_reports, run_ts)
    restaurant_daily = marts.agg_restaurant_daily(fact_orders).drop("coupon_orders")
    behavior = marts.agg_customer_behavior(fact_orders, mean_places=None).drop("cancellation_rate")
    return {
        "dim_restaurants": shops.dim_restaurants(shop_map).drop("seller_name"),
        "dim_customers": orders.dim_customers(feeds.wa_order_lines, feeds.app_orders, opts),
        "fact_orders": boolean_flags(fact_orders),
        "fact_order_items": orders.fact_order_items(feeds.wa_order_lines, feeds.app_orders, opts),
        "fact_order_geo": orders.fact_order_geo(base),
        "fact_funnel": fact_funnel,
        "fact_funnel_wa": fact_wa,
        "fact_campaigns": lines.select(*campaigns.FACT_CAMPAIGNS_COLUMNS),
        "agg_platform_daily": marts.agg_platform_daily(fact_orders),
        "agg_restaurant_daily": restaurant_daily,
        "agg_funnel_conversion": funnels.agg_funnel_conversion(fact_funnel),
        "agg_customer_behavior": behavior,
        "agg_campaign_performance": campaigns.agg_campaign_performance(lines, fact_wa, opts),
    }
