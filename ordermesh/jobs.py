"""One entry point per table or report: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the feed tables as Parquet (``wa_order_lines.parquet``,
``app_orders.parquet``, ...). Every job reads whole tables and returns a lazy DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.config import CAMPAIGN_LOCAL_OFFSET, PLATFORMS, V6, Options
from ordermesh.plans import campaigns, customers, funnels, legacy, marts, orders, quality, shops, warehouse
from ordermesh.sources.storage import scratch_path
from ordermesh.sources.feeds import Feeds, feed_path
from ordermesh.sources.store import TableStore


class Warehouse:
    """Shared intermediate plans of one delivery, built lazily once per job."""

    def __init__(self, spark: SparkSession, root: str, options: Options = V6):
        self.spark = spark
        self.feeds = Feeds(spark, root)
        self.options = options
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def restaurant_map_sourced(self) -> DataFrame:
        f = self.feeds
        return self._get("rms", lambda: shops.restaurant_map_sourced(f.wa_order_lines, f.app_orders))

    @property
    def restaurant_map(self) -> DataFrame:
        return self.restaurant_map_sourced.select(*shops.RESTAURANT_MAP_COLUMNS)

    @property
    def order_base(self) -> DataFrame:
        f = self.feeds
        return self._get("base", lambda: orders.order_base(
            f.wa_order_lines, f.app_orders, self.restaurant_map, self.options))

    @property
    def fact_orders(self) -> DataFrame:
        return orders.fact_orders(self.order_base)

    @property
    def fact_order_items(self) -> DataFrame:
        f = self.feeds
        return self._get("items", lambda: orders.fact_order_items(f.wa_order_lines, f.app_orders, self.options))

    @property
    def fact_order_geo(self) -> DataFrame:
        return orders.fact_order_geo(self.order_base)

    @property
    def dim_customers(self) -> DataFrame:
        f = self.feeds
        return self._get("cust", lambda: orders.dim_customers(f.wa_order_lines, f.app_orders, self.options))

    @property
    def fact_funnel(self) -> DataFrame:
        return self._get("funnel", lambda: funnels.fact_funnel(self.feeds.app_funnel_events, self.options))

    @property
    def fact_funnel_wa(self) -> DataFrame:
        return self._get("funnel_wa", lambda: funnels.fact_funnel_wa(
            self.feeds.wa_funnel_events, self.restaurant_map, self.options))

    @property
    def wa_events(self) -> DataFrame:
        """WhatsApp funnel events without row numbers, for time-window matching."""
        return self._get("wa_events", lambda: funnels.fact_funnel_wa(
            self.feeds.wa_funnel_events, self.restaurant_map, self.options, with_row_id=False))

    @property
    def campaign_lines(self) -> DataFrame:
        return self._get("camp", lambda: campaigns.campaign_lines(self.feeds.campaign_reports, options=self.options))

    @property
    def fact_campaigns(self) -> DataFrame:
        return self.campaign_lines.select(*campaigns.FACT_CAMPAIGNS_COLUMNS)


def restaurant_map(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).restaurant_map


def dim_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return shops.dim_restaurants(Warehouse(spark, root).restaurant_map)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return orders.dim_customers(f.wa_order_lines, f.app_orders)


def dim_customers_protected(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return orders.dim_customers(f.wa_order_lines, f.app_orders, Options(protect_ten_digits=True))


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_orders


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_order_items


def fact_order_geo(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_order_geo


def agg_platform_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.agg_platform_daily(Warehouse(spark, root).fact_orders)


def agg_restaurant_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.agg_restaurant_daily(Warehouse(spark, root).fact_orders)


def agg_customer_behavior(spark: SparkSession, root: str) -> DataFrame:
    return marts.agg_customer_behavior(Warehouse(spark, root).fact_orders)


def platform_monthly(spark: SparkSession, root: str) -> DataFrame:
    return marts.platform_monthly(Warehouse(spark, root).fact_orders)


def hourly_order_profile(spark: SparkSession, root: str) -> DataFrame:
    return marts.hourly_order_profile(Warehouse(spark, root).fact_orders)


def cancellations_by_party(spark: SparkSession, root: str) -> DataFrame:
    return marts.cancellations_by_party(Warehouse(spark, root).order_base)


def logistics_daily(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    no_app_orders = f.app_orders.where(F.lit(False))
    shop_map = shops.restaurant_map(f.wa_order_lines, no_app_orders)
    return marts.logistics_daily(orders.order_base(f.wa_order_lines, no_app_orders, shop_map, V6))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    return marts.item_popularity(Warehouse(spark, root).fact_order_items)


def pincode_demand(spark: SparkSession, root: str) -> DataFrame:
    return marts.pincode_demand(Warehouse(spark, root).fact_order_geo)


def restaurant_reach(spark: SparkSession, root: str) -> DataFrame:
    return marts.restaurant_reach(Warehouse(spark, root).fact_order_geo)


def approx_platform_reach(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_platform_reach(Warehouse(spark, root).fact_orders)


def shop_master_clean(spark: SparkSession, root: str) -> DataFrame:
    return shops.shop_master_clean(Feeds(spark, root).shop_master)


def dim_restaurants_lookup(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return shops.dim_restaurants_lookup(f.shop_master, f.app_orders, f.wa_order_lines)


def fact_funnel(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_funnel


def fact_funnel_wa(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_funnel_wa


def funnel_high_water_load(spark: SparkSession, root: str) -> DataFrame:
    return funnels.high_water_load(Feeds(spark, root).app_funnel_events)


def agg_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return funnels.agg_funnel_conversion(Warehouse(spark, root).fact_funnel)


def agg_funnel_conversion_keep_null_shop(spark: SparkSession, root: str) -> DataFrame:
    return funnels.agg_funnel_conversion(Warehouse(spark, root).fact_funnel, keep_null_shop=True)


def wa_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return funnels.wa_funnel_conversion(Warehouse(spark, root).wa_events)


def funnel_customer_stages(spark: SparkSession, root: str) -> DataFrame:
    return funnels.funnel_customer_stages(Warehouse(spark, root).fact_funnel)


def app_funnel_reject_audit(spark: SparkSession, root: str) -> DataFrame:
    return funnels.app_funnel_reject_audit(Feeds(spark, root).app_funnel_events)


def wa_funnel_reject_audit(spark: SparkSession, root: str) -> DataFrame:
    return funnels.wa_funnel_reject_audit(Feeds(spark, root).wa_funnel_events)


def app_funnel_timestamp_validity(spark: SparkSession, root: str) -> DataFrame:
    return funnels.app_funnel_timestamp_validity(Feeds(spark, root).app_funnel_events)


def shop_day_scorecard(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return marts.shop_day_scorecard(w.fact_orders, w.fact_funnel)


def fact_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_campaigns


def agg_campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return campaigns.agg_campaign_performance(w.campaign_lines, w.wa_events)


def campaign_attribution_same_campaign(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return campaigns.attribution_summary(w.campaign_lines, w.wa_events, Options(match_campaign_id=True))


def campaign_attribution_ist(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return campaigns.attribution_summary(w.campaign_lines, w.wa_events,
                                         Options(campaign_utc_offset=CAMPAIGN_LOCAL_OFFSET))


def campaign_converters(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return campaigns.campaign_converters(w.campaign_lines, w.wa_events)


def campaign_browse_chain(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return campaigns.campaign_browse_chain(w.campaign_lines, w.wa_events)


def campaign_daily_delivery(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_daily_delivery(Warehouse(spark, root).fact_campaigns)


def campaign_pitch_responses(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_pitch_responses(Warehouse(spark, root).fact_campaigns)


def campaign_name_catalog(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_name_catalog(Feeds(spark, root).campaign_reports)


def campaign_read_latency(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_read_latency(Warehouse(spark, root).fact_campaigns)


def campaign_workbook_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load all delivered workbooks into the campaign fact of a new warehouse folder."""
    files = spark.read.parquet(feed_path(root, "campaign_workbooks"))
    return campaigns.load_campaign_workbooks(files, TableStore(spark, scratch_path(spark, "warehouse-workbooks")))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return customers.abandoned_carts(w.fact_funnel, w.wa_events)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_retention(Warehouse(spark, root).fact_orders)


def customer_channel_profile(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return customers.customer_channel_profile(w.fact_orders, w.fact_funnel, w.wa_events, w.fact_campaigns)


def campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return customers.campaign_revenue(w.fact_campaigns, w.fact_orders)


def dish_pairs(spark: SparkSession, root: str) -> DataFrame:
    return customers.dish_pairs(Warehouse(spark, root).fact_order_items)


def conform_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.conform_order_lines(Feeds(spark, root).wa_order_lines)


def _all_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    f = Feeds(spark, root)
    return {n: f.get(n) for n in quality.PHONE_COLUMNS}


def phone_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.phone_cleaning_audit(_all_feeds(spark, root))


def order_line_quality(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return quality.order_line_quality(f.wa_order_lines, f.app_orders)


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_deliveries(_all_feeds(spark, root))


def unmatched_shop_ids(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    f = w.feeds
    return quality.unmatched_shop_ids(f.wa_order_lines, f.app_orders, f.wa_funnel_events, w.restaurant_map)


def shop_name_variants(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return quality.shop_name_variants(f.wa_order_lines, f.app_orders, f.wa_funnel_events, f.shop_master)


def order_feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return quality.order_feed_overlap(f.wa_order_lines, f.app_orders)


def order_line_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_line_conflicts(Feeds(spark, root).wa_order_lines)


def wa_message_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.wa_message_counts(Warehouse(spark, root).wa_events)


def value_counts_report(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.value_counts_report(w.fact_funnel, w.fact_funnel_wa, w.fact_orders, w.fact_campaigns,
                                       marts.agg_customer_behavior(w.fact_orders))


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.load_profile(w.fact_orders, w.restaurant_map_sourced, w.fact_order_geo, w.fact_funnel_wa,
                                w.dim_customers, w.fact_order_items, PLATFORMS)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the thirteen tables of one delivery into a new warehouse folder.

    The folder is created below the session's shared folder (``spark.checkpoint.dir``).
    """
    return warehouse.warehouse_refresh(spark, root, scratch_path(spark, "warehouse"))


def warehouse_refresh_v3(spark: SparkSession, root: str) -> DataFrame:
    """The older nine-table run into a new warehouse folder below the shared folder."""
    return legacy.warehouse_refresh_v3(spark, root, scratch_path(spark, "warehouse-v3"))
