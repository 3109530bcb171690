"""Properties of every keyed query: unique keys, and results independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from ordermesh import jobs

KEYS = {
    "restaurant_map": ["shop_id"],
    "dim_restaurants": ["shop_id"],
    "dim_restaurants_lookup": ["shop_id"],
    "shop_master_clean": ["shop_id"],
    "dim_customers": ["customer_contact"],
    "dim_customers_protected": ["customer_contact"],
    "fact_orders": ["order_id"],
    "fact_order_geo": ["order_id"],
    "agg_platform_daily": ["platform", "order_date"],
    "agg_restaurant_daily": ["restaurant_name", "shop_id", "platform", "order_date"],
    "agg_customer_behavior": ["customer_contact"],
    "platform_monthly": ["platform", "order_year", "order_month"],
    "hourly_order_profile": ["platform", "order_dow", "order_hour"],
    "cancellations_by_party": ["platform", "party"],
    "logistics_daily": ["logistics_provider", "order_date"],
    "item_popularity": ["platform", "product"],
    "pincode_demand": ["customer_pincode", "order_date"],
    "restaurant_reach": ["restaurant_name", "restaurant_pincode", "customer_pincode"],
    "approx_platform_reach": ["platform", "order_date"],
    "shop_day_scorecard": ["shop_id", "day"],
    "fact_funnel": ["src_file", "row_id"],
    "fact_funnel_wa": ["src_file", "row_id"],
    "funnel_high_water_load": ["src_file", "row_id"],
    "agg_funnel_conversion": ["shop_id", "event_date"],
    "agg_funnel_conversion_keep_null_shop": ["shop_id", "event_date"],
    "wa_funnel_conversion": ["shop_id", "event_date"],
    "funnel_customer_stages": ["event_date", "action"],
    "app_funnel_reject_audit": ["src_file"],
    "wa_funnel_reject_audit": ["src_file"],
    "app_funnel_timestamp_validity": ["src_file", "src_line"],
    "agg_campaign_performance": ["campaign_name", "campaign_id"],
    "campaign_attribution_same_campaign": ["campaign_name", "campaign_id"],
    "campaign_attribution_ist": ["campaign_name", "campaign_id"],
    "campaign_converters": ["campaign_id", "mobile_number"],
    "campaign_browse_chain": ["campaign_id"],
    "campaign_daily_delivery": ["scheduled_date", "delivery_status"],
    "campaign_pitch_responses": ["campaign_name", "campaign_id", "response"],
    "campaign_name_catalog": ["src_file"],
    "campaign_read_latency": ["campaign_id"],
    "conform_order_lines": ["src_file", "src_line"],
    "phone_cleaning_audit": ["feed", "raw_value"],
    "order_line_quality": ["feed", "src_file"],
    "repeated_deliveries": ["feed", "src_file"],
    "unmatched_shop_ids": ["feed", "shop_id"],
    "shop_name_variants": ["shop_id", "source", "name"],
    "order_feed_overlap": ["order_id"],
    "order_line_conflicts": ["pos_order_id"],
    "wa_message_counts": ["message"],
    "value_counts_report": ["dimension", "value"],
    "load_profile": ["metric"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_are_unique(spark, data_dir, scale, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/{scale}")
    dup = df.groupBy(*KEYS[name]).count().where(F.col("count") > 1)
    assert dup.isEmpty(), dup.limit(3).collect()


@pytest.mark.parametrize("name", ["fact_orders", "agg_platform_daily", "agg_customer_behavior", "fact_funnel",
                                  "agg_campaign_performance", "campaign_converters", "dim_customers"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        df = getattr(jobs, name)(spark, root)
        results.append(sorted(map(tuple, df.collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
