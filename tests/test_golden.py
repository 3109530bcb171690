"""The hand-made delivery through every order, funnel and campaign table."""

import datetime as dt

import pytest

from ordermesh import jobs
from tests.golden import write_golden


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_dimensions(spark, root):
    shops = by(jobs.dim_restaurants(spark, root), "shop_id")
    assert {k: v["restaurant_name"] for k, v in shops.items()} == {"S1": "Dosa Hut", "S2": "Roll Stop"}
    assert shops["S1"]["seller_name"] == "Dosa Hut"
    cust = {r.customer_contact: (r.customer_name, r.platform) for r in jobs.dim_customers(spark, root).collect()}
    assert cust == {"9800000001": ("Ana R", "swayo_app"), "9800000002": ("Bo", "gf_whatsapp")}


def test_fact_orders(spark, root):
    orders = by(jobs.fact_orders(spark, root), "order_id")
    assert set(orders) == {"GFFW1", "GFFW2", "SWWA1", "SWYO1"}
    assert orders["GFFW1"]["order_value"] == 200.0 and orders["GFFW1"]["net_revenue"] == 180.0
    assert orders["GFFW2"]["order_status"] == "Cancelled" and orders["GFFW2"]["is_cancelled"] == 1
    assert orders["GFFW2"]["shop_id"] == "S2" and orders["GFFW2"]["restaurant_name"] == "Roll Stop"
    assert orders["SWWA1"]["created_at"] is None and orders["SWWA1"]["order_value"] is None
    assert orders["SWWA1"]["customer_contact"] is None and orders["SWWA1"]["order_status"] == "Unknown"
    assert orders["SWYO1"]["has_coupon"] == 1 and orders["SWYO1"]["channel"] == "app"
    assert orders["SWYO1"]["order_status"] == "In-Progress"


def test_items_and_daily(spark, root):
    items = sorted((r.order_id, r.product_name) for r in jobs.fact_order_items(spark, root).collect())
    assert items == [("GFFW1", "Dosa"), ("GFFW1", "Tea"), ("SWWA1", "Idli"), ("SWYO1", "Lassi"), ("SWYO1", "Roll")]
    daily = {r.platform: r.asDict() for r in jobs.agg_platform_daily(spark, root).collect()}
    gf = daily["gf_whatsapp"]
    assert (gf["gmv"], gf["net_revenue"], gf["order_count"], gf["avg_order_value"], gf["discount_given"],
            gf["coupon_orders"], gf["cancelled_count"], gf["cancellation_rate"]) == (300, 280, 2, 150, 20, 0, 1, 50)
    sw = daily["swayo_whatsapp"]
    assert sw["order_date"] is None and sw["gmv"] == 0 and sw["avg_order_value"] is None and sw["discount_given"] == 5
    app = daily["swayo_app"]
    assert (app["gmv"], app["net_revenue"], app["coupon_orders"]) == (300, 270, 1)
    beh = by(jobs.agg_customer_behavior(spark, root), "customer_contact")
    assert beh["9800000001"]["total_orders"] == 2 and beh["9800000001"]["total_gmv"] == 500
    assert beh["9800000001"]["platforms_used"] == 2 and beh["9800000001"]["customer_segment"] == "Repeat"
    assert beh["9800000002"]["cancellation_rate"] == 100 and beh["9800000002"]["customer_segment"] == "One-time"


def test_funnel(spark, root):
    fact = jobs.fact_funnel(spark, root).collect()
    assert sorted(r.row_id for r in fact) == list(range(7))
    audit = jobs.app_funnel_reject_audit(spark, root).first()
    assert (audit.bad_ts, audit.garbage_pdp, audit.bad_action, audit.total_dropped) == (1, 1, 1, 2)
    conv = jobs.agg_funnel_conversion(spark, root).collect()
    assert len(conv) == 1
    c = conv[0]
    assert (c.shop_id, c.event_date) == ("S1", dt.date(2026, 3, 1))
    assert (c.pdp_views, c.plp_views, c.cart_views, c.checkouts, c.orders_placed) == (1, 0, 2, 1, 1)
    assert (c.plp_to_cart_rate, c.cart_to_checkout_rate, c.checkout_to_order_rate, c.overall_conversion_rate) == (
        None, 50.0, 100.0, None)


def test_campaigns(spark, root):
    fact = jobs.fact_campaigns(spark, root).collect()
    assert sorted(r.delivery_status for r in fact) == sorted(["Read", "Read", "Read", "Sent", "Failed"])
    assert {r.scheduled_date for r in fact} == {"2026-03-01"}
    wa = sorted(r.restaurant_name for r in jobs.fact_funnel_wa(spark, root).collect())
    assert wa == ["Dosa Hut", "Dosa Hut", "Dosa Hut", "New Shop"]
    perf = jobs.agg_campaign_performance(spark, root).collect()
    assert len(perf) == 1
    p = perf[0]
    assert (p.campaign_name, p.campaign_id, p.scheduled_date) == ("promo", "C1", "2026-03-01")
    assert (p.total_recipients, p.sent_count, p.delivered_count, p.read_count) == (4, 4, 3, 3)
    assert (p.sent_rate_pct, p.delivered_rate_pct, p.read_rate_pct) == (100.0, 75.0, 75.0)
    assert (p.orders_after_24h, p.conversion_rate_pct) == (2, 66.7)
    conv = sorted((r.mobile_number, r.qualifying_orders) for r in jobs.campaign_converters(spark, root).collect())
    assert conv == [("9800000001", 1), ("9800000002", 1)]
