"""Types and rounding of the older warehouse runs, on the small hand-made delivery."""

import pytest

from ordermesh.plans import legacy
from ordermesh.sources.feeds import Feeds
from tests import golden


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder = golden.write_golden(spark, str(tmp_path_factory.mktemp("delivery")))
    golden.feed(spark, "shop_master", [{"shop_id": "S1", "restaurant_name": "Dosa Hut", "src_line": 1}]) \
        .write.parquet(f"{folder}/shop_master.parquet")
    return Feeds(spark, folder)


def check_orders(tables):
    kinds = dict(tables["fact_orders"].dtypes)
    assert kinds["is_cancelled"] == kinds["has_coupon"] == "boolean"
    flags = {r.order_id: (r.is_cancelled, r.has_coupon) for r in tables["fact_orders"].collect()}
    # These runs keep the spelling "Canceled" as a status of its own, which is not the cancelled one.
    assert flags["GFFW1"] == flags["GFFW2"] == (False, False) and flags["SWYO1"] == (False, True)
    means = {r.customer_contact: r.avg_order_value for r in tables["agg_customer_behavior"].collect()}
    assert means["9800000001"] == (200 + 300) / 2


def test_nine_table_run(feeds):
    check_orders(legacy.v3_tables(feeds))


def test_intermediate_run(feeds):
    tables = legacy.v5_tables(feeds, feeds.campaign_reports)
    check_orders(tables)
    assert dict(tables["fact_campaigns"].dtypes)["scheduled_date"] == "date"
    assert {str(r.scheduled_date) for r in tables["fact_campaigns"].collect()} == {"2026-03-01"}


def test_means_keep_all_places(spark):
    from ordermesh.plans.marts import agg_customer_behavior

    orders = spark.createDataFrame(
        [("1", "9800000001", v, 0.0, None, "x", 0, 0) for v in (1.0, 1.0, 2.0)],
        "order_id string, customer_contact string, order_value double, discount double, order_date date, platform string, "
        "is_cancelled int, has_coupon int")
    assert agg_customer_behavior(orders, mean_places=None).first().avg_order_value == 4 / 3
    assert agg_customer_behavior(orders).first().avg_order_value == 1.33
