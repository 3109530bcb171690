"""Customer and campaign reports on small rows invented for the tests, with results worked out by hand."""

import datetime as dt

from ordermesh.plans import customers


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-{text}")


def test_orders_go_to_the_last_campaign_read_within_a_day(spark):
    reads = spark.createDataFrame(
        [("C2", "1", at("03-01 10:00:00"), 1), ("C1", "1", at("03-01 10:00:00"), 1), ("C3", "1", at("03-01 08:00:00"), 1),
         ("C4", "2", None, 0), (None, "1", at("03-01 11:00:00"), 1)],
        "campaign_id string, mobile_number string, read_at timestamp_ntz, is_read int")
    orders = spark.createDataFrame(
        [("1", at("03-02 10:00:00"), 0, 10.0, 9.0), ("1", at("03-02 10:00:01"), 0, 5.0, 5.0), ("1", at("03-01 09:00:00"), 1, None, None),
         (None, at("03-01 10:00:00"), 0, 7.0, 7.0), ("1", None, 0, 7.0, 7.0)],
        "customer_contact string, created_at timestamp_ntz, is_cancelled int, order_value double, net_revenue double")
    got = {r.campaign_id: tuple(r)[1:] for r in customers.campaign_revenue(reads, orders).collect()}
    assert got == {"C1": (1, 1, 1, 0, 10.0, 9.0, 10.0), "C2": (1, 0, 0, 0, 0.0, 0.0, 0.0),
                   "C3": (1, 1, 1, 1, 0.0, 0.0, 0.0), "C4": (0, 0, 0, 0, 0.0, 0.0, None)}


def test_carts_count_as_left_only_without_an_order_within_a_day(spark):
    kind = "funnel_source string, customer_contact string, timestamp timestamp_ntz, action string, shop_id string"
    app = spark.createDataFrame(
        [("app", "1", at("03-01 10:00:00"), "VIEW_CART", "S1"), ("app", "1", at("03-02 10:00:00"), "ORDER", "S9"),
         ("app", "2", at("03-01 09:59:59"), "VIEW_CART", " S2 "), ("app", "2", at("03-01 09:59:59"), "CHECKOUT", "S1"),
         ("app", "2", at("03-01 09:59:59"), "CHECKOUT", "S1"), ("app", "2", at("03-02 10:00:00"), "ORDER", "S1"),
         ("app", None, at("03-01 10:00:00"), "CHECKOUT", "S1")], kind)
    whatsapp = spark.createDataFrame([("whatsapp", "1", at("03-01 10:00:00"), "CHECKOUT", None)], kind)
    got = sorted(map(tuple, customers.abandoned_carts(app, whatsapp).collect()))
    assert got == [("app", "2", 3, at("03-01 09:59:59"), "CHECKOUT", ["S1", "S2"]),
                   ("whatsapp", "1", 1, at("03-01 10:00:00"), "CHECKOUT", [])]


def test_dish_pairs_count_each_order_once(spark):
    items = spark.createDataFrame(
        [("1", "Tea"), ("1", " Tea"), ("1", "Dosa"), ("2", "Dosa"), ("2", "Tea"), ("3", "Tea"), ("4", None), (None, "Roll"), (None, "Tea")],
        "order_id string, product_name string")
    assert list(map(tuple, customers.dish_pairs(items).collect())) == [("Dosa", "Tea", 2, 2, 3, 2 * 4 / (2 * 3))]
    assert customers.dish_pairs(items.limit(0)).count() == 0
