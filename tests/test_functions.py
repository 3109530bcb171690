"""Scalar cleaning rules on small hand-made values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermesh import functions as om


def one(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_clean_phone(spark):
    values = ["+91 98000 00001", "919800000001.0", "09800000001", "919123456789", "9123456789",
              "98000.00001", "12345", None, " 9800000001 ", "+91-9800000001", "9.8e9", " 9800000001\t"]
    assert one(spark, om.clean_phone, values) == [
        "9800000001", "9800000001", "9800000001", "9123456789", None, None, None, None,
        "9800000001", "9800000001", "9800000000", "9800000001"]


def test_clean_phone_protected(spark):
    values = ["9123456789", " 9123456789 ", "919123456789", "12345"]
    assert one(spark, lambda c: om.clean_phone(c, protect_ten_digits=True), values) == [
        "9123456789", "9123456789", "9123456789", None]


def test_number_rule(spark):
    values = ["12.5", " 7 ", "1,200", "12d", "abc", "NaN", "5%", "", None, "-3", "+2.5e2", "-", "1e3"]
    assert one(spark, om.parse_number, values) == [12.5, 7.0, None, None, None, None, None, None, None,
                                                   -3.0, 250.0, None, 1000.0]


def test_whole_number_text(spark):
    values = ["560034", "560034.0", "0", "NA", None, "560034.5"]
    assert one(spark, om.whole_number_text, values) == ["560034", "560034", "0", None, None, None]
    assert one(spark, lambda c: om.whole_number_text(c, zero_is_null=True), values) == [
        "560034", "560034", None, None, None, None]


def test_time_rule(spark):
    values = [
        "2026-03-01 12:00:00", "2026-03-01T12:00", "2026-03-01 12:00:00.5", "2026-03-01",
        "03/04/2026 10:30", "03/04/2026 10:30 PM", "03/04/2026 12:05 AM", "25/12/2025 09:00",
        "2026-02-30 10:00:00", "bad", "", None, "0000-00-00 00:00:00", " 2026-03-01 12:00:00 ",
        "13/13/2026", "12/31/2025 11:59:59 pm", "2026-03-01 12:00:00.1234567",
    ]
    assert one(spark, om.parse_time, values) == [
        dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 1, 12, 0, 0, 500000),
        dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 4, 10, 30), dt.datetime(2026, 3, 4, 22, 30),
        dt.datetime(2026, 3, 4, 0, 5), dt.datetime(2025, 12, 25, 9), None, None, None, None, None,
        dt.datetime(2026, 3, 1, 12), None, dt.datetime(2025, 12, 31, 23, 59, 59), None,
    ]


def test_comma_micros_and_utc(spark):
    assert one(spark, om.parse_time_commas, ["2026-02-26 01:33:19,979185"]) == [
        dt.datetime(2026, 2, 26, 1, 33, 19, 979185)]
    values = ["2026-03-01T02:00:00+05:30", "2026-03-01T02:00:00Z", "2026-03-01 02:00:00",
              "2026-03-01T02:00:00.250+05:30", "bad", "2026-03-01", "2026-03-01T02:00:00-0100"]
    assert one(spark, om.parse_instant_utc, values) == [
        dt.datetime(2026, 2, 28, 20, 30), dt.datetime(2026, 3, 1, 2), dt.datetime(2026, 3, 1, 2),
        dt.datetime(2026, 2, 28, 20, 30, 0, 250000), None, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 3)]


def test_platform_status_shop(spark):
    assert one(spark, om.platform, ["GFFW1", "GF1", "swyo1", None, "SWWA9", " SWYO1", "SWYO2"]) == [
        "gf_whatsapp", "unknown", "unknown", "unknown", "swayo_whatsapp", "unknown", "swayo_app"]
    assert one(spark, om.order_status, [" Canceled ", "in progress", " on Hold ", None, "COMPLETED", "RTO"]) == [
        "Cancelled", "In-Progress", "on Hold", "Unknown", "Completed", "RTO"]
    df = spark.createDataFrame(
        [("{'shop_id': 'S2'}", "S1"), ('{"shop_id": "S2"}', " S1 "), (None, "S1"), ("2025-01-01", None)],
        "o string, p string")
    assert [r[0] for r in df.select(om.line_shop_id("o", "p")).collect()] == ["S2", "S1", "S1", None]


def test_pincode_and_text(spark):
    values = ["12 Lake Rd, Karnataka 560100, India", "Flat 123456, 560100", "5601001", None,
              "A560100 x", "pin_560100", "near 560100"]
    assert one(spark, om.address_pincode, values) == ["560100", "123456", None, None, None, None, "560100"]
    assert one(spark, om.strip, ["　 a b \t\n", None, "x "]) == ["a b", None, "x"]
    assert one(spark, om.null_tokens, ["NA", " NaN ", "nan", "", "x", None]) == [None, " NaN ", None, None, "x", None]


def test_campaign_name(spark):
    values = ["spring__sale_xlsx_-_report.csv", "spring_sale_report.CSV", "spring_sale_-_report.csv",
              "cricket_night_000004__xlsx_-_report.csv", "_odd__name_.csv"]
    assert one(spark, om.campaign_name, values) == [
        "spring_sale", "spring_sale", "spring_sale", "cricket_night_000004", "odd_name"]
    assert one(spark, om.workbook_campaign_name, ["cmp_spring_sale.xlsx"]) == ["spring_sale"]


def test_rates_round_half_even(spark):
    df = spark.createDataFrame([(1, 16), (2, 3), (0, 0), (1, 0)], "n long, d long")
    rows = df.select(om.pct_or_null("n", "d", 1), om.pct_or_zero("n", "d", 1),
                     om.pct_of_at_least_one("n", "d", 1)).collect()
    assert [tuple(r) for r in rows] == [(6.2, 6.2, 6.2), (66.7, 66.7, 66.7), (None, 0.0, 0.0), (None, 0.0, 100.0)]


@pytest.mark.parametrize("n,label", [(1, "One-time"), (2, "Repeat"), (4, "Repeat"), (5, "Loyal"), (9, "Loyal"), (10, "VIP")])
def test_segment(spark, n, label):
    assert one(spark, om.customer_segment, [n], "long") == [label]
