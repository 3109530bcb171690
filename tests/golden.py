"""A small hand-made delivery (all values invented for the tests) with hand-derived results."""

from pyspark.sql import SparkSession

from ordermesh.sources.feeds import FEED_COLUMNS, feed_schema


def feed(spark: SparkSession, name: str, rows: list[dict]):
    schema = feed_schema(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def lines(name: str, file: str, header: list[str], values: list[tuple]) -> list[dict]:
    out = []
    for i, v in enumerate(values, start=1):
        row = dict(zip(header, v))
        row.update(src_file=file, src_line=i)
        out.append(row)
    assert set(header) <= set(FEED_COLUMNS[name])
    return out


WA_HEADER = ["pos_order_id", "created", "total_order_value", "ondc_status", "discount", "customer_contact",
             "customer_name", "provider_id", "onboarded_date", "seller_name", "item_name"]
WA_ROWS = [
    ("GFFW1", "2026-03-01 12:00:00", "200", "completed", "20", "+91 98000 00001", "Ana", "S1", None, " Dosa Hut ", "Dosa"),
    ("GFFW1", "2026-03-01 12:00:00", "999", "completed", "20", "+91 98000 00001", "Ana", "S1", None, "Dosa Hut 2", "Tea"),
    ("GFFW2", "2026-03-01 13:00:00", "100", " Canceled ", None, "919800000002", "Bo", "S1", "{'shop_id': 'S2'}", "Dosa Hut", "none"),
    ("SWWA1", "bad", "abc", None, "5", "12345", "Cy", "S1", None, "Dosa Hut", "Idli"),
]
APP_HEADER = ["order_id", "created", "amount_paid_by_customer", "order_status", "coupon_value", "customer_contact",
              "customer_name", "shop_id", "restaurant_name", "item_names"]
APP_ROWS = [
    ("GFFW1", "2026-03-02 09:00:00", "50", "completed", "0", "9800000001", "Ana K", "S2", "Roll Stop", "Ghost"),
    ("SWYO1", "2026-03-02 10:00:00", "300", "in progress", "30", "9800000001", "Ana R", "S2", "Roll Stop", "Roll, Lassi,"),
]
FUNNEL_HEADER = ["action", "event_ts", "customer_number", "shop_id"]
FUNNEL_ROWS = [
    ("PDP", "2026-03-01 10:00:00", None, "S1"),
    ("PDP", "2026-03-01 10:00:01", None, "shop_id"),
    ("PLP", "2026-03-01 10:01:00,500000", "9800000001", None),
    ("PDP", "2026-03-01 10:02:00", None, None),
    ("VIEW_CART", "2026-03-01 10:03:00", "9800000001", "S1"),
    ("VIEW_CART", "2026-03-01 10:04:00", "9800000001", "S1"),
    ("CHECKOUT", "2026-03-01 10:05:00", "9800000001", "S1"),
    ("ORDER", "2026-03-01 10:06:00", "9800000001", "S1"),
    ("order", "bad", "9800000001", "S1"),
]
CAMPAIGN_HEADER = ["campaign_id", "mobile_number", "scheduled_date", "scheduled_time", "sent", "delivered", "read"]
CAMPAIGN_ROWS = [
    ("C1", "9800000001", "2018-07-03", "09:00:00", "2026-03-01 09:00:00", "2026-03-01 09:01:00", "2026-03-01 10:00:00"),
    ("C1", "9800000002", "2026-03-01", "09:00:00", "2026-03-01 09:00:00", "2026-03-01 09:01:00", "2026-03-01 10:00:00"),
    ("C1", "9800000003", "2026-03-01", "09:00:00", "2026-03-01 09:00:00", "2026-03-01 09:01:00", "2026-03-01 10:00:00"),
    ("C1", "12345", "2026-03-01", "09:00:00", "2026-03-01 09:00:00", None, None),
    ("C1", "9800000005", "2026-03-01", "09:00:00", None, None, None),
]
WA_FUNNEL_HEADER = ["timestamp_text", "action", "campaign_id", "customer_number", "shop_id", "shop_name"]
WA_FUNNEL_ROWS = [
    ("2026-03-01T15:30:00+05:30", "ORDER", "OTHER", "919800000001.0", "S1", "Ignored"),
    ("2026-03-02T15:30:00+05:30", "ORDER", "C1", "919800000002.0", "S9", " New Shop "),
    ("2026-03-01T11:00:00+05:30", "ORDER", "C1", "919800000003.0", "S1", "Ignored"),
    ("2026-03-02T15:30:01+05:30", "ORDER", "C1", "919800000003.0", "S1", "Ignored"),
]


def golden_feeds(spark: SparkSession) -> dict:
    return {
        "wa_order_lines": feed(spark, "wa_order_lines", lines("wa_order_lines", "data_1.csv", WA_HEADER, WA_ROWS)),
        "app_orders": feed(spark, "app_orders", lines("app_orders", "response_1.csv", APP_HEADER, APP_ROWS)),
        "app_funnel_events": feed(spark, "app_funnel_events",
                                  lines("app_funnel_events", "funnelanalysis_x_a.csv", FUNNEL_HEADER, FUNNEL_ROWS)),
        "campaign_reports": feed(spark, "campaign_reports",
                                 lines("campaign_reports", "promo_-_report.csv", CAMPAIGN_HEADER, CAMPAIGN_ROWS)),
        "wa_funnel_events": feed(spark, "wa_funnel_events",
                                 lines("wa_funnel_events", "datewise_funnelanalysis_wa_1.csv", WA_FUNNEL_HEADER,
                                       WA_FUNNEL_ROWS)),
    }


def write_golden(spark: SparkSession, folder: str) -> str:
    for name, df in golden_feeds(spark).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
