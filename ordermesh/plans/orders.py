"""Order facts and the customer dimension.

Both order feeds are first projected to one raw layout and deduplicated on raw text (one
row per order id, order lines winning, then file order), and only the kept rows are cleaned:
an order-line export repeats order fields on every item line, so cleaning after the
deduplication does a fraction of the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.config import V6, Options
from ordermesh.functions import (
    address_pincode, clean_phone, line_shop_id, order_status, parse_number, parse_time, platform,
    strip, whole_number_text,
)
from ordermesh.functions.text import nullif_text
from ordermesh.operators.dedup import keep_first, keep_last
from ordermesh.operators.joins import anti_join_null_safe, lookup
from ordermesh.sources.feeds import distinct_lines

FACT_ORDERS_COLUMNS = [
    "order_id", "created_at", "order_date", "order_value", "discount", "coupon_value",
    "order_status", "customer_name", "customer_contact", "channel", "shop_id",
    "restaurant_name", "platform", "net_revenue", "is_cancelled", "has_coupon",
]
FACT_ORDER_ITEMS_COLUMNS = ["order_id", "product_name", "platform"]
FACT_ORDER_GEO_COLUMNS = [
    "order_id", "platform", "restaurant_name", "restaurant_pincode", "customer_contact",
    "customer_pincode", "delivery_address", "delivery_distance", "order_date",
]
DIM_CUSTOMERS_COLUMNS = ["customer_contact", "customer_name", "platform"]

_RAW = [
    "order_id", "created", "value_raw", "discount_raw", "coupon_raw", "status_raw",
    "customer_name", "contact_raw", "channel", "shop_id", "distance_raw", "logistics_provider",
    "logistics_price_raw", "gf_price_raw", "cancelled_by", "pincode_raw", "feed",
    "src_file", "src_line",
]


def _raw_wa(wa_order_lines: DataFrame) -> DataFrame:
    return wa_order_lines.select(
        F.col("pos_order_id").alias("order_id"), "created",
        F.col("total_order_value").alias("value_raw"), F.col("discount").alias("discount_raw"),
        F.lit(None).cast("string").alias("coupon_raw"), F.col("ondc_status").alias("status_raw"),
        "customer_name", F.col("customer_contact").alias("contact_raw"),
        F.col("buyer_np_name").alias("channel"),
        line_shop_id("onboarded_date", "provider_id").alias("shop_id"),
        F.col("delivery_distance").alias("distance_raw"),
        F.col("logistic_provider_name").alias("logistics_provider"),
        F.col("logistic_provider_price").alias("logistics_price_raw"),
        F.col("gf_price").alias("gf_price_raw"), "cancelled_by",
        F.col("delivery_pincode").alias("pincode_raw"), F.lit(0).alias("feed"),
        "src_file", "src_line",
    )


def _raw_app(app_orders: DataFrame) -> DataFrame:
    return app_orders.select(
        "order_id", "created", F.col("amount_paid_by_customer").alias("value_raw"),
        F.col("coupon_value").alias("discount_raw"), F.col("coupon_value").alias("coupon_raw"),
        F.col("order_status").alias("status_raw"), "customer_name",
        F.col("customer_contact").alias("contact_raw"), F.lit("app").alias("channel"),
        "shop_id", F.col("delivery_distance").alias("distance_raw"),
        F.lit(None).cast("string").alias("logistics_provider"),
        F.lit(None).cast("string").alias("logistics_price_raw"),
        F.lit(None).cast("string").alias("gf_price_raw"),
        F.lit(None).cast("string").alias("cancelled_by"),
        F.col("delivery_pincode").alias("pincode_raw"), F.lit(1).alias("feed"),
        "src_file", "src_line",
    )


def order_base(wa_order_lines: DataFrame, app_orders: DataFrame, shop_map: DataFrame,
               options: Options = V6) -> DataFrame:
    """One cleaned row per order id with every order-level field any order table needs.

    ``feed`` is 0 for an order kept from the order-line feed, 1 for one from the app feed.
    Null order ids are one order. Rows with unparseable dates or values stay.
    """
    raw = _raw_wa(wa_order_lines).unionByName(_raw_app(app_orders))
    first = keep_first(raw, ["order_id"], ["feed", "src_file", "src_line"], columns=_RAW)
    value = parse_number("value_raw")
    discount = F.coalesce(parse_number("discount_raw"), F.lit(0.0))
    coupon = parse_number("coupon_raw")
    status = order_status("status_raw", options.status_map)
    created_at = parse_time("created")
    parsed = first.select(
        "order_id",
        created_at.alias("created_at"),
        value.alias("order_value"),
        discount.alias("discount"),
        coupon.alias("coupon_value"),
        status.alias("order_status"),
        "customer_name",
        clean_phone("contact_raw", options.protect_ten_digits).alias("customer_contact"),
        "channel", "shop_id",
        platform("order_id", options.platform_prefixes).alias("platform"),
        parse_number("distance_raw").alias("delivery_distance"),
        "logistics_provider",
        parse_number("logistics_price_raw").alias("logistics_price"),
        parse_number("gf_price_raw").alias("gf_price"),
        "cancelled_by", "pincode_raw", "feed",
    )
    # Derived columns read the parsed ones, so each parse is written (and compiled) once.
    cleaned = parsed.select(
        "order_id", "created_at", F.to_date("created_at").alias("order_date"), "order_value", "discount",
        "coupon_value", "order_status", "customer_name", "customer_contact", "channel", "shop_id", "platform",
        (F.col("order_value") - F.col("discount")).alias("net_revenue"),
        F.when(F.col("order_status") == "Cancelled", 1).otherwise(0).alias("is_cancelled"),
        F.when(F.coalesce(F.col("coupon_value"), F.lit(0.0)) > 0, 1).otherwise(0).alias("has_coupon"),
        "delivery_distance", "logistics_provider", "logistics_price", "gf_price", "cancelled_by", "pincode_raw",
        "feed",
    )
    return lookup(cleaned, shop_map, "shop_id", "shop_id",
                  {"restaurant_name": "restaurant_name", "seller_pincode": "seller_pincode"})


def fact_orders(base: DataFrame) -> DataFrame:
    return base.select(*FACT_ORDERS_COLUMNS)


def fact_order_geo(base: DataFrame) -> DataFrame:
    """Per order: restaurant and customer pincodes, raw delivery address and distance.

    An order line's delivery_pincode holds the whole address, mined for its first
    standalone six-digit run; an app order's holds a number where 0 means missing.
    """
    from_lines = F.col("feed") == 0
    return base.select(
        "order_id", "platform", "restaurant_name",
        whole_number_text("seller_pincode").alias("restaurant_pincode"),
        "customer_contact",
        F.when(from_lines, address_pincode("pincode_raw"))
        .otherwise(whole_number_text("pincode_raw", zero_is_null=True)).alias("customer_pincode"),
        F.when(from_lines, nullif_text(strip("pincode_raw"), "nan")).alias("delivery_address"),
        "delivery_distance", "order_date",
    )


def fact_order_items(wa_order_lines: DataFrame, app_orders: DataFrame, options: Options = V6) -> DataFrame:
    """Every order-line item, plus split item lists of app orders absent from the order lines."""
    wa = distinct_lines(wa_order_lines).select(
        F.col("pos_order_id").alias("order_id"), F.col("item_name").alias("product_name")
    )
    app = anti_join_null_safe(distinct_lines(app_orders), wa_order_lines, "order_id", "pos_order_id")
    app_items = app.select("order_id", F.explode(F.split(F.col("item_names"), ",")).alias("piece")) \
        .select("order_id", strip("piece").alias("product_name"))
    items = wa.unionByName(app_items)
    placeholder = F.lower(strip("product_name")).isin("", "nan", "none")
    return items.where(F.col("product_name").isNotNull() & ~placeholder).select(
        "order_id", "product_name", platform("order_id", options.platform_prefixes).alias("platform")
    )


def customer_rows(wa_order_lines: DataFrame, app_orders: DataFrame, options: Options = V6) -> DataFrame:
    wa = wa_order_lines.select(
        "customer_contact", "customer_name",
        platform("pos_order_id", options.platform_prefixes).alias("platform"),
        F.lit(0).alias("feed"), "src_file", "src_line",
    )
    app = app_orders.select(
        "customer_contact", "customer_name", F.lit("swayo_app").alias("platform"),
        F.lit(1).alias("feed"), "src_file", "src_line",
    )
    return wa.unionByName(app)


def customers_positioned(wa_order_lines: DataFrame, app_orders: DataFrame, options: Options = V6,
                         stored: DataFrame | None = None) -> DataFrame:
    """The winning row per clean phone with its position (feed, src_file, src_line).

    As with the shop lookup, stored winners merge with new lines: the last row of (stored
    winners + new lines) is the last row over all lines.
    """
    rows = customer_rows(wa_order_lines, app_orders, options).withColumn(
        "customer_contact", clean_phone("customer_contact", options.protect_ten_digits)
    ).where(F.col("customer_contact").isNotNull())
    if stored is not None:
        rows = rows.unionByName(stored.select(*rows.columns))
    return keep_last(rows, ["customer_contact"], ["feed", "src_file", "src_line"],
                     columns=["feed", "src_file", "src_line", "customer_name", "platform"])


def dim_customers(wa_order_lines: DataFrame, app_orders: DataFrame, options: Options = V6) -> DataFrame:
    """One row per clean phone: the last row in feed-then-file order, so app rows win."""
    return customers_positioned(wa_order_lines, app_orders, options).select(*DIM_CUSTOMERS_COLUMNS)


# Reference SQL (DuckDB, feed tables as views) stating what the order tables hold; the tests
# compare the Spark plans above with it.
def _order_ctes() -> str:
    from ordermesh.plans import sql_rules as r

    return f"""
shop_map AS (
  SELECT shop_id, restaurant_name, city, seller_pincode FROM (
    SELECT {r.strip('provider_id')} AS shop_id, {r.strip('seller_name')} AS restaurant_name,
           seller_city AS city, seller_pincode, 0 AS from_app, src_file, src_line FROM wa_order_lines
    UNION ALL
    SELECT {r.strip('shop_id')}, {r.strip('restaurant_name')}, NULL, NULL, 1, src_file, src_line FROM app_orders
  ) WHERE shop_id IS NOT NULL AND restaurant_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY from_app, src_file, src_line) = 1
),
raw_orders AS (
  SELECT pos_order_id AS order_id, created, total_order_value AS value_raw, discount AS discount_raw,
         CAST(NULL AS VARCHAR) AS coupon_raw, ondc_status AS status_raw, customer_name,
         customer_contact AS contact_raw, buyer_np_name AS channel,
         {r.line_shop('onboarded_date', 'provider_id')} AS shop_id, 0 AS feed, src_file, src_line,
         delivery_distance AS distance_raw, logistic_provider_name AS logistics_provider,
         logistic_provider_price AS logistics_price_raw, gf_price AS gf_price_raw, cancelled_by,
         delivery_pincode AS pincode_raw
  FROM wa_order_lines
  UNION ALL
  SELECT order_id, created, amount_paid_by_customer, coupon_value, coupon_value, order_status, customer_name,
         customer_contact, 'app', shop_id, 1, src_file, src_line, delivery_distance, NULL, NULL, NULL, NULL,
         delivery_pincode FROM app_orders
),
first_orders AS (
  SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed, src_file, src_line) = 1
),
clean_orders AS (
  SELECT order_id, {r.time('created')} AS created_at, {r.number('value_raw')} AS order_value,
         coalesce({r.number('discount_raw')}, 0.0) AS discount, {r.number('coupon_raw')} AS coupon_value,
         {r.status('status_raw')} AS order_status, customer_name, {r.phone('contact_raw')} AS customer_contact,
         channel, shop_id, {r.platform('order_id')} AS platform, feed, {r.number('distance_raw')} AS delivery_distance,
         logistics_provider, {r.number('logistics_price_raw')} AS logistics_price,
         {r.number('gf_price_raw')} AS gf_price, cancelled_by, pincode_raw
  FROM first_orders
),
order_base AS (
  SELECT c.*, CAST(c.created_at AS DATE) AS order_date, m.restaurant_name, m.seller_pincode,
         CASE WHEN c.order_status = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled
  FROM clean_orders c LEFT JOIN shop_map m ON c.shop_id = m.shop_id
),
fact_orders AS (
  SELECT c.order_id, c.created_at, CAST(c.created_at AS DATE) AS order_date, c.order_value, c.discount,
         c.coupon_value, c.order_status, c.customer_name, c.customer_contact, c.channel, c.shop_id,
         m.restaurant_name, c.platform, c.order_value - c.discount AS net_revenue,
         CASE WHEN c.order_status = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled,
         CASE WHEN coalesce(c.coupon_value, 0) > 0 THEN 1 ELSE 0 END AS has_coupon
  FROM clean_orders c LEFT JOIN shop_map m ON c.shop_id = m.shop_id
)"""


def _dim_customers_sql(protect: bool) -> str:
    from ordermesh.plans import sql_rules as r

    def clean(x):
        if not protect:
            return r.phone(x)
        return f"(CASE WHEN regexp_full_match({r.strip(x)}, '[0-9]{{10}}') THEN {r.strip(x)} ELSE {r.phone(x)} END)"

    return f"""
SELECT customer_contact, customer_name, platform FROM (
  SELECT {clean('customer_contact')} AS customer_contact, customer_name, {r.platform('pos_order_id')} AS platform,
         0 AS feed, src_file, src_line FROM wa_order_lines
  UNION ALL
  SELECT {clean('customer_contact')}, customer_name, 'swayo_app', 1, src_file, src_line FROM app_orders
) WHERE customer_contact IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_contact ORDER BY feed DESC, src_file DESC, src_line DESC) = 1"""


def _items_sql() -> str:
    from ordermesh.plans import sql_rules as r

    return f"""
WITH wa AS (SELECT DISTINCT src_file, src_line, pos_order_id, item_name FROM wa_order_lines),
app AS (
  SELECT DISTINCT src_file, src_line, order_id, item_names FROM app_orders a
  WHERE NOT EXISTS (SELECT 1 FROM wa_order_lines w WHERE w.pos_order_id IS NOT DISTINCT FROM a.order_id)
),
items AS (
  SELECT pos_order_id AS order_id, item_name AS product_name FROM wa
  UNION ALL
  SELECT order_id, {r.strip('piece')} FROM (SELECT order_id, unnest(string_split(item_names, ',')) AS piece FROM app)
)
SELECT order_id, product_name, {r.platform('order_id')} AS platform FROM items
WHERE product_name IS NOT NULL AND lower({r.strip('product_name')}) NOT IN ('', 'nan', 'none')"""


RESTAURANT_MAP_SQL = "WITH " + _order_ctes() + "\nSELECT * FROM shop_map"
FACT_ORDERS_SQL = "WITH " + _order_ctes() + "\nSELECT * FROM fact_orders"
DIM_CUSTOMERS_SQL = _dim_customers_sql(False)
DIM_CUSTOMERS_PROTECTED_SQL = _dim_customers_sql(True)
FACT_ORDER_ITEMS_SQL = _items_sql()
