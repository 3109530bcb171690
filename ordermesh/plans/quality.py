"""Data-quality audits and reconciliation reports over the raw feeds and built tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.functions import (
    clean_phone, line_shop_id, lower_strip, parse_number, parse_time, strip,
)
from ordermesh.config import APP_STAGES as APP_RANKS
from ordermesh.operators.dedup import keep_first
from ordermesh.operators.joins import union_by_name
from ordermesh.operators.measures import count_where
from ordermesh.sources.feeds import FEED_COLUMNS, LINE, distinct_lines, with_null_tokens

PHONE_COLUMNS = {
    "wa_order_lines": "customer_contact",
    "app_orders": "customer_contact",
    "app_funnel_events": "customer_number",
    "wa_funnel_events": "customer_number",
    "campaign_reports": "mobile_number",
}


def conform_order_lines(wa_order_lines: DataFrame) -> DataFrame:
    """Each distinct order line with exact null tokens turned into nulls, names unchanged."""
    text = list(FEED_COLUMNS["wa_order_lines"])
    return with_null_tokens(distinct_lines(wa_order_lines), text).select(*text, *LINE)


def phone_cleaning_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw phone of every feed with both cleaned forms and its row count."""
    parts = []
    for feed, col in PHONE_COLUMNS.items():
        if feed not in feeds:
            continue
        parts.append(feeds[feed].groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("lines"))
                     .withColumn("feed", F.lit(feed)))
    counts = union_by_name(parts)
    return counts.select(
        "feed", "raw_value",
        clean_phone("raw_value").alias("clean_phone"),
        clean_phone("raw_value", protect_ten_digits=True).alias("clean_phone_protected"),
        "lines",
    )


def order_line_quality(wa_order_lines: DataFrame, app_orders: DataFrame) -> DataFrame:
    """Per delivered order file: lines, repeated lines and lines failing each rule."""
    def audit(df: DataFrame, feed: str, id_col: str, value_col: str) -> DataFrame:
        rows = df.groupBy("src_file").agg(F.count(F.lit(1)).alias("_rows"))
        lines = distinct_lines(df).groupBy("src_file").agg(
            F.count(F.lit(1)).alias("lines"),
            count_where(F.col(id_col).isNull()).alias("null_order_id"),
            count_where(parse_time("created").isNull()).alias("bad_created"),
            count_where(parse_number(value_col).isNull()).alias("bad_value"),
            count_where(clean_phone("customer_contact").isNull()).alias("bad_phone"),
        )
        return lines.join(rows, "src_file").select(
            F.lit(feed).alias("feed"), "src_file", "lines",
            (F.col("_rows") - F.col("lines")).alias("repeated_lines"),
            "null_order_id", "bad_created", "bad_value", "bad_phone",
        )

    return audit(wa_order_lines, "wa", "pos_order_id", "total_order_value").unionByName(
        audit(app_orders, "app", "order_id", "amount_paid_by_customer"))


def repeated_deliveries(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per delivered file: distinct lines, rows, deliveries, and (app funnel) the export it prefixes."""
    parts = []
    for feed, df in feeds.items():
        per_line = df.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("_n"))
        per_file = per_line.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("_n").cast("long").alias("total_rows"),
            F.max("_n").cast("long").alias("deliveries"),
        ).withColumn("feed", F.lit(feed))
        if feed == "app_funnel_events":
            per_file = per_file.join(export_prefixes(df), "src_file", "left")
        else:
            per_file = per_file.withColumn("prefix_of", F.lit(None).cast("string"))
        parts.append(per_file.select("feed", "src_file", "lines", "total_rows", "deliveries", "prefix_of"))
    return union_by_name(parts)


def export_prefixes(events: DataFrame, block_size: int = 1 << 12) -> DataFrame:
    """For each export, a longer export whose first lines equal all of its lines, in order.

    Every line gets a positional fingerprint (two independent 64-bit hashes of its line
    number and content), and every line of every file the running sum of the fingerprints
    up to it, computed with per-block prefix sums so no task holds a whole file. Export A is
    a prefix of B exactly when B's running sum at A's last line equals A's total, so one join
    of the line table with a one-row-per-export table finds all prefix relations without
    comparing exports line by line.
    """
    content = [c for c in events.columns if c not in LINE]
    rows = events.select("src_file", "src_line", *content).dropDuplicates(list(LINE))
    # Hashes pass over nulls, so the places of the nulls are hashed as well.
    nulls = F.concat(F.lit(""), *(F.col(c).isNull().cast("string") for c in content))
    h1 = F.xxhash64("src_line", nulls, *content).cast("decimal(20,0)")
    h2 = F.hash("src_line", nulls, *content).cast("decimal(20,0)") * F.lit(4294967311).cast("decimal(20,0)") \
        + F.xxhash64(F.lit("salt"), "src_line", nulls, *content).cast("decimal(20,0)")
    blocked = rows.select("src_file", "src_line", h1.alias("_h1"), h2.alias("_h2"),
                          F.floor(F.col("src_line") / block_size).alias("_blk"))
    sums = blocked.groupBy("src_file", "_blk").agg(F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2"))
    before = Window.partitionBy("src_file").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("src_file", "_blk", F.coalesce(F.sum("_s1").over(before), F.lit(0)).alias("_o1"),
                          F.coalesce(F.sum("_s2").over(before), F.lit(0)).alias("_o2"))
    within = Window.partitionBy("src_file", "_blk").orderBy("src_line").rowsBetween(Window.unboundedPreceding, 0)
    running = blocked.join(offsets, ["src_file", "_blk"]).select(
        "src_file", "src_line",
        (F.col("_o1") + F.sum("_h1").over(within)).alias("_p1"),
        (F.col("_o2") + F.sum("_h2").over(within)).alias("_p2"))
    sizes = rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("_n"), F.max("src_line").alias("_top"))
    # Whole-export fingerprints, only for exports whose lines run 1..n without gaps.
    totals = running.join(sizes, "src_file").where(
        (F.col("src_line") == F.col("_n")) & (F.col("_top") == F.col("_n"))
    ).select(F.col("src_file").alias("_a"), F.col("_n").alias("_na"), F.col("_p1").alias("_f1"),
             F.col("_p2").alias("_f2"))
    longer = running.join(sizes.select("src_file", "_n"), "src_file")
    hits = longer.join(totals, (longer["src_line"] == totals["_na"]) & (longer["_p1"] == totals["_f1"])
                       & (longer["_p2"] == totals["_f2"]) & (longer["src_file"] != totals["_a"])
                       & (longer["_n"] > totals["_na"]))
    return hits.groupBy(F.col("_a").alias("src_file")).agg(F.min("src_file").alias("prefix_of"))


def unmatched_shop_ids(wa_order_lines: DataFrame, app_orders: DataFrame, wa_funnel_events: DataFrame,
                       shop_map: DataFrame) -> DataFrame:
    """Shop ids, as the lookup sees them, that miss it, and whether trimming would match."""
    wa = distinct_lines(wa_order_lines).select(F.lit("wa").alias("feed"),
                                               line_shop_id("onboarded_date", "provider_id").alias("shop_id"))
    app = distinct_lines(app_orders).select(F.lit("app").alias("feed"), "shop_id")
    fun = distinct_lines(wa_funnel_events).select(F.lit("wa_funnel").alias("feed"), "shop_id")
    used = wa.unionByName(app).unionByName(fun).where(F.col("shop_id").isNotNull())
    ids = shop_map.select(F.col("shop_id").alias("_id"))
    missing = used.join(ids, used["shop_id"] == ids["_id"], "left_anti")
    counts = missing.groupBy("feed", "shop_id").agg(F.count(F.lit(1)).alias("lines"))
    trimmed = counts.withColumn("_t", strip("shop_id"))
    return trimmed.join(ids.withColumn("_hit", F.lit(1)), trimmed["_t"] == ids["_id"], "left").select(
        "feed", "shop_id", "lines", F.coalesce(F.col("_hit"), F.lit(0)).alias("trimmed_match"))


def shop_name_variants(wa_order_lines: DataFrame, app_orders: DataFrame, wa_funnel_events: DataFrame,
                       shop_master: DataFrame) -> DataFrame:
    """Every trimmed name spelling seen per shop and source, with the lines carrying it."""
    def src(df, source, id_col, name_col, line_cols):
        return df.select(
            strip(id_col).alias("shop_id"), F.lit(source).alias("source"), strip(name_col).alias("name"),
            F.struct(*[F.col(c) for c in line_cols]).alias("_line"),
        )

    parts = [
        src(wa_order_lines, "wa_order_lines", "provider_id", "seller_name", LINE),
        src(app_orders, "app_orders", "shop_id", "restaurant_name", LINE),
        src(wa_funnel_events, "wa_funnel_events", "shop_id", "shop_name", LINE),
        src(shop_master, "shop_master", "shop_id", "restaurant_name", ["src_line"]),
    ]
    allp = union_by_name(parts).where(F.col("shop_id").isNotNull() & F.col("name").isNotNull())
    return allp.groupBy("shop_id", "source", "name").agg(F.countDistinct("_line").alias("lines"))


def order_feed_overlap(wa_order_lines: DataFrame, app_orders: DataFrame) -> DataFrame:
    """Order ids present in both order feeds with each feed's first value and time."""
    wa = keep_first(
        wa_order_lines.where(F.col("pos_order_id").isNotNull()).select(
            F.col("pos_order_id").alias("order_id"), "src_file", "src_line",
            F.col("total_order_value").alias("_v"), F.col("created").alias("_c")),
        ["order_id"], list(LINE))
    wa_n = distinct_lines(wa_order_lines).where(F.col("pos_order_id").isNotNull()) \
        .groupBy(F.col("pos_order_id").alias("order_id")).agg(F.count(F.lit(1)).alias("wa_lines"))
    app = keep_first(
        app_orders.where(F.col("order_id").isNotNull()).select(
            "order_id", "src_file", "src_line",
            F.col("amount_paid_by_customer").alias("_v"), F.col("created").alias("_c")),
        ["order_id"], list(LINE))
    app_n = distinct_lines(app_orders).where(F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("app_rows"))
    w = wa.join(wa_n, "order_id").select("order_id", "wa_lines", parse_number("_v").alias("wa_value"),
                                         parse_time("_c").alias("wa_created"))
    a = app.join(app_n, "order_id").select("order_id", "app_rows", parse_number("_v").alias("app_value"),
                                           parse_time("_c").alias("app_created"))
    return w.join(a, "order_id").select("order_id", "wa_lines", "app_rows", "wa_value", "app_value",
                                        "wa_created", "app_created")


def order_line_conflicts(wa_order_lines: DataFrame) -> DataFrame:
    """Orders whose distinct lines disagree on an order-level field, as given."""
    fields = {
        "value_variants": "total_order_value", "created_variants": "created",
        "status_variants": "ondc_status", "shop_variants": "provider_id", "seller_variants": "seller_name",
    }
    lines = distinct_lines(wa_order_lines).where(F.col("pos_order_id").isNotNull())
    first = F.min(F.struct("src_file", "src_line", "total_order_value")).getField("total_order_value")
    agg = lines.groupBy("pos_order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.countDistinct(F.struct(F.col(c))).alias(k) for k, c in fields.items()],
        first.alias("first_value"),
    )
    disagree = reduce(lambda x, y: x | y, [F.col(k) > 1 for k in fields])
    return agg.where(disagree)


def wa_message_counts(fact_wa: DataFrame) -> DataFrame:
    """Normalised WhatsApp message texts by rows, distinct customers and distinct shops."""
    msgs = fact_wa.where(F.col("wa_message").isNotNull()).withColumn("message", lower_strip("wa_message")) \
        .where(F.col("message") != "")
    return msgs.groupBy("message").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("customer_contact").alias("customers"),
        F.countDistinct("shop_id").alias("shops"),
    )


def value_counts_report(fact_funnel: DataFrame, fact_wa: DataFrame, fact_orders: DataFrame,
                        fact_campaigns: DataFrame, customer_behavior: DataFrame) -> DataFrame:
    """Row counts per value of the main categorical columns, nulls left out."""
    def vc(df, dim, col):
        return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(dim).alias("dimension"), "value", "row_count")

    return union_by_name([
        vc(fact_funnel, "app_action", "action"),
        vc(fact_wa, "wa_action", "action"),
        vc(fact_orders, "platform", "platform"),
        vc(fact_campaigns, "delivery_status", "delivery_status"),
        vc(customer_behavior, "customer_segment", "customer_segment"),
    ])


def load_profile(fact_orders: DataFrame, shop_map_sourced: DataFrame, geo: DataFrame, fact_wa: DataFrame,
                 dim_customers: DataFrame, items: DataFrame, platforms) -> DataFrame:
    """Run summary as (metric, value) rows, each a single aggregate over one table."""
    def metrics(df, exprs):
        agg = df.agg(*[e.cast("long").alias(k) for k, e in exprs.items()])
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in exprs
        ])).alias("_m")).select("_m.*")

    order_m = {f"orders_{p}": F.count_if(F.col("platform") == p) for p in platforms}
    order_m["rows_fact_orders"] = F.count(F.lit(1))
    shop_m = {
        "shops_from_wa": F.count_if(F.col("from_app") == 0),
        "shops_from_app": F.count_if(F.col("from_app") == 1),
        "rows_restaurant_map": F.count(F.lit(1)),
    }
    geo_m = {
        "geo_customer_pincode": F.count("customer_pincode"),
        "geo_delivery_address": F.count("delivery_address"),
        "geo_restaurant_pincode": F.count("restaurant_pincode"),
        "geo_delivery_distance": F.count("delivery_distance"),
        "rows_fact_order_geo": F.count(F.lit(1)),
    }
    wa_m = {
        "wa_customers": F.countDistinct("customer_contact"),
        "wa_restaurants": F.countDistinct("restaurant_name"),
        "rows_fact_funnel_wa": F.count(F.lit(1)),
    }
    return union_by_name([
        metrics(fact_orders, order_m), metrics(shop_map_sourced, shop_m), metrics(geo, geo_m),
        metrics(fact_wa, wa_m), metrics(dim_customers, {"rows_dim_customers": F.count(F.lit(1))}),
        metrics(items, {"rows_fact_order_items": F.count(F.lit(1))}),
    ])


# Reference SQL (DuckDB, feed tables as views) for the audits and the order analytics.
def _whole_text(x: str, zero_is_null: bool = False) -> str:
    from ordermesh.plans import sql_rules as r

    n = r.number(x)
    zero = f" AND {n} <> 0" if zero_is_null else ""
    return f"(CASE WHEN {n} = floor({n}){zero} THEN CAST(CAST({n} AS BIGINT) AS VARCHAR) END)"


def _quality_reference_sql() -> dict[str, str]:
    from ordermesh.plans import sql_rules as r
    from ordermesh.plans.funnels import _wa_ctes
    from ordermesh.plans.orders import _order_ctes

    ctes = _order_ctes()
    protected = (f"(CASE WHEN regexp_full_match({r.strip('raw_value')}, '[0-9]{{10}}') THEN {r.strip('raw_value')} "
                 f"ELSE {r.phone('raw_value')} END)")
    phone_parts = " UNION ALL ".join(
        f"SELECT {r.lit(feed)} AS feed, {col} AS raw_value, count(*) AS lines FROM {feed} GROUP BY {col}"
        for feed, col in PHONE_COLUMNS.items())
    address_pin = ("nullif(regexp_extract(pincode_raw, '(^|[^A-Za-z0-9_])([0-9]{6})([^A-Za-z0-9_]|$)', 2), '')")
    geo = f"""{ctes},
geo AS (
  SELECT order_id, platform, restaurant_name, {_whole_text('seller_pincode')} AS restaurant_pincode, customer_contact,
         CASE WHEN feed = 0 THEN {address_pin} ELSE {_whole_text('pincode_raw', True)} END AS customer_pincode,
         CASE WHEN feed = 0 THEN nullif({r.strip('pincode_raw')}, 'nan') END AS delivery_address,
         delivery_distance, order_date
  FROM order_base
)"""

    def audit(feed, table, id_col, value_col):
        return f"""SELECT {r.lit(feed)} AS feed, src_file, count(*) AS lines, any_value(n) - count(*) AS repeated_lines,
       count(*) FILTER (WHERE {id_col} IS NULL) AS null_order_id,
       count(*) FILTER (WHERE {r.time('created')} IS NULL) AS bad_created,
       count(*) FILTER (WHERE {r.number(value_col)} IS NULL) AS bad_value,
       count(*) FILTER (WHERE {r.phone('customer_contact')} IS NULL) AS bad_phone
FROM (SELECT DISTINCT ON (src_file, src_line) *, count(*) OVER (PARTITION BY src_file) AS n FROM {table})
GROUP BY src_file"""

    month = "CAST(month(created_at) AS INTEGER)"
    return {
        "phone_cleaning_audit": f"""WITH c AS ({phone_parts})
SELECT feed, raw_value, {r.phone('raw_value')} AS clean_phone, {protected} AS clean_phone_protected, lines FROM c""",
        "order_line_quality": audit("wa", "wa_order_lines", "pos_order_id", "total_order_value")
        + " UNION ALL " + audit("app", "app_orders", "order_id", "amount_paid_by_customer"),
        "fact_order_geo": f"WITH {geo} SELECT * FROM geo",
        "pincode_demand": f"""WITH {geo}
SELECT customer_pincode, order_date, count(*) AS orders, count(DISTINCT platform) AS platforms,
       avg(delivery_distance) AS avg_distance FROM geo WHERE customer_pincode IS NOT NULL GROUP BY ALL""",
        "restaurant_reach": f"""WITH {geo}
SELECT restaurant_name, restaurant_pincode, customer_pincode, count(*) AS orders,
       avg(delivery_distance) AS avg_distance, max(delivery_distance) AS max_distance FROM geo
WHERE restaurant_pincode IS NOT NULL AND customer_pincode IS NOT NULL GROUP BY ALL""",
        "dim_restaurants": f"""WITH {ctes}
SELECT shop_id, restaurant_name, city,
       (CASE WHEN {r.number('seller_pincode')} = floor({r.number('seller_pincode')})
             THEN CAST({r.number('seller_pincode')} AS BIGINT) END) AS seller_pincode,
       restaurant_name AS seller_name FROM shop_map""",
        "platform_monthly": f"""WITH {ctes},
a AS (SELECT platform, CAST(year(created_at) AS INTEGER) AS order_year, {month} AS order_month,
        CAST(coalesce(sum(CAST(order_value AS DECIMAL(38,6))), 0) AS DOUBLE) AS gmv, count(order_id) AS order_count,
        CAST(coalesce(sum(is_cancelled), 0) AS BIGINT) AS cancelled_count,
        count(DISTINCT customer_contact) AS customers FROM fact_orders GROUP BY ALL)
SELECT platform, order_year, order_month,
       CASE WHEN order_month IS NOT NULL THEN strftime(make_date(2000, order_month, 1), '%B') END AS order_month_name,
       gmv, order_count, cancelled_count, {r.pct_at_least_one('cancelled_count', 'order_count', 2)} AS cancellation_rate,
       customers FROM a""",
        "hourly_order_profile": f"""WITH {ctes}
SELECT platform, strftime(created_at, '%A') AS order_dow, CAST(hour(created_at) AS INTEGER) AS order_hour,
       count(order_id) AS order_count, CAST(coalesce(sum(CAST(order_value AS DECIMAL(38,6))), 0) AS DOUBLE) AS gmv,
       CAST(coalesce(sum(is_cancelled), 0) AS BIGINT) AS cancelled_count,
       count(DISTINCT (isoyear(created_at), weekofyear(created_at))) AS order_week_count
FROM fact_orders WHERE created_at IS NOT NULL GROUP BY ALL""",
        "cancellations_by_party": f"""WITH {ctes},
a AS (SELECT platform, lower({r.strip('cancelled_by')}) AS party, count(*) AS cancelled_orders,
        CAST(coalesce(sum(CAST(order_value AS DECIMAL(38,6))), 0) AS DOUBLE) AS gmv_lost
      FROM order_base WHERE is_cancelled = 1 GROUP BY ALL)
SELECT *, {r.half_even('CAST(cancelled_orders AS DOUBLE) / sum(cancelled_orders) OVER (PARTITION BY platform) * 100', 2)}
       AS share_pct FROM a""",
        "logistics_daily": f"""WITH {ctes}
SELECT logistics_provider, order_date, count(order_id) AS orders,
       CAST(coalesce(sum(CAST(logistics_price AS DECIMAL(38,6))), 0) AS DOUBLE) AS logistics_cost,
       CAST(coalesce(sum(CAST(gf_price AS DECIMAL(38,6))), 0) AS DOUBLE) AS gf_cost,
       CAST(sum(CAST(delivery_distance AS DECIMAL(38,6))) AS DOUBLE) / nullif(count(delivery_distance), 0) AS avg_distance
FROM order_base WHERE feed = 0 GROUP BY ALL""",
        "order_line_conflicts": """WITH l AS (SELECT DISTINCT ON (src_file, src_line) * FROM wa_order_lines WHERE pos_order_id IS NOT NULL),
a AS (SELECT pos_order_id, count(*) AS lines,
        count(DISTINCT coalesce(total_order_value, chr(0))) AS value_variants,
        count(DISTINCT coalesce(created, chr(0))) AS created_variants,
        count(DISTINCT coalesce(ondc_status, chr(0))) AS status_variants,
        count(DISTINCT coalesce(provider_id, chr(0))) AS shop_variants,
        count(DISTINCT coalesce(seller_name, chr(0))) AS seller_variants,
        first(total_order_value ORDER BY src_file, src_line) AS first_value
      FROM l GROUP BY pos_order_id)
SELECT * FROM a WHERE value_variants > 1 OR created_variants > 1 OR status_variants > 1 OR shop_variants > 1
   OR seller_variants > 1""",
        "wa_message_counts": f"""WITH {_wa_ctes()}
SELECT lower({r.strip('wa_message')}) AS message, count(*) AS "rows", count(DISTINCT customer_contact) AS customers,
       count(DISTINCT shop_id) AS shops FROM fact_funnel_wa
WHERE wa_message IS NOT NULL AND lower({r.strip('wa_message')}) <> '' GROUP BY 1""",
        "shop_master_clean": f"""SELECT {r.strip('shop_id')} AS shop_id, {r.strip('restaurant_name')} AS restaurant_name
FROM shop_master WHERE shop_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {r.strip('shop_id')} ORDER BY src_line) = 1""",
    }


def _more_reference_sql() -> dict[str, str]:
    from ordermesh.config import NULL_TOKENS
    from ordermesh.plans import sql_rules as r
    from ordermesh.plans.funnels import _app_ctes, _wa_ctes
    from ordermesh.plans.orders import _order_ctes, _items_sql

    tokens = ", ".join(r.lit(t) for t in NULL_TOKENS)
    text_cols = list(FEED_COLUMNS["wa_order_lines"])
    conform = ", ".join(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" for c in text_cols)
    return {
        "conform_order_lines": f"""SELECT {conform}, src_file, src_line
FROM (SELECT DISTINCT ON (src_file, src_line) * FROM wa_order_lines)""",
        "item_popularity": f"""WITH items AS ({_items_sql()})
SELECT platform, {r.strip('product_name')} AS product, count(*) AS item_rows, count(DISTINCT order_id) AS orders
FROM items GROUP BY ALL""",
        "shop_day_scorecard": f"""WITH {_order_ctes()}, {_app_ctes()},
o AS (SELECT shop_id, order_date AS day, count(order_id) AS orders,
        CAST(coalesce(sum(CAST(order_value AS DECIMAL(38,6))), 0) AS DOUBLE) AS gmv,
        CAST(coalesce(sum(is_cancelled), 0) AS BIGINT) AS cancelled_count
      FROM fact_orders WHERE shop_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
f AS (SELECT shop_id, event_date AS day, count(*) FILTER (WHERE action = 'PDP') AS pdp_views,
        count(*) FILTER (WHERE action = 'VIEW_CART') AS cart_views,
        count(*) FILTER (WHERE action = 'ORDER') AS funnel_orders
      FROM fact_funnel WHERE shop_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(o.shop_id, f.shop_id) AS shop_id, coalesce(o.day, f.day) AS day, coalesce(o.orders, 0) AS orders,
       coalesce(o.gmv, 0.0) AS gmv, coalesce(o.cancelled_count, 0) AS cancelled_count,
       coalesce(f.pdp_views, 0) AS pdp_views, coalesce(f.cart_views, 0) AS cart_views,
       coalesce(f.funnel_orders, 0) AS funnel_orders
FROM o FULL JOIN f ON o.shop_id = f.shop_id AND o.day = f.day""",
        "order_feed_overlap": f"""WITH w AS (SELECT DISTINCT ON (src_file, src_line) * FROM wa_order_lines WHERE pos_order_id IS NOT NULL),
a AS (SELECT DISTINCT ON (src_file, src_line) * FROM app_orders WHERE order_id IS NOT NULL),
wg AS (SELECT pos_order_id AS order_id, count(*) AS wa_lines,
         first(total_order_value ORDER BY src_file, src_line) AS wv, first(created ORDER BY src_file, src_line) AS wc
       FROM w GROUP BY 1),
ag AS (SELECT order_id, count(*) AS app_rows, first(amount_paid_by_customer ORDER BY src_file, src_line) AS av,
         first(created ORDER BY src_file, src_line) AS ac FROM a GROUP BY 1)
SELECT order_id, wa_lines, app_rows, {r.number('wv')} AS wa_value, {r.number('av')} AS app_value,
       {r.time('wc')} AS wa_created, {r.time('ac')} AS app_created FROM wg JOIN ag USING (order_id)""",
        "shop_name_variants": f"""WITH s AS (
  SELECT {r.strip('provider_id')} AS shop_id, 'wa_order_lines' AS source, {r.strip('seller_name')} AS name,
         src_file || chr(1) || CAST(src_line AS VARCHAR) AS line FROM wa_order_lines
  UNION ALL SELECT {r.strip('shop_id')}, 'app_orders', {r.strip('restaurant_name')},
         src_file || chr(1) || CAST(src_line AS VARCHAR) FROM app_orders
  UNION ALL SELECT {r.strip('shop_id')}, 'wa_funnel_events', {r.strip('shop_name')},
         src_file || chr(1) || CAST(src_line AS VARCHAR) FROM wa_funnel_events
  UNION ALL SELECT {r.strip('shop_id')}, 'shop_master', {r.strip('restaurant_name')}, CAST(src_line AS VARCHAR)
         FROM shop_master)
SELECT shop_id, source, name, count(DISTINCT line) AS lines FROM s
WHERE shop_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL""",
        "unmatched_shop_ids": f"""WITH {_order_ctes()},
used AS (
  SELECT 'wa' AS feed, {r.line_shop('onboarded_date', 'provider_id')} AS shop_id
  FROM (SELECT DISTINCT ON (src_file, src_line) * FROM wa_order_lines)
  UNION ALL SELECT 'app', shop_id FROM (SELECT DISTINCT ON (src_file, src_line) * FROM app_orders)
  UNION ALL SELECT 'wa_funnel', shop_id FROM (SELECT DISTINCT ON (src_file, src_line) * FROM wa_funnel_events)
),
miss AS (SELECT feed, shop_id, count(*) AS lines FROM used
         WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shop_map) GROUP BY ALL)
SELECT feed, shop_id, lines,
       CASE WHEN {r.strip('shop_id')} IN (SELECT shop_id FROM shop_map) THEN 1 ELSE 0 END AS trimmed_match FROM miss""",
        "dim_restaurants_lookup": f"""WITH m AS (
  SELECT {r.strip('shop_id')} AS shop_id, {r.strip('restaurant_name')} AS restaurant_name, 0 AS rk, '' AS f, src_line
  FROM shop_master WHERE shop_id IS NOT NULL
  UNION ALL
  SELECT {r.strip('shop_id')}, restaurant_name, 1, src_file, src_line FROM app_orders WHERE {r.strip('shop_id')} IS NOT NULL
),
shops AS (SELECT shop_id, restaurant_name FROM m QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY rk, f, src_line) = 1),
meta AS (SELECT {r.strip('provider_id')} AS shop_id, seller_name, seller_city AS city, seller_pincode AS pincode
         FROM wa_order_lines WHERE {r.strip('provider_id')} IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY {r.strip('provider_id')} ORDER BY src_file, src_line) = 1)
SELECT s.shop_id, s.restaurant_name, meta.seller_name, meta.city, meta.pincode FROM shops s LEFT JOIN meta USING (shop_id)""",
        "funnel_high_water_load": f"""WITH {_app_ctes()},
checked AS (
  SELECT *, regexp_replace(src_file, '_[^_]*$', '') AS series FROM app_checked
  WHERE ts IS NOT NULL AND NOT bad_action AND NOT garbage_pdp
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY src_line) - 1 AS row_id FROM checked),
tops AS (SELECT f.series, f.src_file, max(n.row_id) AS top FROM app_files f
         LEFT JOIN numbered n ON n.src_file = f.src_file GROUP BY ALL),
marks AS (SELECT series, src_file, coalesce(max(top) OVER (PARTITION BY series ORDER BY src_file
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS mark FROM tops)
SELECT n.src_file, n.action, n.event_ts AS timestamp_raw, n.customer_number, n.shop_id, n.ts AS "timestamp",
       {r.phone('n.customer_number')} AS customer_contact, CAST(n.ts AS DATE) AS event_date,
       CAST(CASE n.action {" ".join(f"WHEN {r.lit(a)} THEN {k}" for a, k in APP_RANKS.items())} END AS INTEGER)
       AS action_order, n.row_id
FROM numbered n JOIN marks m ON n.src_file = m.src_file WHERE n.row_id > m.mark""",
    }


def _profile_reference_sql() -> dict[str, str]:
    from ordermesh.config import PLATFORMS
    from ordermesh.plans import sql_rules as r
    from ordermesh.plans.campaigns import _campaign_ctes
    from ordermesh.plans.funnels import _app_ctes
    from ordermesh.plans.marts import AGG_CUSTOMER_BEHAVIOR_SQL
    from ordermesh.plans.orders import DIM_CUSTOMERS_SQL, FACT_ORDER_ITEMS_SQL

    ctes = _campaign_ctes() + "," + _app_ctes()
    behavior = AGG_CUSTOMER_BEHAVIOR_SQL
    order_metrics = " UNION ALL ".join(
        f"SELECT 'orders_{p}' AS metric, count(*) FILTER (WHERE platform = {r.lit(p)}) AS value FROM fact_orders"
        for p in PLATFORMS)
    address_pin = "nullif(regexp_extract(pincode_raw, '(^|[^A-Za-z0-9_])([0-9]{6})([^A-Za-z0-9_]|$)', 2), '')"
    shop_sources = """shop_src AS (
  SELECT shop_id, min(from_app) AS from_app FROM (
    SELECT {wa_id} AS shop_id, {wa_name} AS n, 0 AS from_app FROM wa_order_lines
    UNION ALL SELECT {app_id}, {app_name}, 1 FROM app_orders) WHERE shop_id IS NOT NULL AND n IS NOT NULL
  GROUP BY shop_id)""".format(wa_id=r.strip("provider_id"), wa_name=r.strip("seller_name"),
                              app_id=r.strip("shop_id"), app_name=r.strip("restaurant_name"))
    return {
        "value_counts_report": f"""WITH {ctes},
beh AS ({behavior})
SELECT 'app_action' AS dimension, action AS value, count(*) AS row_count FROM fact_funnel WHERE action IS NOT NULL GROUP BY 2
UNION ALL SELECT 'wa_action', action, count(*) FROM fact_funnel_wa WHERE action IS NOT NULL GROUP BY 2
UNION ALL SELECT 'platform', platform, count(*) FROM fact_orders GROUP BY 2
UNION ALL SELECT 'delivery_status', delivery_status, count(*) FROM camp_status GROUP BY 2
UNION ALL SELECT 'customer_segment', customer_segment, count(*) FROM beh GROUP BY 2""",
        "load_profile": f"""WITH {ctes}, {shop_sources},
geo AS (
  SELECT CASE WHEN feed = 0 THEN {address_pin} ELSE {_whole_text('pincode_raw', True)} END AS customer_pincode,
         CASE WHEN feed = 0 THEN nullif({r.strip('pincode_raw')}, 'nan') END AS delivery_address,
         {_whole_text('seller_pincode')} AS restaurant_pincode, delivery_distance
  FROM order_base)
{order_metrics}
UNION ALL SELECT 'rows_fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'shops_from_wa', count(*) FILTER (WHERE from_app = 0) FROM shop_src
UNION ALL SELECT 'shops_from_app', count(*) FILTER (WHERE from_app = 1) FROM shop_src
UNION ALL SELECT 'rows_restaurant_map', count(*) FROM shop_src
UNION ALL SELECT 'geo_customer_pincode', count(customer_pincode) FROM geo
UNION ALL SELECT 'geo_delivery_address', count(delivery_address) FROM geo
UNION ALL SELECT 'geo_restaurant_pincode', count(restaurant_pincode) FROM geo
UNION ALL SELECT 'geo_delivery_distance', count(delivery_distance) FROM geo
UNION ALL SELECT 'rows_fact_order_geo', count(*) FROM geo
UNION ALL SELECT 'wa_customers', count(DISTINCT customer_contact) FROM fact_funnel_wa
UNION ALL SELECT 'wa_restaurants', count(DISTINCT restaurant_name) FROM fact_funnel_wa
UNION ALL SELECT 'rows_fact_funnel_wa', count(*) FROM fact_funnel_wa
UNION ALL SELECT 'rows_dim_customers', count(*) FROM ({DIM_CUSTOMERS_SQL})
UNION ALL SELECT 'rows_fact_order_items', count(*) FROM ({FACT_ORDER_ITEMS_SQL})""",
        "repeated_deliveries": " UNION ALL ".join(
            f"""SELECT {r.lit(feed)} AS feed, src_file, count(*) AS lines, CAST(sum(n) AS BIGINT) AS total_rows,
       max(n) AS deliveries, {prefix if feed == 'app_funnel_events' else 'CAST(NULL AS VARCHAR)'} AS prefix_of
FROM (SELECT src_file, src_line, count(*) AS n FROM {feed} GROUP BY ALL) l GROUP BY src_file"""
            for feed, prefix in [(f, _PREFIX_SQL) for f in PHONE_COLUMNS]),
    }


# An export A is a prefix of a longer export B when its lines run 1..n and every one of them
# equals B's line with the same number (brute force, for the reference only).
_PREFIX_SQL = """(SELECT min(b.src_file) FROM (SELECT src_file, count(*) AS nb FROM app_funnel_events GROUP BY 1) b
  WHERE b.src_file <> l.src_file AND b.nb > (SELECT count(*) FROM app_funnel_events a WHERE a.src_file = l.src_file)
    AND (SELECT max(src_line) FROM app_funnel_events a WHERE a.src_file = l.src_file)
        = (SELECT count(*) FROM app_funnel_events a WHERE a.src_file = l.src_file)
    AND NOT EXISTS (
      SELECT 1 FROM app_funnel_events a WHERE a.src_file = l.src_file AND NOT EXISTS (
        SELECT 1 FROM app_funnel_events c WHERE c.src_file = b.src_file AND c.src_line = a.src_line
          AND c.action IS NOT DISTINCT FROM a.action AND c.event_ts IS NOT DISTINCT FROM a.event_ts
          AND c.customer_number IS NOT DISTINCT FROM a.customer_number AND c.shop_id IS NOT DISTINCT FROM a.shop_id
          AND c.app_version IS NOT DISTINCT FROM a.app_version AND c.device IS NOT DISTINCT FROM a.device)))"""


REFERENCE_SQL = {**_quality_reference_sql(), **_more_reference_sql(), **_profile_reference_sql()}
