"""Customers over time and over channels, what campaigns earn, and dishes ordered together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.config import V6, Options
from ordermesh.functions import round_half_even, strip
from ordermesh.operators.asof import nearest_within
from ordermesh.operators.measures import exact_sum, long_sum
from ordermesh.plans import sql_rules as r
from ordermesh.plans.campaigns import _campaign_ctes
from ordermesh.plans.funnels import _app_ctes
from ordermesh.plans.orders import FACT_ORDER_ITEMS_SQL, _order_ctes


def abandoned_carts(fact_funnel: DataFrame, fact_wa: DataFrame, options: Options = V6) -> DataFrame:
    """Customers who left a cart or checkout and did not order in that funnel within a day.

    An order at any shop counts, from the event's own time to 24 hours later. Equal events of a
    phone are counted before they are matched, so a phone that many share stays small.
    """
    columns = ["funnel_source", "customer_contact", "timestamp", "action", "shop_id"]
    events = fact_funnel.select(columns).unionByName(fact_wa.select(columns)).where(F.col("customer_contact").isNotNull())
    left = events.where(F.col("action").isin("VIEW_CART", "CHECKOUT")).groupBy(*columns).agg(F.count(F.lit(1)).alias("events"))
    bought = events.where(F.col("action") == "ORDER").select(columns[:3]).distinct()
    judged = nearest_within(left, bought, columns[:2], "timestamp", "timestamp", options.attribution_hours)
    last = F.max(F.struct("timestamp", F.col("action") == "CHECKOUT"))
    return judged.where(F.col("match_ts").isNull()).groupBy("funnel_source", "customer_contact").agg(
        F.sum("events").alias("abandoned_events"), last.alias("last"),
        F.array_sort(F.collect_set(strip("shop_id"))).alias("shop_ids"),
    ).select(
        "funnel_source", "customer_contact", "abandoned_events", F.col("last.timestamp").alias("last_abandoned_at"),
        F.when(F.col("last.col2"), "CHECKOUT").otherwise("VIEW_CART").alias("last_stage"), "shop_ids",
    )


def customer_retention(fact_orders: DataFrame) -> DataFrame:
    """For customers by the month of their first order: how many order in each later month, and for how much."""
    months = fact_orders.where(F.col("customer_contact").isNotNull() & F.col("order_date").isNotNull()) \
        .groupBy("customer_contact", F.trunc("order_date", "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum("order_value").alias("gmv"))
    first = F.min("month").over(Window.partitionBy("customer_contact"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = months.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), exact_sum("gmv").alias("gmv"))
    # Every customer of a cohort orders in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", "orders", "gmv",
        round_half_even(F.col("active_customers") / F.col("cohort_customers") * 100.0, 2).alias("retention_pct"))


def customer_channel_profile(fact_orders: DataFrame, fact_funnel: DataFrame, fact_wa: DataFrame,
                             fact_campaigns: DataFrame) -> DataFrame:
    """One row per phone: its orders, journeys and campaign messages, and when it was first and last seen.

    Each table is reduced to a row per phone before the four are put together.
    """
    seen = lambda c: (F.min(c).alias("first_seen_at"), F.max(c).alias("last_seen_at"))
    known = lambda df: df.where(F.col("customer_contact").isNotNull())
    events = lambda df, name: known(df).groupBy("customer_contact").agg(F.count(F.lit(1)).alias(name), *seen("timestamp"))
    messages = known(fact_campaigns.withColumnRenamed("mobile_number", "customer_contact")) \
        .groupBy("customer_contact", "campaign_id") \
        .agg(F.max("is_delivered").alias("got"), F.max("is_read").alias("read"), *seen("read_at"))
    named = F.col("campaign_id").isNotNull()
    sides = [
        known(fact_orders).groupBy("customer_contact").agg(
            F.count(F.lit(1)).alias("orders"), exact_sum("order_value").alias("order_value"), *seen("created_at")),
        events(fact_funnel, "app_events"),
        events(fact_wa, "wa_events"),
        messages.groupBy("customer_contact").agg(
            F.count_if(named & (F.col("got") == 1)).alias("campaigns_received"),
            F.count_if(named & (F.col("read") == 1)).alias("campaigns_read"),
            F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    return together.groupBy("customer_contact").agg(
        long_sum("orders").alias("orders"), F.coalesce(F.sum("order_value"), F.lit(0.0)).alias("order_value"),
        *[long_sum(c).alias(c) for c in ("app_events", "wa_events", "campaigns_received", "campaigns_read")],
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
        F.count(F.lit(1)).cast("int").alias("channels"))


def campaign_revenue(fact_campaigns: DataFrame, fact_orders: DataFrame, options: Options = V6) -> DataFrame:
    """Orders and their value per campaign, each order credited to the last campaign read within a day before.

    Of campaigns read at the same moment, the smallest id gets the order. Campaigns without
    readers are listed too.
    """
    touched = (F.col("is_read") == 1) & F.col("mobile_number").isNotNull() & F.col("read_at").isNotNull()
    named = fact_campaigns.where(F.col("campaign_id").isNotNull())
    touches = named.where(touched).groupBy("mobile_number", "read_at").agg(F.min("campaign_id").alias("campaign_id"))
    orders = fact_orders.where(F.col("customer_contact").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("customer_contact").alias("mobile_number"), "created_at", "is_cancelled", "order_value", "net_revenue")
    credited = nearest_within(orders, touches, ["mobile_number"], "created_at", "read_at", options.attribution_hours,
                              "prev", "read_at").where(F.col("read_at").isNotNull()).join(touches, ["mobile_number", "read_at"])
    earned = credited.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("mobile_number").alias("customers"),
        long_sum("is_cancelled").alias("cancelled_orders"),
        exact_sum("order_value").alias("gmv"), exact_sum("net_revenue").alias("net_revenue"))
    readers = named.groupBy("campaign_id").agg(F.countDistinct(F.when(touched, F.col("mobile_number"))).alias("readers"))
    filled = readers.join(earned, "campaign_id", "left").fillna(0)
    return filled.withColumn("gmv_per_reader", F.when(F.col("readers") > 0, F.col("gmv") / F.col("readers")))


def dish_pairs(items: DataFrame) -> DataFrame:
    """Pairs of dishes that share an order, and how far that exceeds chance (lift).

    Orders with the same dishes are counted first, and pairs are formed once for each such basket.
    """
    dishes = F.array_sort(F.collect_set(strip("product_name")))
    baskets = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(dishes.alias("dishes")) \
        .groupBy("dishes").agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select("n", F.explode("dishes").alias("dish")).groupBy("dish").agg(F.sum("n").alias("orders"))
    pairs = baskets.select("n", "dishes", F.posexplode("dishes").alias("at", "dish_a")) \
        .select("n", "dish_a", F.explode(F.slice("dishes", F.col("at") + 2, F.size("dishes"))).alias("dish_b")) \
        .groupBy("dish_a", "dish_b").agg(F.sum("n").alias("orders_together"))
    side = lambda x: single.select(F.col("dish").alias(f"dish_{x}"), F.col("orders").alias(f"orders_{x}"))
    all_orders = baskets.agg(F.sum("n").cast("double")).scalar()
    return pairs.join(side("a"), "dish_a").join(side("b"), "dish_b").select(
        "dish_a", "dish_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


# Reference SQL (DuckDB, feed tables as views). Time windows are stated as plain joins.
_MONEY = "CAST(coalesce(sum(CAST({} AS DECIMAL(38,6))), 0) AS DOUBLE)"

ABANDONED_CARTS_SQL = f"""WITH {_campaign_ctes()}, {_app_ctes()},
e AS (SELECT funnel_source, customer_contact, "timestamp" AS ts, action, shop_id FROM fact_funnel
      UNION ALL SELECT funnel_source, customer_contact, "timestamp", action, shop_id FROM fact_funnel_wa),
gone AS (
  SELECT * FROM e WHERE action IN ('VIEW_CART', 'CHECKOUT') AND customer_contact IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM e o WHERE o.action = 'ORDER' AND o.funnel_source = e.funnel_source
      AND o.customer_contact = e.customer_contact AND o.ts BETWEEN e.ts AND e.ts + INTERVAL 24 HOUR)
)
SELECT funnel_source, customer_contact, count(*) AS abandoned_events, max(ts) AS last_abandoned_at,
       first(action ORDER BY ts DESC, action) AS last_stage,
       coalesce(list_sort(list(DISTINCT {r.strip('shop_id')}) FILTER (WHERE shop_id IS NOT NULL)), []) AS shop_ids
FROM gone GROUP BY funnel_source, customer_contact"""

CUSTOMER_RETENTION_SQL = f"""WITH {_order_ctes()},
o AS (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_contact)) AS cohort_month
      FROM fact_orders WHERE customer_contact IS NOT NULL AND order_date IS NOT NULL),
size AS (SELECT cohort_month, count(DISTINCT customer_contact) AS cohort_customers FROM o GROUP BY cohort_month),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
             count(DISTINCT customer_contact) AS active_customers, count(*) AS orders, {_MONEY.format('order_value')} AS gmv
      FROM o GROUP BY ALL)
SELECT CAST(cohort_month AS DATE) AS cohort_month, months_since, cohort_customers, active_customers, orders, gmv,
       {r.pct_or_null('active_customers', 'cohort_customers', 2)} AS retention_pct FROM a JOIN size USING (cohort_month)"""

CUSTOMER_CHANNEL_PROFILE_SQL = f"""WITH {_campaign_ctes()}, {_app_ctes()},
x AS (
  SELECT 1 AS channel, customer_contact, order_value, created_at AS ts, NULL AS got, NULL AS seen FROM fact_orders
  UNION ALL SELECT 2, customer_contact, NULL, "timestamp", NULL, NULL FROM fact_funnel
  UNION ALL SELECT 3, customer_contact, NULL, "timestamp", NULL, NULL FROM fact_funnel_wa
  UNION ALL SELECT 4, mobile_number, NULL, read_at, CASE WHEN is_delivered = 1 THEN campaign_id END,
                   CASE WHEN is_read = 1 THEN campaign_id END FROM camp
)
SELECT customer_contact, count(*) FILTER (WHERE channel = 1) AS orders, {_MONEY.format('order_value')} AS order_value,
       count(*) FILTER (WHERE channel = 2) AS app_events, count(*) FILTER (WHERE channel = 3) AS wa_events,
       count(DISTINCT got) AS campaigns_received, count(DISTINCT seen) AS campaigns_read,
       min(ts) AS first_seen_at, max(ts) AS last_seen_at, CAST(count(DISTINCT channel) AS INTEGER) AS channels
FROM x WHERE customer_contact IS NOT NULL GROUP BY customer_contact"""

CAMPAIGN_REVENUE_SQL = f"""WITH {_campaign_ctes()},
o AS (SELECT row_number() OVER () AS n, * FROM fact_orders WHERE customer_contact IS NOT NULL AND created_at IS NOT NULL),
credited AS (
  SELECT o.*, t.campaign_id FROM o JOIN readers t ON t.mobile_number = o.customer_contact AND t.campaign_id IS NOT NULL
     AND o.created_at BETWEEN t.read_at AND t.read_at + INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY t.read_at DESC, t.campaign_id) = 1
),
earned AS (
  SELECT campaign_id, count(*) AS orders, count(DISTINCT customer_contact) AS customers, sum(is_cancelled) AS cancelled,
         {_MONEY.format('order_value')} AS gmv, {_MONEY.format('net_revenue')} AS net_revenue FROM credited GROUP BY campaign_id
),
ids AS (SELECT DISTINCT campaign_id FROM camp WHERE campaign_id IS NOT NULL),
read_by AS (SELECT campaign_id, count(DISTINCT mobile_number) AS readers FROM readers GROUP BY campaign_id)
SELECT campaign_id, coalesce(readers, 0) AS readers, coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers,
       CAST(coalesce(cancelled, 0) AS BIGINT) AS cancelled_orders, coalesce(gmv, 0) AS gmv,
       coalesce(net_revenue, 0) AS net_revenue, CASE WHEN readers > 0 THEN coalesce(gmv, 0) / readers END AS gmv_per_reader
FROM ids LEFT JOIN read_by USING (campaign_id) LEFT JOIN earned USING (campaign_id)"""

DISH_PAIRS_SQL = f"""WITH i AS (SELECT order_id, {r.strip('product_name')} AS dish FROM ({FACT_ORDER_ITEMS_SQL}) WHERE order_id IS NOT NULL),
d AS (SELECT DISTINCT order_id, dish FROM i WHERE dish IS NOT NULL),
single AS (SELECT dish, count(*) AS orders FROM d GROUP BY dish),
pairs AS (SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS orders_together
          FROM d a JOIN d b ON a.order_id = b.order_id AND a.dish < b.dish GROUP BY ALL)
SELECT dish_a, dish_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM i)::DOUBLE / (a.orders * b.orders) AS lift
FROM pairs JOIN single a ON a.dish = dish_a JOIN single b ON b.dish = dish_b"""
