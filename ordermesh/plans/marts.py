"""Aggregates over the order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.functions import customer_segment, lower_strip, pct_of_at_least_one, round_half_even, strip
from ordermesh.operators.measures import count_where, exact_mean, exact_sum, long_sum


def _sales(cancel_first: bool = False) -> list:
    common = [
        exact_sum("order_value").alias("gmv"),
        exact_sum("net_revenue").alias("net_revenue"),
        F.count("order_id").alias("order_count"),
        exact_mean("order_value").alias("avg_order_value"),
        exact_sum("discount").alias("discount_given"),
    ]
    flags = [long_sum("has_coupon").alias("coupon_orders"), long_sum("is_cancelled").alias("cancelled_count")]
    if cancel_first:
        flags.reverse()
    return common + flags


def agg_platform_daily(fact_orders: DataFrame) -> DataFrame:
    """Daily sales per platform; a null order_date is its own day. Cancelled orders count."""
    return fact_orders.groupBy("platform", "order_date").agg(*_sales()).withColumn(
        "cancellation_rate", pct_of_at_least_one("cancelled_count", "order_count", 2)
    )


def agg_restaurant_daily(fact_orders: DataFrame) -> DataFrame:
    """Daily sales per restaurant name, shop, platform and day; nulls form their own groups."""
    return fact_orders.groupBy("restaurant_name", "shop_id", "platform", "order_date").agg(
        *_sales(cancel_first=True)
    ).withColumn("cancellation_rate", pct_of_at_least_one("cancelled_count", "order_count", 2))


def agg_customer_behavior(fact_orders: DataFrame, mean_places: int | None = 2) -> DataFrame:
    """Loyalty profile per clean phone: counts, spend, dates, platforms, segment.

    ``mean_places=None`` leaves the mean order value unrounded.
    """
    agg = fact_orders.where(F.col("customer_contact").isNotNull()).groupBy("customer_contact").agg(
        F.count("order_id").alias("total_orders"),
        exact_sum("order_value").alias("total_gmv"),
        exact_mean("order_value").alias("_mean"),
        exact_sum("discount").alias("total_discount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("platform").alias("platforms_used"),
        long_sum("is_cancelled").alias("cancelled_orders"),
        long_sum("has_coupon").alias("coupon_usage"),
    )
    return agg.select(
        "customer_contact", "total_orders", "total_gmv",
        (F.col("_mean") if mean_places is None else round_half_even("_mean", mean_places)).alias("avg_order_value"),
        "total_discount", "first_order_date", "last_order_date", "platforms_used",
        "cancelled_orders", "coupon_usage",
        customer_segment("total_orders").alias("customer_segment"),
        pct_of_at_least_one("cancelled_orders", "total_orders", 2).alias("cancellation_rate"),
    )


def platform_monthly(fact_orders: DataFrame) -> DataFrame:
    """Monthly sales per platform on the calendar year and month of the order time."""
    df = fact_orders.withColumns({
        "order_year": F.year("created_at"),
        "order_month": F.month("created_at"),
    })
    agg = df.groupBy("platform", "order_year", "order_month").agg(
        exact_sum("order_value").alias("gmv"),
        F.count("order_id").alias("order_count"),
        long_sum("is_cancelled").alias("cancelled_count"),
        F.countDistinct("customer_contact").alias("customers"),
    )
    month_name = F.date_format(F.make_date(F.lit(2000), F.col("order_month"), F.lit(1)), "MMMM")
    return agg.select(
        "platform", "order_year", "order_month", month_name.alias("order_month_name"), "gmv",
        "order_count", "cancelled_count",
        pct_of_at_least_one("cancelled_count", "order_count", 2).alias("cancellation_rate"),
        "customers",
    )


def hourly_order_profile(fact_orders: DataFrame) -> DataFrame:
    """Order volume and value per platform, day of week and hour of day."""
    df = fact_orders.where(F.col("created_at").isNotNull()).withColumns({
        "order_dow": F.date_format("created_at", "EEEE"),
        "order_hour": F.hour("created_at"),
        "_iso_week": F.struct(
            F.year(F.date_add(F.to_date("created_at"), 3 - ((F.dayofweek("created_at") + 5) % 7))),
            F.weekofyear("created_at"),
        ),
    })
    return df.groupBy("platform", "order_dow", "order_hour").agg(
        F.count("order_id").alias("order_count"),
        exact_sum("order_value").alias("gmv"),
        long_sum("is_cancelled").alias("cancelled_count"),
        F.countDistinct("_iso_week").alias("order_week_count"),
    )


def cancellations_by_party(base: DataFrame) -> DataFrame:
    """Cancelled orders per platform and cancelling party, with each party's share."""
    df = base.where(F.col("is_cancelled") == 1).withColumn("party", lower_strip("cancelled_by"))
    agg = df.groupBy("platform", "party").agg(
        F.count(F.lit(1)).alias("cancelled_orders"),
        exact_sum("order_value").alias("gmv_lost"),
    )
    from pyspark.sql import Window

    total = F.sum("cancelled_orders").over(Window.partitionBy("platform"))
    return agg.withColumn("share_pct", round_half_even(F.col("cancelled_orders") / total * 100.0, 2))


def logistics_daily(base: DataFrame) -> DataFrame:
    """Daily delivery cost and distance per logistics provider, order-line orders only."""
    return base.where(F.col("feed") == 0).groupBy("logistics_provider", "order_date").agg(
        F.count("order_id").alias("orders"),
        exact_sum("logistics_price").alias("logistics_cost"),
        exact_sum("gf_price").alias("gf_cost"),
        exact_mean("delivery_distance").alias("avg_distance"),
    )


def item_popularity(items: DataFrame) -> DataFrame:
    """Item rows and distinct orders per platform and trimmed dish name."""
    return items.withColumn("product", strip("product_name")).groupBy("platform", "product").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.countDistinct("order_id").alias("orders"),
    )


def pincode_demand(geo: DataFrame) -> DataFrame:
    """Daily orders per customer pincode, with platforms used and mean delivery distance."""
    return geo.where(F.col("customer_pincode").isNotNull()).groupBy("customer_pincode", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("platform").alias("platforms"),
        exact_mean("delivery_distance").alias("avg_distance"),
    )


def restaurant_reach(geo: DataFrame) -> DataFrame:
    """Order flows from restaurant pincodes to customer pincodes."""
    df = geo.where(F.col("restaurant_pincode").isNotNull() & F.col("customer_pincode").isNotNull())
    return df.groupBy("restaurant_name", "restaurant_pincode", "customer_pincode").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_mean("delivery_distance").alias("avg_distance"),
        F.max("delivery_distance").alias("max_distance"),
    )


def approx_platform_reach(fact_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per platform and day (HyperLogLog++), exact order counts.

    The sketch merges across partitions without shuffling customer ids, so it scales where an
    exact distinct count would have to shuffle every (platform, day, phone) triple.
    """
    df = fact_orders.where(F.col("customer_contact").isNotNull() & F.col("order_date").isNotNull())
    agg = df.groupBy("platform", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_contact", rsd).alias("_approx"),
    )
    return agg.select("platform", "order_date", "orders",
                      F.least(F.col("_approx"), F.col("orders")).cast("long").alias("customers"))


def shop_day_scorecard(fact_orders: DataFrame, fact_funnel: DataFrame) -> DataFrame:
    """Per shop and day, orders taken next to app browsing, either side possibly absent."""
    orders = fact_orders.where(F.col("shop_id").isNotNull() & F.col("order_date").isNotNull()) \
        .groupBy("shop_id", F.col("order_date").alias("day")).agg(
            F.count("order_id").alias("orders"),
            exact_sum("order_value").alias("gmv"),
            long_sum("is_cancelled").alias("cancelled_count"),
        )
    funnel = fact_funnel.where(F.col("shop_id").isNotNull()) \
        .groupBy("shop_id", F.col("event_date").alias("day")).agg(
            count_where(F.col("action") == "PDP").alias("pdp_views"),
            count_where(F.col("action") == "VIEW_CART").alias("cart_views"),
            count_where(F.col("action") == "ORDER").alias("funnel_orders"),
        )
    joined = orders.join(funnel, ["shop_id", "day"], "full")
    return joined.select(
        "shop_id", "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("orders",)],
        F.coalesce(F.col("gmv"), F.lit(0.0)).alias("gmv"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("cancelled_count", "pdp_views", "cart_views", "funnel_orders")],
    )


# Reference SQL (DuckDB) for the daily and customer aggregates, over the order CTEs. Sums
# are exact (decimal), as in the Spark plans, so rounding ties resolve the same way.
def _dsum(c: str) -> str:
    return f"CAST(coalesce(sum(CAST({c} AS DECIMAL(38,6))), 0) AS DOUBLE)"


def _dmean(c: str) -> str:
    return f"CASE WHEN count({c}) > 0 THEN CAST(sum(CAST({c} AS DECIMAL(38,6))) AS DOUBLE) / count({c}) END"


def _sales_sql(cancel_first: bool = False) -> str:
    flags = ["CAST(coalesce(sum(has_coupon), 0) AS BIGINT) AS coupon_orders",
             "CAST(coalesce(sum(is_cancelled), 0) AS BIGINT) AS cancelled_count"]
    if cancel_first:
        flags.reverse()
    return ", ".join([
        f"{_dsum('order_value')} AS gmv", f"{_dsum('net_revenue')} AS net_revenue",
        "count(order_id) AS order_count",
        f"{_dmean('order_value')} AS avg_order_value",
        f"{_dsum('discount')} AS discount_given", *flags,
    ])


def _aggregate_sqls() -> dict[str, str]:
    from ordermesh.plans import sql_rules as r
    from ordermesh.plans.orders import _order_ctes

    ctes = _order_ctes()
    return {
        "agg_platform_daily": f"""WITH {ctes},
a AS (SELECT platform, order_date, {_sales_sql()} FROM fact_orders GROUP BY platform, order_date)
SELECT *, {r.pct_at_least_one('cancelled_count', 'order_count', 2)} AS cancellation_rate FROM a""",
        "agg_restaurant_daily": f"""WITH {ctes},
a AS (SELECT restaurant_name, shop_id, platform, order_date, {_sales_sql(True)} FROM fact_orders
      GROUP BY restaurant_name, shop_id, platform, order_date)
SELECT *, {r.pct_at_least_one('cancelled_count', 'order_count', 2)} AS cancellation_rate FROM a""",
        "agg_customer_behavior": f"""WITH {ctes},
a AS (SELECT customer_contact, count(order_id) AS total_orders, {_dsum('order_value')} AS total_gmv,
        {_dmean('order_value')} AS mean_value,
        {_dsum('discount')} AS total_discount, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date, count(DISTINCT platform) AS platforms_used,
        CAST(coalesce(sum(is_cancelled), 0) AS BIGINT) AS cancelled_orders,
        CAST(coalesce(sum(has_coupon), 0) AS BIGINT) AS coupon_usage
      FROM fact_orders WHERE customer_contact IS NOT NULL GROUP BY customer_contact)
SELECT customer_contact, total_orders, total_gmv, {r.half_even('mean_value', 2)} AS avg_order_value, total_discount,
       first_order_date, last_order_date, platforms_used, cancelled_orders, coupon_usage,
       CASE WHEN total_orders >= 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'Loyal'
            WHEN total_orders >= 2 THEN 'Repeat' ELSE 'One-time' END AS customer_segment,
       {r.pct_at_least_one('cancelled_orders', 'total_orders', 2)} AS cancellation_rate
FROM a""",
    }


_AGGREGATE_SQL = _aggregate_sqls()
AGG_PLATFORM_DAILY_SQL = _AGGREGATE_SQL["agg_platform_daily"]
AGG_RESTAURANT_DAILY_SQL = _AGGREGATE_SQL["agg_restaurant_daily"]
AGG_CUSTOMER_BEHAVIOR_SQL = _AGGREGATE_SQL["agg_customer_behavior"]
