"""Shop lookups and restaurant dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.functions import strip, whole_number
from ordermesh.operators.dedup import keep_first

RESTAURANT_MAP_COLUMNS = ["shop_id", "restaurant_name", "city", "seller_pincode"]


def restaurant_map_sourced(wa_order_lines: DataFrame, app_orders: DataFrame) -> DataFrame:
    """The shop lookup plus ``from_app`` (1 when the shop was added from the app feed).

    Order lines supply trimmed id and name, city and pincode, first line per shop winning;
    app orders add shops absent there, with null city and pincode. Padded variants of an
    id merge into one shop.
    """
    return restaurant_map_positioned(wa_order_lines, app_orders).select(*RESTAURANT_MAP_COLUMNS, "from_app")


def _candidates(wa_order_lines: DataFrame, app_orders: DataFrame) -> DataFrame:
    wa = wa_order_lines.select(
        strip("provider_id").alias("shop_id"),
        strip("seller_name").alias("restaurant_name"),
        F.col("seller_city").alias("city"),
        F.col("seller_pincode"),
        F.lit(0).alias("from_app"),
        "src_file", "src_line",
    )
    app = app_orders.select(
        strip("shop_id").alias("shop_id"),
        strip("restaurant_name").alias("restaurant_name"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("seller_pincode"),
        F.lit(1).alias("from_app"),
        "src_file", "src_line",
    )
    both = wa.unionByName(app).where(F.col("shop_id").isNotNull() & F.col("restaurant_name").isNotNull())
    return both


def restaurant_map_positioned(wa_order_lines: DataFrame, app_orders: DataFrame,
                              stored: DataFrame | None = None) -> DataFrame:
    """The winning row per shop with its position (from_app, src_file, src_line).

    Keeping the position makes the lookup mergeable: the lookup over old and new lines is the
    first row of (stored winners + new candidate lines), so an incremental run never rescans
    the lines it has already seen.
    """
    both = _candidates(wa_order_lines, app_orders)
    if stored is not None:
        both = both.unionByName(stored.select(*both.columns))
    return keep_first(both, ["shop_id"], ["from_app", "src_file", "src_line"],
                      columns=["from_app", "src_file", "src_line"] + RESTAURANT_MAP_COLUMNS[1:])


def restaurant_map(wa_order_lines: DataFrame, app_orders: DataFrame) -> DataFrame:
    """One row per conformed shop id: shop_id, restaurant_name, city, seller_pincode."""
    return restaurant_map_sourced(wa_order_lines, app_orders).select(*RESTAURANT_MAP_COLUMNS)


def dim_restaurants(shop_map: DataFrame) -> DataFrame:
    """The lookup with a numeric seller pincode and a seller_name copy of the name."""
    return shop_map.select(
        "shop_id", "restaurant_name", "city",
        whole_number("seller_pincode").alias("seller_pincode"),
        F.col("restaurant_name").alias("seller_name"),
    )


def shop_master_clean(shop_master: DataFrame) -> DataFrame:
    """The master list as one row per trimmed shop id, the first entry by line winning."""
    df = shop_master.where(F.col("shop_id").isNotNull()).select(
        strip("shop_id").alias("shop_id"), strip("restaurant_name").alias("restaurant_name"), "src_line"
    )
    return keep_first(df, ["shop_id"], ["src_line"]).select("shop_id", "restaurant_name")


def dim_restaurants_lookup(shop_master: DataFrame, app_orders: DataFrame, wa_order_lines: DataFrame) -> DataFrame:
    """Restaurant dimension driven by the master list (the older nine-table warehouse).

    Master shops, then app shops absent from it with their first untrimmed name; seller
    metadata comes from the first order line of the shop. Shops only seen on order lines
    are left out.
    """
    master = shop_master.where(F.col("shop_id").isNotNull()).select(
        strip("shop_id").alias("shop_id"), strip("restaurant_name").alias("restaurant_name"),
        F.lit(0).alias("_rank"), F.lit("").alias("src_file"), "src_line",
    )
    app = app_orders.select(
        strip("shop_id").alias("shop_id"), F.col("restaurant_name"),
        F.lit(1).alias("_rank"), "src_file", "src_line",
    ).where(F.col("shop_id").isNotNull())
    shops = keep_first(master.unionByName(app), ["shop_id"], ["_rank", "src_file", "src_line"]) \
        .select("shop_id", "restaurant_name")
    meta = keep_first(
        wa_order_lines.select(
            strip("provider_id").alias("shop_id"), "seller_name",
            F.col("seller_city").alias("city"), F.col("seller_pincode").alias("pincode"),
            "src_file", "src_line",
        ).where(F.col("shop_id").isNotNull()),
        ["shop_id"], ["src_file", "src_line"],
    ).select("shop_id", "seller_name", "city", "pincode")
    return shops.join(meta, "shop_id", "left").select(
        "shop_id", "restaurant_name", "seller_name", "city", "pincode"
    )
