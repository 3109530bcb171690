"""Reading the delivered feeds.

Each feed is a table of text columns exactly as the export's cells arrived, plus the
delivered file's base name (``src_file``) and the 1-based data line in it (``src_line``).
``(src_file, src_line)`` identifies a line: a file delivered twice repeats its lines, and
those copies are one line. File order, used by every "first" and "last" rule, is
``(src_file, src_line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

LINE = ("src_file", "src_line")

FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "wa_order_lines": (
        "pos_order_id", "created", "total_order_value", "ondc_status", "customer_name",
        "customer_contact", "delivery_type", "discount", "delivery_distance", "buyer_np_name",
        "logistic_provider_name", "logistic_provider_price", "gf_price", "cancelled_by",
        "cancellation_remark", "onboarded_date", "provider_id", "seller_name", "seller_city",
        "seller_pincode", "item_name", "delivery_pincode",
    ),
    "app_orders": (
        "order_id", "created", "amount_paid_by_customer", "order_status", "customer_name",
        "customer_contact", "delivery_type", "shop_id", "restaurant_name", "coupon_value",
        "delivery_distance", "total_packing_charge", "total_delivery_charge",
        "total_convinience_charge", "total_menu_discount", "total_cart_discount", "total_tax",
        "item_names", "delivery_pincode",
    ),
    "app_funnel_events": ("action", "event_ts", "customer_number", "shop_id"),
    "wa_funnel_events": (
        "timestamp_text", "action", "campaign_id", "customer_code", "customer_name",
        "customer_number", "misc", "shop_id", "shop_name", "status",
    ),
    "campaign_reports": (
        "campaign_id", "mobile_number", "scheduled_date", "scheduled_time", "sent", "delivered",
        "read", "pitch_response",
    ),
    "shop_master": ("shop_id", "restaurant_name"),
}

# Feeds without which a warehouse run cannot start.
REQUIRED_FEEDS = ("wa_order_lines",)


class MissingFeedError(RuntimeError):
    """A required feed, or a required column of a feed, is absent."""


def feed_schema(name: str) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[name]]
    if name != "shop_master":
        fields.append(T.StructField("src_file", T.StringType()))
    fields.append(T.StructField("src_line", T.LongType()))
    return T.StructType(fields)


def check_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail, naming them, when required columns are absent; checked before any row is read."""
    have = set(df.columns)
    missing = [c for c in feed_schema(name).fieldNames() if c not in have]
    if missing:
        raise MissingFeedError(f"{name} lacks required column(s): {', '.join(missing)}")
    return df


def empty_feed(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], feed_schema(name))


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str, required: bool = False) -> DataFrame:
    """Read one feed table below ``root``.

    A missing optional feed reads as a typed empty table; a missing required feed raises.
    Extra columns are kept (the app funnel passes unknown columns through).
    """
    try:
        df = spark.read.parquet(feed_path(root, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        if required:
            raise MissingFeedError(f"required feed {name} is absent under {root}") from err
        return empty_feed(spark, name)
    return check_columns(df, name)


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per delivered line: copies of a re-sent file collapse (they are identical).

    Lines are spread over the tasks first. Otherwise each task would sort all it reads to find
    copies, and a delivery may be one large file that a single task reads.
    """
    return df.repartition(*LINE).dropDuplicates(list(LINE))


class Feeds:
    """The feed tables of one delivery, read lazily from a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str, required: bool | None = None) -> DataFrame:
        if name not in self._cache:
            req = name in REQUIRED_FEEDS if required is None else required
            self._cache[name] = read_feed(self.spark, self.root, name, required=req)
        return self._cache[name]

    @property
    def wa_order_lines(self) -> DataFrame:
        return self.get("wa_order_lines")

    @property
    def app_orders(self) -> DataFrame:
        return self.get("app_orders")

    @property
    def app_funnel_events(self) -> DataFrame:
        return self.get("app_funnel_events")

    @property
    def wa_funnel_events(self) -> DataFrame:
        return self.get("wa_funnel_events")

    @property
    def campaign_reports(self) -> DataFrame:
        return self.get("campaign_reports")

    @property
    def shop_master(self) -> DataFrame:
        return self.get("shop_master", required=True)


def with_null_tokens(df: DataFrame, columns) -> DataFrame:
    """Turn exact null tokens into nulls in the given text columns, keeping every other value."""
    from ordermesh.functions.text import null_tokens

    return df.withColumns({c: null_tokens(c) for c in columns})
