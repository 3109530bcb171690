"""App and WhatsApp funnel facts, incremental loading, conversion and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.config import APP_STAGES, V6, Options
from ordermesh.functions import (
    calendar, clean_phone, parse_instant_utc, parse_time_commas, pct_or_null, stage_rank, strip,
)
from ordermesh.operators.measures import count_where
from ordermesh.operators.rowid import dense_row_id

APP_KNOWN = ("action", "event_ts", "customer_number", "shop_id", "src_file", "src_line")
FACT_FUNNEL_HEAD = ["src_file", "action", "timestamp_raw", "customer_number", "shop_id"]
FACT_FUNNEL_TAIL = [
    "timestamp", "customer_contact", "event_date", "event_hour", "event_month", "event_month_name",
    "event_dow", "action_order", "funnel_source", "row_id",
]
FACT_FUNNEL_WA_COLUMNS = [
    "src_file", "timestamp", "action", "action_order", "funnel_source", "campaign_id", "shop_code",
    "shop_id", "restaurant_name", "customer_contact", "customer_name", "wa_message", "event_date",
    "event_hour", "event_month", "event_month_name", "event_dow", "status", "row_id",
]
HIGH_WATER_COLUMNS = [
    "src_file", "action", "timestamp_raw", "customer_number", "shop_id", "timestamp",
    "customer_contact", "event_date", "action_order", "row_id",
]


def series_of(file_col) -> F.Column:
    """A cumulative export's series: its file name up to the last underscore."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.regexp_replace(c, "_[^_]*$", "")


def newest_exports(events: DataFrame) -> DataFrame:
    """Rows of the newest (greatest-named) export of each series.

    The file list is aggregated first (one row per file), so the semi-join side is bounded
    by the number of delivered files, not by rows.
    """
    files = events.select("src_file").distinct().withColumn("_series", series_of("src_file"))
    newest = files.groupBy("_series").agg(F.max("src_file").alias("src_file")).select("src_file")
    return events.join(newest, "src_file", "left_semi")


def app_event_checks(events: DataFrame) -> DataFrame:
    """Adds ``timestamp`` and the three overlapping reject reasons of an app event."""
    parsed = events.withColumn("timestamp", parse_time_commas("event_ts"))
    return parsed.withColumns({
        "_bad_ts": F.col("timestamp").isNull(),
        "_garbage_pdp": (F.col("action") == "PDP") & F.col("shop_id").eqNullSafe(F.lit("shop_id")),
        "_bad_action": ~F.coalesce(F.col("action").isin(*APP_STAGES), F.lit(False)),
    })


def clean_app_events(events: DataFrame, options: Options = V6) -> DataFrame:
    """Kept app events of the given exports, numbered per export, with derived columns."""
    extras = [c for c in events.columns if c not in APP_KNOWN]
    checked = app_event_checks(events)
    kept = checked.where(~(F.col("_bad_ts") | F.col("_garbage_pdp") | F.col("_bad_action")))
    numbered = dense_row_id(kept, "src_file", "src_line", "row_id", options.row_id_block)
    ts = F.col("timestamp")
    return numbered.select(
        "src_file", "action", F.col("event_ts").alias("timestamp_raw"), "customer_number", "shop_id",
        *extras, "timestamp",
        clean_phone("customer_number", options.protect_ten_digits).alias("customer_contact"),
        *[v.alias(k) for k, v in calendar(ts, "event").items()],
        stage_rank("action", APP_STAGES).alias("action_order"),
        F.lit("swayo_app").alias("funnel_source"),
        "row_id",
    )


def fact_funnel(app_funnel_events: DataFrame, options: Options = V6) -> DataFrame:
    """Clean app funnel events of the newest export of each series."""
    return clean_app_events(newest_exports(app_funnel_events), options)


def high_water_rows(app_funnel_events: DataFrame, options: Options = V6,
                    stored: DataFrame | None = None) -> DataFrame:
    """fact_funnel rows that loading every export in file-name order appends.

    Loading export k appends its rows whose row_id exceeds the highest row_id of its series so
    far (-1 for a new series): that of earlier exports in ``stored`` and in the same batch. Rows
    that a later export in ``stored`` brought already are left out too. The marks come from
    one-row-per-export tables, so all exports load in one set-based pass instead of a loop of jobs.
    """
    rows = clean_app_events(app_funnel_events, options).withColumn("_series", series_of("src_file"))
    per_file = rows.groupBy("_series", "src_file").agg(F.max("row_id").alias("_top"))
    files = app_funnel_events.select("src_file").distinct().withColumn("_series", series_of("src_file")) \
        .join(per_file, ["_series", "src_file"], "left")
    earlier = Window.partitionBy("_series").orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    marks = files.select("_series", "src_file", F.coalesce(F.max("_top").over(earlier), F.lit(-1)).alias("_mark"))
    marks = marks.withColumns({"_from": F.lit(None).cast("long"), "_to": F.lit(None).cast("long")})
    if stored is not None:
        held = stored.groupBy(F.col("src_file").alias("_file")).agg(F.min("row_id").alias("_low"), F.max("row_id").alias("_high")) \
            .withColumn("_of", series_of("_file"))
        earlier_file = F.col("_file") < F.col("src_file")
        marks = marks.join(held, marks["_series"].eqNullSafe(held["_of"]), "left").groupBy("_series", "src_file").agg(
            F.greatest(F.max("_mark"), F.max(F.when(earlier_file, F.col("_high")))).alias("_mark"),
            F.min(F.when(~earlier_file, F.col("_low"))).alias("_from"), F.max(F.when(~earlier_file, F.col("_high"))).alias("_to"))
    brought = F.coalesce(F.col("row_id").between(F.col("_from"), F.col("_to")), F.lit(False))
    return rows.join(marks, ["_series", "src_file"]).where((F.col("row_id") > F.col("_mark")) & ~brought) \
        .drop("_series", "_mark", "_from", "_to")


def high_water_load(app_funnel_events: DataFrame, options: Options = V6) -> DataFrame:
    """The stored app funnel after loading every export in turn into an empty table."""
    return high_water_rows(app_funnel_events, options).select(*HIGH_WATER_COLUMNS)


def wa_event_checks(events: DataFrame, options: Options = V6) -> DataFrame:
    parsed = events.withColumn("timestamp", parse_instant_utc("timestamp_text"))
    return parsed.withColumns({
        "_bad_ts": F.col("timestamp").isNull(),
        "_bad_action": ~F.coalesce(F.col("action").isin(*options.wa_stages), F.lit(False)),
    })


def fact_funnel_wa(wa_funnel_events: DataFrame, shop_map: DataFrame, options: Options = V6,
                   with_row_id: bool = True) -> DataFrame:
    """Clean WhatsApp journey events in UTC with phone, restaurant, stage rank and row id.

    ``with_row_id=False`` leaves out the numbering (and ``row_id``) for consumers that only
    match events by phone and time, saving its join and window.
    """
    kept = wa_event_checks(wa_funnel_events, options).where(~(F.col("_bad_ts") | F.col("_bad_action")))
    if with_row_id:
        numbered = dense_row_id(kept, "src_file", "src_line", "row_id", options.row_id_block)
    else:
        numbered = kept.withColumn("row_id", F.lit(None).cast("long"))
    names = shop_map.select(F.col("shop_id").alias("_sid"), F.col("restaurant_name").alias("_map_name"))
    joined = numbered.join(names, numbered["shop_id"] == names["_sid"], "left")
    ts = F.col("timestamp")
    return joined.select(
        "src_file", "timestamp", "action",
        stage_rank("action", options.wa_stages).alias("action_order"),
        F.lit("whatsapp").alias("funnel_source"), "campaign_id",
        F.col("customer_code").alias("shop_code"), "shop_id",
        F.coalesce(F.col("_map_name"), strip("shop_name")).alias("restaurant_name"),
        clean_phone("customer_number", options.protect_ten_digits).alias("customer_contact"),
        "customer_name", F.col("misc").alias("wa_message"),
        *[v.alias(k) for k, v in calendar(ts, "event").items()],
        "status", "row_id",
    )


def agg_funnel_conversion(fact: DataFrame, keep_null_shop: bool = False) -> DataFrame:
    """App funnel event counts per shop and day and stage-to-stage conversion rates."""
    df = fact if keep_null_shop else fact.where(F.col("shop_id").isNotNull())
    counts = df.groupBy("shop_id", "event_date").agg(
        count_where(F.col("action") == "PDP").alias("pdp_views"),
        count_where(F.col("action") == "PLP").alias("plp_views"),
        count_where(F.col("action") == "VIEW_CART").alias("cart_views"),
        count_where(F.col("action") == "CHECKOUT").alias("checkouts"),
        count_where(F.col("action") == "ORDER").alias("orders_placed"),
    )
    return counts.withColumns({
        "plp_to_cart_rate": pct_or_null("cart_views", "plp_views", 2),
        "cart_to_checkout_rate": pct_or_null("checkouts", "cart_views", 2),
        "checkout_to_order_rate": pct_or_null("orders_placed", "checkouts", 2),
        "overall_conversion_rate": pct_or_null("orders_placed", "plp_views", 2),
    })


def wa_funnel_conversion(fact_wa: DataFrame) -> DataFrame:
    """WhatsApp journey counts per shop and day, conversion rates and distinct customers."""
    counts = fact_wa.where(F.col("shop_id").isNotNull()).groupBy("shop_id", "event_date").agg(
        count_where(F.col("action") == "VIEW_CATALOG").alias("catalog_views"),
        count_where(F.col("action") == "TOFU").alias("tofu"),
        count_where(F.col("action") == "VIEW_CART").alias("cart_views"),
        count_where(F.col("action") == "CHECKOUT").alias("checkouts"),
        count_where(F.col("action") == "ORDER").alias("orders_placed"),
        count_where(F.col("action") == "QUERY").alias("queries"),
        F.countDistinct("customer_contact").alias("customers"),
    )
    return counts.select(
        "shop_id", "event_date", "catalog_views", "tofu", "cart_views", "checkouts", "orders_placed",
        "queries",
        pct_or_null("cart_views", "catalog_views", 2).alias("catalog_to_cart_rate"),
        pct_or_null("checkouts", "cart_views", 2).alias("cart_to_checkout_rate"),
        pct_or_null("orders_placed", "checkouts", 2).alias("checkout_to_order_rate"),
        pct_or_null("orders_placed", "catalog_views", 2).alias("overall_conversion_rate"),
        "customers",
    )


def funnel_customer_stages(fact: DataFrame) -> DataFrame:
    """Events, distinct customers and distinct shops per day and app funnel stage."""
    return fact.groupBy("event_date", "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("customer_contact").alias("customers"),
        F.countDistinct("shop_id").alias("shops"),
    )


def app_funnel_reject_audit(app_funnel_events: DataFrame) -> DataFrame:
    """Per app export: rows dropped by cleaning, for overlapping reasons."""
    c = app_event_checks(app_funnel_events)
    dropped = F.col("_bad_ts") | F.col("_garbage_pdp") | F.col("_bad_action")
    out = c.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("_bad_ts")).alias("bad_ts"),
        count_where(F.col("_garbage_pdp")).alias("garbage_pdp"),
        count_where(F.col("_bad_action")).alias("bad_action"),
        count_where(dropped).alias("total_dropped"),
    )
    return out.withColumn("kept_rows", F.col("total_rows") - F.col("total_dropped"))


def wa_funnel_reject_audit(wa_funnel_events: DataFrame, options: Options = V6) -> DataFrame:
    """Per WhatsApp export: rows dropped for bad times or unknown actions, and what is kept."""
    c = wa_event_checks(wa_funnel_events, options)
    dropped = F.col("_bad_ts") | F.col("_bad_action")
    kept_phone = F.when(~dropped, clean_phone("customer_number"))
    out = c.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("_bad_ts")).alias("bad_ts"),
        count_where(F.col("_bad_action")).alias("bad_action"),
        count_where(dropped).alias("total_dropped"),
        F.countDistinct(F.when(~dropped, F.col("shop_id"))).alias("shops"),
        F.countDistinct(kept_phone).alias("customers"),
    )
    return out.select("src_file", "total_rows", "bad_ts", "bad_action", "total_dropped",
                      (F.col("total_rows") - F.col("total_dropped")).alias("kept_rows"), "shops", "customers")


def app_funnel_timestamp_validity(app_funnel_events: DataFrame) -> DataFrame:
    """Every app funnel row with its repaired timestamp and a validity flag; drops nothing."""
    repaired = F.translate(F.col("event_ts"), ",", ".")
    parsed = app_funnel_events.withColumn("event_timestamp", parse_time_commas("event_ts"))
    return parsed.select(
        "src_file", "src_line", "action", repaired.alias("event_ts"), "customer_number", "shop_id",
        "event_timestamp", F.col("event_timestamp").isNotNull().alias("is_valid_timestamp"),
    )


# Reference SQL (DuckDB, feed tables as views) for the funnel tables; tests compare with it.
def _app_ctes() -> str:
    from ordermesh.plans import sql_rules as r

    actions = ", ".join(r.lit(a) for a in APP_STAGES)
    ranks = " ".join(f"WHEN {r.lit(a)} THEN {n}" for a, n in APP_STAGES.items())
    return f"""
app_files AS (SELECT DISTINCT src_file, regexp_replace(src_file, '_[^_]*$', '') AS series FROM app_funnel_events),
app_newest AS (SELECT max(src_file) AS src_file FROM app_files GROUP BY series),
app_checked AS (
  SELECT *, {r.time("replace(event_ts, ',', '.')")} AS ts,
         coalesce(action NOT IN ({actions}), TRUE) AS bad_action,
         coalesce(action = 'PDP' AND shop_id = 'shop_id', FALSE) AS garbage_pdp
  FROM app_funnel_events
),
app_kept AS (
  SELECT * FROM app_checked
  WHERE src_file IN (SELECT src_file FROM app_newest) AND ts IS NOT NULL AND NOT bad_action AND NOT garbage_pdp
),
fact_funnel AS (
  SELECT src_file, action, event_ts AS timestamp_raw, customer_number, shop_id, app_version, device, ts AS "timestamp",
         {r.phone('customer_number')} AS customer_contact, CAST(ts AS DATE) AS event_date,
         CAST(hour(ts) AS INTEGER) AS event_hour, CAST(month(ts) AS INTEGER) AS event_month,
         strftime(ts, '%B') AS event_month_name, strftime(ts, '%A') AS event_dow,
         CAST(CASE action {ranks} END AS INTEGER) AS action_order, 'swayo_app' AS funnel_source,
         row_number() OVER (PARTITION BY src_file ORDER BY src_line) - 1 AS row_id
  FROM app_kept
)"""


def _wa_ctes() -> str:
    from ordermesh.plans import sql_rules as r
    from ordermesh.plans.orders import _order_ctes

    actions = ", ".join(r.lit(a) for a in V6.wa_stages)
    ranks = " ".join(f"WHEN {r.lit(a)} THEN {n}" for a, n in V6.wa_stages.items())
    t = r.strip("timestamp_text")
    return _order_ctes() + f""",
wa_parsed AS (
  SELECT *, regexp_extract({t}, '[0-9](Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', 1) AS off, {t} AS t FROM wa_funnel_events
),
wa_checked AS (
  SELECT *, {r.time_text('left(t, length(t) - length(off))')} - to_minutes(CASE WHEN off IN ('', 'Z') THEN 0 ELSE
         (CAST(substr(regexp_replace(off, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 60
          + CAST(substr(regexp_replace(off, '[^0-9]', '', 'g'), 3, 2) AS INTEGER))
         * (CASE WHEN starts_with(off, '-') THEN -1 ELSE 1 END) END) AS ts,
         coalesce(action NOT IN ({actions}), TRUE) AS bad_action
  FROM wa_parsed
),
wa_kept AS (SELECT * FROM wa_checked WHERE ts IS NOT NULL AND NOT bad_action),
fact_funnel_wa AS (
  SELECT e.src_file, e.ts AS "timestamp", e.action, CAST(CASE e.action {ranks} END AS INTEGER) AS action_order,
         'whatsapp' AS funnel_source, e.campaign_id, e.customer_code AS shop_code, e.shop_id,
         coalesce(m.restaurant_name, {r.strip('e.shop_name')}) AS restaurant_name,
         {r.phone('e.customer_number')} AS customer_contact, e.customer_name, e.misc AS wa_message,
         CAST(e.ts AS DATE) AS event_date, CAST(hour(e.ts) AS INTEGER) AS event_hour,
         CAST(month(e.ts) AS INTEGER) AS event_month, strftime(e.ts, '%B') AS event_month_name,
         strftime(e.ts, '%A') AS event_dow, e.status,
         row_number() OVER (PARTITION BY e.src_file ORDER BY e.src_line) - 1 AS row_id
  FROM wa_kept e LEFT JOIN shop_map m ON e.shop_id = m.shop_id
)"""


def _conversion_sql(keep_null: bool) -> str:
    from ordermesh.plans import sql_rules as r

    where = "" if keep_null else "WHERE shop_id IS NOT NULL"
    counts = ", ".join(f"count(*) FILTER (WHERE action = {r.lit(a)}) AS {n}" for a, n in (
        ("PDP", "pdp_views"), ("PLP", "plp_views"), ("VIEW_CART", "cart_views"), ("CHECKOUT", "checkouts"),
        ("ORDER", "orders_placed")))
    return f"""WITH {_app_ctes()},
c AS (SELECT shop_id, event_date, {counts} FROM fact_funnel {where} GROUP BY shop_id, event_date)
SELECT *, {r.pct_or_null('cart_views', 'plp_views', 2)} AS plp_to_cart_rate,
       {r.pct_or_null('checkouts', 'cart_views', 2)} AS cart_to_checkout_rate,
       {r.pct_or_null('orders_placed', 'checkouts', 2)} AS checkout_to_order_rate,
       {r.pct_or_null('orders_placed', 'plp_views', 2)} AS overall_conversion_rate FROM c"""


def _funnel_reference_sql() -> dict[str, str]:
    from ordermesh.plans import sql_rules as r

    wa_counts = ", ".join(f"count(*) FILTER (WHERE action = {r.lit(a)}) AS {n}" for a, n in (
        ("VIEW_CATALOG", "catalog_views"), ("TOFU", "tofu"), ("VIEW_CART", "cart_views"), ("CHECKOUT", "checkouts"),
        ("ORDER", "orders_placed"), ("QUERY", "queries")))
    return {
        "fact_funnel": f"WITH {_app_ctes()} SELECT * FROM fact_funnel",
        "agg_funnel_conversion": _conversion_sql(False),
        "agg_funnel_conversion_keep_null_shop": _conversion_sql(True),
        "funnel_customer_stages": f"""WITH {_app_ctes()}
SELECT event_date, action, count(*) AS events, count(DISTINCT customer_contact) AS customers,
       count(DISTINCT shop_id) AS shops FROM fact_funnel GROUP BY event_date, action""",
        "app_funnel_reject_audit": f"""WITH {_app_ctes()}
SELECT src_file, count(*) AS total_rows, count(*) FILTER (WHERE ts IS NULL) AS bad_ts,
       count(*) FILTER (WHERE garbage_pdp) AS garbage_pdp, count(*) FILTER (WHERE bad_action) AS bad_action,
       count(*) FILTER (WHERE ts IS NULL OR garbage_pdp OR bad_action) AS total_dropped,
       count(*) FILTER (WHERE NOT (ts IS NULL OR garbage_pdp OR bad_action)) AS kept_rows
FROM app_checked GROUP BY src_file""",
        "app_funnel_timestamp_validity": f"""WITH {_app_ctes()}
SELECT src_file, src_line, action, replace(event_ts, ',', '.') AS event_ts, customer_number, shop_id,
       ts AS event_timestamp, ts IS NOT NULL AS is_valid_timestamp FROM app_checked""",
        "fact_funnel_wa": f"WITH {_wa_ctes()} SELECT * FROM fact_funnel_wa",
        "wa_funnel_conversion": f"""WITH {_wa_ctes()},
c AS (SELECT shop_id, event_date, {wa_counts}, count(DISTINCT customer_contact) AS customers
      FROM fact_funnel_wa WHERE shop_id IS NOT NULL GROUP BY shop_id, event_date)
SELECT shop_id, event_date, catalog_views, tofu, cart_views, checkouts, orders_placed, queries,
       {r.pct_or_null('cart_views', 'catalog_views', 2)} AS catalog_to_cart_rate,
       {r.pct_or_null('checkouts', 'cart_views', 2)} AS cart_to_checkout_rate,
       {r.pct_or_null('orders_placed', 'checkouts', 2)} AS checkout_to_order_rate,
       {r.pct_or_null('orders_placed', 'catalog_views', 2)} AS overall_conversion_rate, customers FROM c""",
        "wa_funnel_reject_audit": f"""WITH {_wa_ctes()}
SELECT src_file, count(*) AS total_rows, count(*) FILTER (WHERE ts IS NULL) AS bad_ts,
       count(*) FILTER (WHERE bad_action) AS bad_action,
       count(*) FILTER (WHERE ts IS NULL OR bad_action) AS total_dropped,
       count(*) FILTER (WHERE NOT (ts IS NULL OR bad_action)) AS kept_rows,
       count(DISTINCT shop_id) FILTER (WHERE NOT (ts IS NULL OR bad_action)) AS shops,
       count(DISTINCT {r.phone('customer_number')}) FILTER (WHERE NOT (ts IS NULL OR bad_action)) AS customers
FROM wa_checked GROUP BY src_file""",
    }


REFERENCE_SQL = _funnel_reference_sql()
