"""Campaign facts, delivery and read rates, and 24-hour order attribution.

Attribution credits a campaign reader (a report row with a read time and a phone) with a
WhatsApp ORDER event of the same phone at or after the read and at most 24 hours later,
both ends inclusive. It is computed with the bucketed as-of matcher, so a phone that reads
and orders very often never produces all of its read-order pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.config import V5, V6, Options
from ordermesh.functions import (
    campaign_name, clean_phone, delivery_status, local_to_utc, lower_strip, parse_time,
    pct_or_null, pct_or_zero, repaired_scheduled_date, workbook_campaign_name,
)
from ordermesh.operators.asof import count_until, nearest_within
from ordermesh.operators.dedup import first_non_null
from ordermesh.operators.measures import long_sum
from ordermesh.sources.storage import cut_lineage, temporary_copies
from ordermesh.sources.store import TableStore
from ordermesh.sources.workbooks import workbook_rows

FACT_CAMPAIGNS_COLUMNS = [
    "campaign_name", "campaign_id", "mobile_number", "scheduled_date", "scheduled_time",
    "scheduled_at", "sent_at", "delivered_at", "read_at", "is_sent", "is_delivered", "is_read",
    "delivery_status", "pitch_response", "loaded_at",
]


def run_timestamp() -> F.Column:
    """Local wall-clock time of the run, floored to the second."""
    return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")


def campaign_lines(campaign_reports: DataFrame, run_ts: F.Column | None = None, options: Options = V6) -> DataFrame:
    """One row per report line with the fact's columns plus ``src_file`` and ``src_line``."""
    sent = parse_time("sent")
    delivered = parse_time("delivered")
    read = parse_time("read")
    df = campaign_reports.select(
        "src_file", "src_line",
        (workbook_campaign_name("src_file") if options.workbook_names else campaign_name("src_file"))
        .alias("campaign_name"), "campaign_id",
        clean_phone("mobile_number", options.protect_ten_digits).alias("mobile_number"),
        repaired_scheduled_date("scheduled_date", sent).alias("scheduled_date"),
        "scheduled_time", sent.alias("sent_at"), delivered.alias("delivered_at"), read.alias("read_at"),
        "pitch_response",
    )
    flags = {
        "is_sent": F.col("sent_at").isNotNull().cast("int"),
        "is_delivered": F.col("delivered_at").isNotNull().cast("int"),
        "is_read": F.col("read_at").isNotNull().cast("int"),
    }
    df = df.withColumns(flags).withColumns({
        "scheduled_at": parse_time(F.concat(F.col("scheduled_date"), F.lit(" "), F.col("scheduled_time"))),
        "delivery_status": delivery_status(F.col("is_read"), F.col("is_delivered"), F.col("is_sent")),
        "loaded_at": run_ts if run_ts is not None else run_timestamp(),
    })
    return df


def fact_campaigns(campaign_reports: DataFrame, run_ts: F.Column | None = None) -> DataFrame:
    return campaign_lines(campaign_reports, run_ts).select(*FACT_CAMPAIGNS_COLUMNS)


def workbook_lines(reports: DataFrame, run_ts: F.Column | None = None) -> DataFrame:
    """``campaign_lines`` of reports that came as workbooks; their scheduled day is a date."""
    return campaign_lines(reports, run_ts, V5).withColumn("scheduled_date", F.col("scheduled_date").cast("date"))


def load_campaign_workbooks(files: DataFrame, store: TableStore) -> DataFrame:
    """Append the reports of workbooks (``src_file``, ``content``) to the stored campaign fact; return that fact.

    Files that the fact already holds are left alone, so a load can be repeated. Unreadable files
    are listed, with the reason, in the table ``skipped_workbooks``.
    """
    for name in ("fact_campaigns", "skipped_workbooks"):
        stored = store.read(name)
        if stored is not None:
            files = files.join(stored.select("src_file").distinct(), "src_file", "left_anti")
    with temporary_copies(files.sparkSession):
        rows = cut_lineage(workbook_rows(files), "workbook-rows")
        readable = rows.where(F.col("problem").isNull())
        fact = workbook_lines(readable)
        store.append("skipped_workbooks", rows.where(F.col("problem").isNotNull()).select("src_file", "problem"))
        store.append("fact_campaigns", fact.select("src_file", "src_line", *FACT_CAMPAIGNS_COLUMNS))
    return store.read("fact_campaigns")


def reader_probes(lines: DataFrame, options: Options = V6) -> DataFrame:
    """Distinct (campaign_id, phone, read time) of rows that were read by a known phone."""
    readers = lines.where((F.col("is_read") == 1) & F.col("mobile_number").isNotNull() & F.col("read_at").isNotNull())
    read_at = F.col("read_at")
    if options.campaign_utc_offset:
        read_at = local_to_utc(read_at, options.campaign_utc_offset)
    return readers.select("campaign_id", "mobile_number", read_at.alias("read_at")).distinct()


def wa_orders(fact_wa: DataFrame) -> DataFrame:
    return fact_wa.where(F.col("action") == "ORDER").select(
        F.col("customer_contact").alias("mobile_number"), "campaign_id", "timestamp", "src_file", "row_id"
    )


def converting_readers(lines: DataFrame, fact_wa: DataFrame, options: Options = V6) -> DataFrame:
    """Reader probes with ``match_ts``: their earliest qualifying order time, or null."""
    probes = reader_probes(lines, options)
    orders = wa_orders(fact_wa).select("mobile_number", "campaign_id", "timestamp")
    keys = ["campaign_id", "mobile_number"] if options.match_campaign_id else ["mobile_number"]
    return nearest_within(probes, orders, keys, "read_at", "timestamp", options.attribution_hours, "next")


def campaign_readers(lines: DataFrame, fact_wa: DataFrame, options: Options = V6) -> DataFrame:
    """The phones that read a message of each campaign (non-null ids), and whether they ``converted``."""
    readers = converting_readers(lines, fact_wa, options).where(F.col("campaign_id").isNotNull())
    return readers.groupBy("campaign_id", "mobile_number").agg(F.bool_or(F.col("match_ts").isNotNull()).alias("converted"))


def agg_campaign_performance(lines: DataFrame, fact_wa: DataFrame, options: Options = V6) -> DataFrame:
    """Delivery and read rates per campaign name and id, and 24-hour converters."""
    return campaign_performance(lines, campaign_readers(lines, fact_wa, options))


def campaign_performance(lines: DataFrame, readers: DataFrame) -> DataFrame:
    """``agg_campaign_performance`` from report lines and the campaigns' known readers."""
    base = lines.groupBy("campaign_name", "campaign_id").agg(
        first_non_null("scheduled_date", ["src_file", "src_line"]).alias("scheduled_date"),
        F.count("mobile_number").alias("total_recipients"),
        long_sum("is_sent").alias("sent_count"),
        long_sum("is_delivered").alias("delivered_count"),
        long_sum("is_read").alias("read_count"),
    )
    conv = readers.where("converted").groupBy("campaign_id").agg(F.count(F.lit(1)).alias("orders_after_24h"))
    joined = base.join(conv, "campaign_id", "left")
    orders = F.coalesce(F.col("orders_after_24h"), F.lit(0)).cast("long")
    return joined.select(
        "campaign_name", "campaign_id", "scheduled_date", "total_recipients", "sent_count",
        "delivered_count", "read_count",
        pct_or_null("sent_count", "total_recipients", 1).alias("sent_rate_pct"),
        pct_or_null("delivered_count", "total_recipients", 1).alias("delivered_rate_pct"),
        pct_or_null("read_count", "total_recipients", 1).alias("read_rate_pct"),
        orders.alias("orders_after_24h"),
        pct_or_zero(orders, "read_count", 1).alias("conversion_rate_pct"),
    )


def attribution_summary(lines: DataFrame, fact_wa: DataFrame, options: Options) -> DataFrame:
    """read_count, converters and conversion rate per campaign name and id under ``options``."""
    return agg_campaign_performance(lines, fact_wa, options).select(
        "campaign_name", "campaign_id", "read_count", "orders_after_24h", "conversion_rate_pct"
    )


def campaign_converters(lines: DataFrame, fact_wa: DataFrame, options: Options = V6) -> DataFrame:
    """The phones behind each campaign's conversions, first qualifying order, order count.

    Orders are counted, not paired with reads: each read adds the orders up to the end of its
    window less those up to its start, or up to the end of the phone's previous window where the two overlap.
    """
    probes = reader_probes(lines, options).where(F.col("campaign_id").isNotNull())
    orders = wa_orders(fact_wa).select("mobile_number", "timestamp")
    keys = ["campaign_id", "mobile_number"]
    span = F.make_dt_interval(F.lit(0), F.lit(options.attribution_hours))
    ends = F.col("read_at") + span
    before = F.greatest(F.col("read_at") - F.expr("INTERVAL '0.000001' SECOND"), F.lag(ends).over(Window.partitionBy(*keys).orderBy("read_at")))
    edges = F.array(F.struct(ends.alias("timestamp"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("timestamp"), F.lit(-1).alias("sign")))
    counted = count_until(probes.withColumn("before", before).select(*keys, F.inline(edges)), orders, "mobile_number", "timestamp", "n") \
        .groupBy(*keys).agg(F.sum(F.col("sign") * F.col("n")).alias("qualifying_orders"))
    first = nearest_within(probes, orders, ["mobile_number"], "read_at", "timestamp", options.attribution_hours) \
        .groupBy(*keys).agg(F.min("match_ts").alias("first_order_at")).where(F.col("first_order_at").isNotNull())
    return first.join(counted, keys)


def campaign_browse_chain(lines: DataFrame, fact_wa: DataFrame, options: Options = V6) -> DataFrame:
    """Readers who browsed, and who ordered in, the same campaign's journey within a day."""
    probes = reader_probes(lines, options).where(F.col("campaign_id").isNotNull())
    events = fact_wa.select(F.col("customer_contact").alias("mobile_number"), "campaign_id", "timestamp", "action")
    keys = ["campaign_id", "mobile_number"]
    hours = options.attribution_hours
    browsed = nearest_within(probes, events, keys, "read_at", "timestamp", hours, "next", "browse_ts")
    bought = nearest_within(browsed, events.where(F.col("action") == "ORDER"), keys, "read_at", "timestamp",
                            hours, "next", "buy_ts")
    agg = bought.groupBy("campaign_id").agg(
        F.countDistinct("mobile_number").alias("readers"),
        F.countDistinct(F.when(F.col("browse_ts").isNotNull(), F.col("mobile_number"))).alias("browsers"),
        F.countDistinct(F.when(F.col("buy_ts").isNotNull(), F.col("mobile_number"))).alias("buyers"),
    )
    return agg.withColumns({
        "browse_rate_pct": pct_or_null("browsers", "readers", 1),
        "buy_rate_pct": pct_or_null("buyers", "readers", 1),
    })


def campaign_daily_delivery(fact: DataFrame) -> DataFrame:
    """Message outcomes per scheduled day and delivery status."""
    return fact.groupBy("scheduled_date", "delivery_status").agg(
        F.count(F.lit(1)).alias("recipients"),
        F.count("mobile_number").alias("valid_recipients"),
        F.countDistinct("campaign_id").alias("campaigns"),
    )


def campaign_pitch_responses(fact: DataFrame) -> DataFrame:
    """Replies per campaign and normalised reply text, as a share of the campaign's recipients."""
    replies = fact.where(F.col("pitch_response").isNotNull()).withColumn("response", lower_strip("pitch_response")) \
        .where(F.col("response") != "").groupBy("campaign_name", "campaign_id", "response").agg(
            F.count(F.lit(1)).alias("replies"),
            F.countDistinct("mobile_number").alias("repliers"),
        )
    totals = fact.groupBy(F.col("campaign_name").alias("_n"), F.col("campaign_id").alias("_i")).agg(
        F.count("mobile_number").alias("_total"))
    joined = replies.join(totals, (replies["campaign_name"].eqNullSafe(totals["_n"]))
                          & (replies["campaign_id"].eqNullSafe(totals["_i"])), "left")
    return joined.select("campaign_name", "campaign_id", "response", "replies", "repliers",
                         pct_or_null("replies", "_total", 1).alias("share_pct"))


def campaign_name_catalog(campaign_reports: DataFrame) -> DataFrame:
    """One row per report file: derived campaign name, the ids it lists, and name collisions."""
    per_file = campaign_reports.groupBy("src_file").agg(
        F.array_sort(F.collect_set("campaign_id")).alias("campaign_ids"),
        F.count(F.lit(1)).alias("recipients"),
        first_non_null("scheduled_date", ["src_line"]).alias("first_scheduled_date"),
    ).withColumn("campaign_name", campaign_name("src_file"))
    names = per_file.groupBy("campaign_name").agg(F.count(F.lit(1)).alias("files_with_name"))
    return per_file.join(names, "campaign_name").select(
        "src_file", "campaign_name", "campaign_ids", "recipients", "files_with_name", "first_scheduled_date"
    )


def campaign_read_latency(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile minutes from send to read per campaign.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the latencies of
    a large campaign are never gathered in one place.
    """
    minutes = F.expr("timestampdiff(MICROSECOND, sent_at, read_at)") / F.lit(60_000_000.0)
    df = fact.where(F.col("campaign_id").isNotNull() & F.col("sent_at").isNotNull()
                    & F.col("read_at").isNotNull() & (F.col("read_at") >= F.col("sent_at"))) \
        .withColumn("_m", minutes)
    agg = df.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("readers"),
        F.percentile_approx("_m", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("campaign_id", "readers", F.col("_q")[0].alias("median_read_minutes"),
                      F.col("_q")[1].alias("p90_read_minutes"))


# Reference SQL (DuckDB, feed tables as views) for the campaign tables. Attribution is
# stated as a plain EXISTS over the time window, the brute-force form of the bucketed match.
def _campaign_ctes() -> str:
    from ordermesh.config import CAMPAIGN_SUFFIXES
    from ordermesh.plans import sql_rules as r
    from ordermesh.plans.funnels import _wa_ctes

    name = "regexp_replace(src_file, '(?i)\\.csv$', '')"
    for suffix in CAMPAIGN_SUFFIXES:
        name = f"regexp_replace({name}, {r.lit(suffix.replace('-', '[-]') + '$')}, '')"
    name = f"regexp_replace(regexp_replace({name}, '_+', '_', 'g'), '^_+|_+$', '', 'g')"
    return _wa_ctes() + f""",
camp_raw AS (
  SELECT src_file, src_line, {name} AS campaign_name, campaign_id, {r.phone('mobile_number')} AS mobile_number,
         {r.time('sent')} AS sent_at, {r.time('delivered')} AS delivered_at, {r.time('"read"')} AS read_at,
         CAST({r.time('scheduled_date')} AS DATE) AS sched_day, scheduled_time, pitch_response
  FROM campaign_reports
),
camp AS (
  SELECT *, strftime(CASE WHEN year(sched_day) < 2020 AND sent_at IS NOT NULL THEN CAST(sent_at AS DATE)
                          ELSE sched_day END, '%Y-%m-%d') AS scheduled_date,
         CASE WHEN sent_at IS NOT NULL THEN 1 ELSE 0 END AS is_sent,
         CASE WHEN delivered_at IS NOT NULL THEN 1 ELSE 0 END AS is_delivered,
         CASE WHEN read_at IS NOT NULL THEN 1 ELSE 0 END AS is_read
  FROM camp_raw
),
camp_status AS (
  SELECT *, CASE WHEN is_read = 1 THEN 'Read' WHEN is_delivered = 1 THEN 'Delivered'
                 WHEN is_sent = 1 THEN 'Sent' ELSE 'Failed' END AS delivery_status FROM camp
),
readers AS (
  SELECT DISTINCT campaign_id, mobile_number, read_at FROM camp
  WHERE is_read = 1 AND mobile_number IS NOT NULL AND read_at IS NOT NULL
),
wa_orders AS (SELECT customer_contact, campaign_id, "timestamp" AS ts, src_file, row_id FROM fact_funnel_wa
              WHERE action = 'ORDER')"""


def _performance_sql(read_shift: str = "", same_campaign: bool = False, summary: bool = False) -> str:
    from ordermesh.plans import sql_rules as r

    same = "AND o.campaign_id = x.campaign_id" if same_campaign else ""
    cols = ("campaign_name, campaign_id, read_count, orders_after_24h, conversion_rate_pct" if summary else
            f"""campaign_name, campaign_id, scheduled_date, total_recipients, sent_count, delivered_count, read_count,
       {r.pct_or_null('sent_count', 'total_recipients', 1)} AS sent_rate_pct,
       {r.pct_or_null('delivered_count', 'total_recipients', 1)} AS delivered_rate_pct,
       {r.pct_or_null('read_count', 'total_recipients', 1)} AS read_rate_pct, orders_after_24h, conversion_rate_pct""")
    return f"""WITH {_campaign_ctes()},
base AS (
  SELECT campaign_name, campaign_id,
         first(scheduled_date ORDER BY src_file, src_line) FILTER (WHERE scheduled_date IS NOT NULL) AS scheduled_date,
         count(mobile_number) AS total_recipients, CAST(sum(is_sent) AS BIGINT) AS sent_count,
         CAST(sum(is_delivered) AS BIGINT) AS delivered_count, CAST(sum(is_read) AS BIGINT) AS read_count
  FROM camp GROUP BY campaign_name, campaign_id
),
shifted AS (SELECT campaign_id, mobile_number, read_at {read_shift} AS read_at FROM readers),
conv AS (
  SELECT campaign_id, count(DISTINCT mobile_number) AS n FROM shifted x
  WHERE campaign_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM wa_orders o WHERE o.customer_contact = x.mobile_number {same}
      AND o.ts >= x.read_at AND o.ts <= x.read_at + INTERVAL 24 HOUR)
  GROUP BY campaign_id
),
perf AS (
  SELECT b.*, CAST(coalesce(c.n, 0) AS BIGINT) AS orders_after_24h,
         {r.pct_or_zero('coalesce(c.n, 0)', 'b.read_count', 1)} AS conversion_rate_pct
  FROM base b LEFT JOIN conv c ON b.campaign_id = c.campaign_id
)
SELECT {cols} FROM perf"""


def _campaign_reference_sql() -> dict[str, str]:
    from ordermesh.plans import sql_rules as r

    ctes = _campaign_ctes()
    return {
        "agg_campaign_performance": _performance_sql(),
        "campaign_attribution_same_campaign": _performance_sql(same_campaign=True, summary=True),
        "campaign_attribution_ist": _performance_sql(read_shift="- INTERVAL 330 MINUTE", summary=True),
        "campaign_converters": f"""WITH {ctes},
q AS (
  SELECT DISTINCT x.campaign_id, x.mobile_number, o.ts, o.src_file, o.row_id FROM readers x
  JOIN wa_orders o ON o.customer_contact = x.mobile_number AND o.ts >= x.read_at
   AND o.ts <= x.read_at + INTERVAL 24 HOUR
  WHERE x.campaign_id IS NOT NULL
)
SELECT campaign_id, mobile_number, min(ts) AS first_order_at, count(DISTINCT (src_file, row_id)) AS qualifying_orders
FROM q GROUP BY campaign_id, mobile_number""",
        "campaign_browse_chain": f"""WITH {ctes},
x AS (SELECT * FROM readers WHERE campaign_id IS NOT NULL),
marks AS (
  SELECT x.campaign_id, x.mobile_number,
    EXISTS (SELECT 1 FROM fact_funnel_wa e WHERE e.campaign_id = x.campaign_id AND e.customer_contact = x.mobile_number
            AND e."timestamp" BETWEEN x.read_at AND x.read_at + INTERVAL 24 HOUR) AS browsed,
    EXISTS (SELECT 1 FROM fact_funnel_wa e WHERE e.campaign_id = x.campaign_id AND e.customer_contact = x.mobile_number
            AND e.action = 'ORDER' AND e."timestamp" BETWEEN x.read_at AND x.read_at + INTERVAL 24 HOUR) AS bought
  FROM x
),
agg AS (
  SELECT campaign_id, count(DISTINCT mobile_number) AS readers,
         count(DISTINCT mobile_number) FILTER (WHERE browsed) AS browsers,
         count(DISTINCT mobile_number) FILTER (WHERE bought) AS buyers
  FROM marks GROUP BY campaign_id
)
SELECT *, {r.pct_or_null('browsers', 'readers', 1)} AS browse_rate_pct,
       {r.pct_or_null('buyers', 'readers', 1)} AS buy_rate_pct FROM agg""",
        "campaign_daily_delivery": f"""WITH {ctes}
SELECT scheduled_date, delivery_status, count(*) AS recipients, count(mobile_number) AS valid_recipients,
       count(DISTINCT campaign_id) AS campaigns FROM camp_status GROUP BY scheduled_date, delivery_status""",
        "campaign_pitch_responses": f"""WITH {ctes},
tot AS (SELECT campaign_name, campaign_id, count(mobile_number) AS total FROM camp GROUP BY ALL),
rep AS (
  SELECT campaign_name, campaign_id, lower({r.strip('pitch_response')}) AS response, count(*) AS replies,
         count(DISTINCT mobile_number) AS repliers
  FROM camp WHERE pitch_response IS NOT NULL AND lower({r.strip('pitch_response')}) <> '' GROUP BY ALL
)
SELECT rep.*, {r.pct_or_null('replies', 'tot.total', 1)} AS share_pct FROM rep
LEFT JOIN tot ON rep.campaign_name IS NOT DISTINCT FROM tot.campaign_name
 AND rep.campaign_id IS NOT DISTINCT FROM tot.campaign_id""",
        "campaign_name_catalog": f"""WITH {ctes},
f AS (
  SELECT src_file, any_value(campaign_name) AS campaign_name,
         list_sort(list_distinct(list(campaign_id) FILTER (WHERE campaign_id IS NOT NULL))) AS campaign_ids,
         count(*) AS recipients,
         first(sched ORDER BY src_line) FILTER (WHERE sched IS NOT NULL) AS first_scheduled_date
  FROM (SELECT c.*, r.scheduled_date AS sched FROM camp c
        JOIN campaign_reports r USING (src_file, src_line)) GROUP BY src_file
)
SELECT src_file, campaign_name, coalesce(campaign_ids, []) AS campaign_ids, recipients,
       count(*) OVER (PARTITION BY campaign_name) AS files_with_name, first_scheduled_date FROM f""",
    }


REFERENCE_SQL = _campaign_reference_sql()
